"""Standard codes for unknown operator spellings, by the fewest edits to a known one.

All pairs within a few edits are found without comparing all pairs. An alias is
cut into one more piece than edits are allowed, so at least one piece survives
in the spelling, moved by no more characters than there are edits. Spellings
and aliases that share a piece at such a place are joined on it, and only these
pairs get their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.clean import clean_operator_map
from ledgerline.plans.audits import unmapped_operators
from ledgerline.sources.tables import RawTables


def comparable(text: Column) -> Column:
    """Lower case, no outer spaces, single inner spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " +", " ")


def _piece(length: Column, number: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a text of this length; sizes differ by at most one."""
    start = F.floor(length * number / pieces).cast("int")
    return start, F.floor(length * (number + 1) / pieces).cast("int") - start


def close_pairs(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """All pairs (spelling, alias, distance) within ``max_distance`` edits; both inputs have one distinct text column."""
    pieces = max_distance + 1
    aliases = right.select(F.col(right.columns[0]).alias("alias")).withColumn("length", F.length("alias"))
    cut = []
    for i in range(pieces):
        start, size = _piece(F.col("length"), i, pieces)
        cut.append(F.struct(F.lit(i).alias("i"), F.substring("alias", start + 1, size).alias("piece")))
    aliases = aliases.select("alias", "length", F.explode(F.array(*cut)).alias("_cut")).select("alias", "length", "_cut.*")

    near = F.array(*[F.lit(d) for d in range(-max_distance, max_distance + 1)])
    spellings = left.select(F.col(left.columns[0]).alias("spelling")).withColumn(
        "length", F.explode(F.transform(near, lambda d: F.length("spelling") + d))).where("length >= 0")
    found = []
    for i in range(pieces):
        start, size = _piece(F.col("length"), i, pieces)
        places = F.filter(F.transform(near, lambda d: start + d), lambda at: (at >= 0) & (at + size <= F.length("spelling")))
        found.append(F.transform(places, lambda at: F.struct(F.lit(i).alias("i"), F.substring("spelling", at + 1, size).alias("piece"))))
    spellings = spellings.select("spelling", "length", F.explode(F.array_distinct(F.flatten(F.array(*found)))).alias("_cut")).select(
        "spelling", "length", "_cut.*")
    pairs = spellings.join(aliases, ["length", "i", "piece"]).select("spelling", "alias").distinct()
    return pairs.withColumn("distance", F.levenshtein("spelling", "alias")).where(F.col("distance") <= max_distance)


def suggest_operator_aliases(tables: RawTables, max_distance: int = 3) -> DataFrame:
    """Per unknown spelling, the standard codes of its nearest aliases within ``max_distance`` edits.

    Several rows for one spelling mean that the proposal is ambiguous.
    """
    unknown = unmapped_operators(tables).groupBy("operator").agg(F.sum("rows").alias("rows")).withColumn("spelling", comparable(F.col("operator")))
    aliases = clean_operator_map(tables).where("std_operator is not null").select(
        comparable(F.col("variants")).alias("alias"), "std_operator").where("alias != ''").distinct()
    pairs = close_pairs(unknown.select("spelling").distinct(), aliases.select("alias").distinct(), max_distance)
    nearest = pairs.withColumn("_least", F.min("distance").over(Window.partitionBy("spelling"))).where("distance = _least")
    codes = nearest.join(aliases, "alias").select("spelling", "std_operator", "distance").distinct()
    return unknown.join(codes, "spelling").select("operator", "std_operator", "distance", "rows")
