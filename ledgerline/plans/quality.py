"""Checks that need no declared rules: unusual days, and the columns that identify a row."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import clean
from ledgerline.plans.tracked import daily_activity
from ledgerline.sources.tables import MEASURES, RawTables


def earnings_outliers(tables: RawTables, factor: int = 3) -> DataFrame:
    """Days whose earnings lie more than ``factor`` quartile ranges outside the source's quartiles.

    Quartiles are exact: the smallest earnings that a quarter (three quarters)
    of the source's days don't exceed. A source has one row per day, so its
    window holds no more rows than the calendar has days.
    """
    days = daily_activity(tables).where(F.col("marketing_source").isNotNull() & F.col("raw_earnings").isNotNull()).select(
        "date", "marketing_source", "raw_earnings")
    source = Window.partitionBy("marketing_source")
    ranked = days.withColumns({"_rank": F.row_number().over(source.orderBy("raw_earnings")), "_days": F.count("*").over(source)})

    def quartile(number: int):
        reached = F.col("_rank") * 4 >= F.col("_days") * number
        return F.min(F.when(reached, F.col("raw_earnings"))).over(source)
    bounds = ranked.withColumns({"_q1": quartile(1), "_q3": quartile(3)}).withColumn("_range", (F.col("_q3") - F.col("_q1")) * factor)
    return bounds.select("date", "marketing_source", "raw_earnings", (F.col("_q1") - F.col("_range")).alias("low"),
                         (F.col("_q3") + F.col("_range")).alias("high")).where("raw_earnings < low OR raw_earnings > high")


#: Cleaned rows of each feed; their load columns say nothing about the rows themselves.
FEEDS = {"tracked": clean.clean_tracked, "manual": clean.clean_manual, "counters": clean.clean_counters, "clicks": clean.clean_clicks}
#: Feed rows whose keys one task counts, about 500 bytes each in memory.
ROWS_PER_TASK = 250_000


def _count_sets(rows: DataFrame, sets: list[tuple[str, ...]], columns: list[str], fixed: list[str]) -> DataFrame:
    """Keys of several sets of ``columns`` at once, all of which hold ``fixed``: ``_set`` numbers them, and columns outside the set are NULL.

    Rows that are partitioned by ``fixed`` are not shuffled for it.
    """
    free = [c for c in columns if c not in fixed]
    types = {f.name: f.dataType for f in rows.schema}
    keys = F.explode(F.array(*[F.struct(F.lit(_number(chosen, columns)).alias("_set"), *[
        (F.col(c) if c in chosen else F.lit(None).cast(types[c])).alias(c) for c in free]) for chosen in sets]))
    return rows.select(*fixed, "_rows", "_copies", keys.alias("_key")).select(*fixed, "_rows", "_copies", "_key.*").groupBy(
        *fixed, "_set", *free).agg(F.sum("_rows").alias("_rows"), F.sum("_copies").alias("_copies"))


def _number(chosen: tuple[str, ...], columns: list[str]) -> int:
    return sum(1 << i for i, c in enumerate(columns) if c in chosen)


def key_counts(rows: DataFrame, columns: list[str], apart: list[str] | None = None, bound: int = 0) -> DataFrame:
    """For every non-empty set of ``columns``: rows, keys, repeated_rows and conflicting_keys.

    A key with two or more distinct rows conflicts. The rows are shuffled once,
    by the columns ``apart`` (default: the first two), and the keys of all sets
    that hold these are counted where the rows then lie. Every other set lacks
    one of them, so its keys are counted from the keys of all columns but that
    one. These are few when no column of ``apart`` follows from the others.
    ``bound``, the most rows there can be, keeps the size of a task as they grow.
    """
    apart = apart or columns[:2]
    sets = [chosen for size in range(1, len(columns) + 1) for chosen in combinations(columns, size)]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-bound // ROWS_PER_TASK))
    distinct = rows.repartition(tasks, *apart).groupBy(*rows.columns).agg(F.count("*").alias("_copies")).withColumn("_rows", F.lit(1).cast("bigint"))

    def counted(keys: DataFrame) -> DataFrame:
        return keys.groupBy("_set").agg(
            F.sum("_copies").alias("rows"), F.count("*").alias("keys"), F.count(F.when(F.col("_rows") > 1, 1)).alias("conflicting_keys"))
    parts = [counted(_count_sets(distinct, [s for s in sets if set(apart) <= set(s)], columns, apart))]
    # Each other set is counted from the widest one without the first column of ``apart`` that it lacks.
    below = {tuple(c for c in columns if c != left_out): [s for s in sets if next((c for c in apart if c not in s), None) == left_out]
             for left_out in apart if len(columns) > 1}
    if below:
        wide = _count_sets(distinct, list(below), columns, [])
        parts += [counted(_count_sets(wide.where(F.col("_set") == _number(widest, columns)).drop("_set"), narrower, columns, []))
                  for widest, narrower in below.items() if narrower]
    names = F.broadcast(rows.sparkSession.createDataFrame([(_number(s, columns), ",".join(s)) for s in sets], "_set int, key_columns string"))
    none = F.lit(0).cast("bigint")
    return names.join(reduce(DataFrame.unionByName, parts), "_set", "left").select(
        "key_columns", F.coalesce("rows", none).alias("rows"), F.coalesce("keys", none).alias("keys"),
        F.coalesce(F.col("rows") - F.col("keys"), none).alias("repeated_rows"), F.coalesce("conflicting_keys", none).alias("conflicting_keys"))


def feed_key_candidates(tables: RawTables) -> DataFrame:
    """:func:`key_counts` of all sets of describing columns of the four feeds."""
    parts = []
    for feed, read in FEEDS.items():
        rows = read(tables).drop("file_id", "loaded_at")
        columns = [c for c in rows.columns if c not in MEASURES[feed]]
        apart = [c for c in ("marketing_source", "operator", "brand") if c in columns]
        parts.append(key_counts(rows, columns, apart, tables.row_bound(feed)).select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)
