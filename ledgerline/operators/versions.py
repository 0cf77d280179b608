"""File versions: which delivery of each logical file is current.

A logical file is a ``(dataset, file_name)`` pair; each delivery of it is a
load with a new, higher id. Replacement is per file, never per row: the rows
of the newest load are the file's current content, even when that load holds
no rows at all, and every row of an older load is superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.sources.tables import RawTables


def load_log_view(log: DataFrame) -> DataFrame:
    """The load log as a typed table, one row per load."""
    return log.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("dataset").cast("string").alias("dataset"),
        F.col("file_name").cast("string").alias("file_name"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def latest_loads(log: DataFrame) -> DataFrame:
    """The newest load (highest id) of every logical file.

    A max-by aggregate keeps the work map-side combinable: each task reduces
    its share of the log before the shuffle on the file key.
    """
    newest = log.groupBy("dataset", "file_name").agg(
        F.max_by(F.struct("id", "loaded_at"), "id").alias("newest"))
    return newest.select(
        F.col("newest.id").alias("id"), "dataset", "file_name",
        F.col("newest.loaded_at").alias("loaded_at"))


def current_loads(tables: RawTables) -> DataFrame:
    """Latest loads of the state, broadcast when their count allows."""
    return tables.memo("current_loads", lambda: broadcast_if_small(latest_loads(tables.log),
                                                                     tables.row_bound()))


def current_rows(tables: RawTables, dataset: str) -> DataFrame:
    """Raw rows of the dataset's current loads, with ``file_name`` and ``loaded_at``.

    An inner equi-join on the load id against the (small) latest-load list;
    rows of superseded or unlogged loads drop out.
    """
    loads = current_loads(tables).select(
        F.col("id").alias("_load_id"), F.col("file_name"), F.col("loaded_at"))
    raw = tables.table(dataset)
    return raw.join(loads, raw["file_id"] == loads["_load_id"], "inner").drop("_load_id")


def load_history(log: DataFrame) -> DataFrame:
    """Every load with the load time of the next delivery of the same file.

    Loads of a file are ordered by load time, then id, NULL times last; the
    newest has no successor. Sorted by dataset, file name, newest first.
    """
    w = Window.partitionBy("dataset", "file_name").orderBy(
        F.col("loaded_at").asc_nulls_last(), F.col("id").asc())
    return (
        load_log_view(log)
        .withColumn("overwritten_at", F.lead("loaded_at").over(w))
        .orderBy("dataset", "file_name", F.col("loaded_at").desc_nulls_last())
    )


def changed_datasets(log: DataFrame, since) -> DataFrame:
    """Datasets with loads strictly after ``since``, their count and latest time."""
    return (
        log.where(F.col("loaded_at") > F.lit(since).cast("timestamp_ntz"))
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("loads"), F.max("loaded_at").alias("latest_loaded_at"))
    )

