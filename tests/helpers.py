"""Small builders for hand-made raw states used across tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerline.sources.tables import COLUMNS, LOG_SCHEMA, RAW_TABLES, RawTables, raw_schema


def make_tables(spark: SparkSession, log: list[tuple], **raw: list[tuple]) -> RawTables:
    """A raw state from log rows (id, dataset, file_name, loaded_at) and raw rows per dataset.

    Raw rows are the text cells of the dataset in file order followed by the
    ``file_id``. Datasets not given are empty.
    """
    log_df = spark.createDataFrame(log, LOG_SCHEMA)
    frames = {d: spark.createDataFrame(raw.get(d, []), raw_schema(d)) for d in RAW_TABLES}
    return RawTables(spark, log_df, frames)


def ts(day: str, hour: int = 3) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*order).collect()] if order else sorted(
        (tuple(r) for r in frame.collect()), key=repr)


__all__ = ["COLUMNS", "make_tables", "ts", "rows"]
