"""Writing result tables.

A job that must keep its result as a table writes it as Parquet and returns
the table read back, so later readers and the caller see the same rows and
the lineage of the result is cut at the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import scratch_path


def write_table(frame: DataFrame, path: str | None = None, name: str = "table") -> DataFrame:
    """Write ``frame`` to ``path`` (default: a fresh folder in the workspace) and read it back.

    An existing ``path`` is an error: nothing already there is replaced.
    """
    spark = frame.sparkSession
    target = path or scratch_path(spark, name)
    frame.write.parquet(target)
    return spark.read.parquet(target)
