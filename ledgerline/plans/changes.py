"""Keeping a published daily report up to date by rewriting only the months that changed.

The report is stored month by month. A new version writes the changed months
to a folder of its own and a small table that says where each month lies; an
empty marker file then makes the version current. Creating a file is atomic, so
readers see the old report or the new one, never a mixture, and months without
changes keep their files. A refresh without changes writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import month_start
from ledgerline.session import hadoop_path
from ledgerline.sources.sinks import write_table

MARKER = "_PUBLISHED-"
KEYS = ["date", "marketing_source"]


def month_folders(spark: SparkSession, root: str) -> dict[dt.date | None, str]:
    """Folder of each month of the current report; none before the first publication."""
    fs, base = hadoop_path(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
    versions = [n[len(MARKER):] for n in names if n.startswith(MARKER)]
    if not versions:
        return {}
    return {r["month"]: r["folder"] for r in spark.read.parquet(f"{root}/{max(versions)}/months").collect()}


def read_report(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current report; an empty one with ``schema`` where it has no rows."""
    folders = sorted(f"{root}/{folder}" for folder in month_folders(spark, root).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compare_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Keys whose rows differ as multisets, with the sum of ``total_commission`` before and after.

    Both reports go through one aggregate: identical rows cancel out, whatever
    their order, and a NULL source is a key of its own.
    """
    both = previous.withColumns({"_before": F.lit(1), "_after": F.lit(0)}).unionByName(
        current.withColumns({"_before": F.lit(0), "_after": F.lit(1)}))
    rows = both.groupBy(*previous.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))

    def total(copies: str):
        return F.sum(F.when(F.col(copies) > 0, F.col("total_commission") * F.col(copies))).cast("bigint")
    keys = rows.groupBy(*KEYS).agg(
        total("_before").alias("previous_total"), total("_after").alias("current_total"),
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"),
        F.max(F.col("_before") != F.col("_after")).alias("_differs"))
    change = F.when(F.col("_before") == 0, "added").when(F.col("_after") == 0, "removed").otherwise("changed")
    return keys.where("_differs").select(*KEYS, change.alias("change"), "previous_total", "current_total")


def publish_changes(report: DataFrame, root: str) -> DataFrame:
    """Make ``report`` the current one under ``root``; returns what :func:`compare_reports` finds."""
    spark, root = report.sparkSession, root.rstrip("/")
    current = write_table(report, name="report")
    folders = month_folders(spark, root)
    found = write_table(compare_reports(read_report(spark, root, current.schema), current), name="report-changes")
    changed = [r["month"] for r in found.select(month_start(F.col("date")).alias("month")).distinct().collect()]
    if not changed and folders:
        return found
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    for month in changed:
        rows = current.where(month_start(F.col("date")).eqNullSafe(F.lit(month).cast("date")))
        folders.pop(month, None)
        if not rows.isEmpty():
            folders[month] = f"{version}/month={month}"
            rows.write.parquet(f"{root}/{folders[month]}")
    spark.createDataFrame(list(folders.items()), "month date, folder string").coalesce(1).write.parquet(f"{root}/{version}/months")
    fs, marker = hadoop_path(spark, f"{root}/{MARKER}{version}")
    fs.create(marker, False).close()
    return found
