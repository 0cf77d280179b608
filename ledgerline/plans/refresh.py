"""The daily run: rebuild every cleaned table and report, then publish them together.

Every report is recomputed from the current raw state, whichever datasets
changed. Tables are written in dependency order into a new version folder,
and downstream reports read the written upstream tables back, which cuts the
lineage at each table (a lost executor recomputes from the last written table,
not from the raw feeds). Only when every table is written is the version made
current by creating its publication marker, so readers see either the
previous publication or the new one, never a mix; a failed run leaves the
previous publication untouched and removes its own partial version.
Earlier versions are kept until :func:`delete_replaced_versions` removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import versions
from ledgerline.plans import counters, tracked
from ledgerline.plans.reports import reconcile
from ledgerline.session import delete_own
from ledgerline.sources import retract
from ledgerline.sources.ingest import ingest_folder, read_ingest_log, read_retracted, read_warehouse
from ledgerline.sources.tables import RawTables
from ledgerline.streaming import feeds

MARKER = "_PUBLISHED-"

# Published tables in the order they are built.
PUBLISHED = [
    "latest_loads", "load_history", "calendar_days", "mapped_clicks", "daily_activity",
    "reported_commission_by_source", "reported_commission_by_operator", "filled_counters",
    "counter_commission_by_source", "counter_commission_by_operator",
    "total_commission_by_source", "total_commission_by_operator",
]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def published_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the current publication under ``root``, if any.

    Publishing a version creates an empty marker file ``_PUBLISHED-<version>``;
    version names start with a UTC timestamp, so the greatest marker is the
    current one. Creating a file is atomic, so there is no moment without one.
    """
    fs, base = _fs(spark, root.rstrip("/"))
    if not fs.exists(base):
        return None
    names = [s.getPath().getName()[len(MARKER):] for s in fs.listStatus(base)
             if s.getPath().getName().startswith(MARKER)]
    return f"{root.rstrip('/')}/versions/{max(names)}" if names else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the current publication."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{version}/{table}")


def _publish(spark: SparkSession, root: str, name: str) -> None:
    fs, marker = _fs(spark, f"{root}/{MARKER}{name}")
    fs.create(marker, False).close()


def delete_replaced_versions(spark: SparkSession, root: str) -> None:
    """Delete every version but the current publication, where the running job made them."""
    root = root.rstrip("/")
    current = published_version(spark, root)
    fs, versions_ = _fs(spark, f"{root}/versions")
    if current is None or not fs.exists(versions_):
        return
    for status in fs.listStatus(versions_):
        name = status.getPath().getName()
        if name < current.rsplit("/", 1)[1]:  # a greater name is a run that publishes right now
            delete_own(spark, f"{root}/{MARKER}{name}")
            delete_own(spark, f"{root}/versions/{name}")


def withdraw_and_republish(spark: SparkSession, warehouse: str, ids: DataFrame, root: str,
                           streams: dict[str, str] | None = None) -> DataFrame:
    """Withdraw the loads ``ids`` for good and publish all reports without them; returns the final daily report.

    Nothing is published anew when no published load is withdrawn, so a second run changes nothing.
    """
    retract.record_retraction(spark, warehouse, read_ingest_log(spark, warehouse), ids)
    gone = read_retracted(spark, warehouse).select("id")
    if published_version(spark, root) is None or not read_published(spark, root, "load_history").join(gone, "id", "left_semi").isEmpty():
        daily_refresh(read_warehouse(spark, warehouse), root)
        delete_replaced_versions(spark, root)
    retract.delete_withdrawn(spark, warehouse, streams)
    return read_published(spark, root, "total_commission_by_source")


def enforce_retention(spark: SparkSession, warehouse: str, keep_days: int = 30, root: str | None = None,
                      streams: dict[str, str] | None = None) -> DataFrame:
    """Delete feed rows that were replaced long ago, replaced publications, and piled-up stream batches.

    The load log and all lookups stay whole, so no id is used again and no
    current report changes. Returns per feed table its expired loads, the rows
    removed now and the rows kept.
    """
    counts = retract.delete_expired(spark, warehouse, keep_days)
    if root:
        delete_replaced_versions(spark, root)
    for state, schema in (streams or {}).items():
        feeds.compact_partials(spark, state, schema)
    return counts


def build_all(tables: RawTables, version: str) -> None:
    """Write every published table of the state into ``version``."""
    spark = tables.spark

    def write(name: str, frame: DataFrame) -> DataFrame:
        path = f"{version}/{name}"
        frame.write.parquet(path)
        return spark.read.parquet(path)

    write("latest_loads", versions.latest_loads(tables.log))
    write("load_history", versions.load_history(tables.log))
    write("calendar_days", counters.calendar(tables))
    tables.pin("mapped_clicks", write("mapped_clicks", tracked.mapped_clicks(tables)))
    tables.pin("daily_activity", write("daily_activity", tracked.daily_activity(tables)))
    reported = write("reported_commission_by_source", tracked.reported_commission_by_source(tables))
    reported_op = write("reported_commission_by_operator", tracked.reported_commission_by_operator(tables))
    # Daily earnings are summed from the written readings, so that series are sorted and filled once.
    tables.pin("filled_series", write("filled_counters", counters.filled_counters(tables)).withColumn("copies", F.lit(1).cast("bigint")))
    counter = write("counter_commission_by_source", counters.counter_commission_by_source(tables))
    counter_op = write("counter_commission_by_operator", counters.counter_commission_by_operator(tables))
    keys = ["date", "marketing_source"]
    write("total_commission_by_source", reconcile(reported.select(*keys, "commission"),
                                                  counter.select(*keys, "commission"), keys))
    write("total_commission_by_operator", reconcile(reported_op, counter_op, ["month", "operator"]))


def daily_refresh(tables: RawTables, root: str) -> DataFrame:
    """Rebuild and publish all tables under ``root``; return the final daily report."""
    spark = tables.spark
    root = root.rstrip("/")
    name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    version = f"{root}/versions/{name}"
    try:
        build_all(tables, version)
    except Exception:
        fs, path = _fs(spark, version)
        if fs.exists(path):
            fs.delete(path, True)
        raise
    _publish(spark, root, name)
    return read_published(spark, root, "total_commission_by_source")


def load_and_publish(spark: SparkSession, deliveries: str, warehouse: str, root: str) -> DataFrame:
    """The whole daily run: load new deliveries, then rebuild and publish every report.

    Works from the first delivery on: a dataset that never arrived is an empty
    table. When nothing new is loaded and a publication exists, it stays as it
    is. A failed run leaves the publication before it in place, and the next
    run publishes what was loaded. Returns the final daily report.
    """
    ingest_folder(spark, deliveries, warehouse)
    tables = read_warehouse(spark, warehouse)
    if published_version(spark, root) is not None:
        published = read_published(spark, root, "latest_loads").select("id")
        current = versions.latest_loads(tables.log).select("id")
        if current.exceptAll(published).isEmpty() and published.exceptAll(current).isEmpty():
            return read_published(spark, root, "total_commission_by_source")
    return daily_refresh(tables, root)


__all__ = ["PUBLISHED", "daily_refresh", "delete_replaced_versions", "load_and_publish", "published_version", "read_published",
           "withdraw_and_republish"]
