"""Incremental ingest: load whatever deliveries arrived since the last run, then stop.

Deliveries land as ``<root>/<dataset>/<delivery>/<file>.csv``; every delivery
has its own folder, so a corrected file arrives under a new path (a file
stream never re-reads a path it has seen). Folder names must sort in delivery
order (a timestamp or sequence number), which decides the order of two
deliveries of the same file arriving together.

The stream is a file stream over the delivery folder, run with
``trigger(availableNow=True)``: it processes every file that arrived since the
checkpoint and stops. The stream carries one row per file (a file without data
lines must still supersede its predecessor, which a stream of rows cannot
see); each micro-batch then reads its files with the fixed text schema and
loads them exactly as the batch ingest does. A micro-batch that is replayed
after a crash skips files already in the load log, so no delivery is ever
loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import ingest
from ledgerline.sources.tables import RAW_TABLES


def _listing(spark: SparkSession, root_path: str, files: list) -> DataFrame:
    """Turn stream rows (path, length, mtime) into the ingest listing."""
    jvm = spark.sparkContext._jvm
    rows = []
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f["path"])
        plain = path.toUri().getPath()
        if not plain.startswith(root_path + "/"):
            continue
        parts = plain[len(root_path) + 1:].split("/")
        if len(parts) != 3 or parts[0] not in RAW_TABLES:
            continue
        rows.append((parts[0], parts[2], path.toString(), path.toUri().getRawPath(),
                     int(f["length"]), int(f["mtime"])))
    return spark.createDataFrame(rows, ingest.LISTING_SCHEMA)


def ingest_available(spark: SparkSession, root: str, warehouse: str, checkpoint: str,
                     now: dt.datetime | None = None) -> None:
    """Load every delivery that arrived under ``root`` since the last run, then stop.

    All of them form one batch, so of two deliveries of a file the later-named
    one wins, whatever their modification times are.
    """
    warehouse = warehouse.rstrip("/")
    root_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/")
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length bigint, content binary")
             .option("pathGlobFilter", "*.csv")
             .option("recursiveFileLookup", "true")
             .load(root)
             .select("path", "length", F.unix_millis("modificationTime").alias("mtime")))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        listing = _listing(spark, root_path, batch.collect())
        known = ingest.read_ingest_log(spark, warehouse).unionByName(ingest.read_retracted(spark, warehouse))
        # Each delivery has a path of its own; a correction may equal its predecessor in size and time.
        pending = listing.join(known.select("dataset", "path"), ["dataset", "path"], "left_anti").collect()
        if not pending:
            return
        stamp = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        tagged, entries, _, rejected = ingest.stage_files(
            spark, pending, ingest.next_load_id(spark, warehouse), stamp)
        for dataset, rows in tagged.items():
            ingest.write_loads(spark, warehouse, dataset, rows)
        ingest.append_log(spark, warehouse, entries)
        if rejected:
            ingest.record_rejected(spark, warehouse, rejected)

    query = (files.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
