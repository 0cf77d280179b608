"""Loading CSV deliveries into raw tables with file-level lineage.

A delivery folder holds, per dataset, either a folder ``<root>/<dataset>/``
of feed files ``*.csv`` (a folder wins, even when empty) or a single
snapshot file ``<root>/<dataset>.csv``. Each file not loaded before becomes a
load: a new, increasing id in the load log, and every CSV record lands as text
in the dataset's raw table tagged with that id (``file_id``).

The warehouse is a folder of Parquet tables named like the raw tables
(``load_log.parquet``, ``tracked_raw.parquet``, ...), so
:meth:`RawTables.read` and every report run on it directly. Raw tables are
partitioned by ``file_id``: a load is one partition, and a reader that needs
only current loads prunes the rest.

Failure safety without transactions:

* data are written first, the log entry last; an unlogged partition is never
  current (current rows are found through the log), so a stopped run leaves
  nothing visible, and readers see the previous version of a file or none;
* new ids exceed every id in the log *and* every ``file_id`` partition on
  disk, so rows of a stopped attempt are never adopted by a later load;
* a snapshot is replaced by appending its new load; the newest load of
  ``<dataset>.csv`` hides the older ones, so the table is never empty;
* a file whose CSV layout is broken (wrong field count, unterminated quote)
  is refused whole: none of its rows and no log entry are written.

Files are listed with the Hadoop file system of the session, so the same code
serves local folders, HDFS and object stores. Names starting with ``.`` are
skipped; Spark's readers pass over names starting with ``_``, so such files are
refused and reported.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.sources.tables import COLUMNS, LOG_COLUMNS, RAW_TABLES, RawTables, raw_schema

LOG_TABLE = "load_log.parquet"
RETRACTED_TABLE = "retracted_loads.parquet"
REJECTED_TABLE = "rejected_files.parquet"

# Ingest log: the load log plus the size and modification time of the file,
# which identify a delivery (a changed file loads again as a new version), and
# its path, which identifies it where every delivery has a folder of its own.
INGEST_LOG_SCHEMA = ("id bigint, dataset string, file_name string, loaded_at timestamp_ntz, "
                     "size bigint, modified_at bigint, path string")
REJECTED_SCHEMA = "dataset string, file_name string, size bigint, modified_at bigint"
# A listed file: ``path`` to read it, ``raw_path`` (URI-encoded path part) to
# match the rows Spark reads from it.
LISTING_SCHEMA = ("dataset string, file_name string, path string, raw_path string, "
                  "size bigint, modified_at bigint")

# Never occurs in delivered text; lets an unquoted empty field read as NULL
# while a quoted empty field stays ''.
_NULL_SENTINEL = "\u0000"
_CORRUPT = "_corrupt_record"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _visible(name: str) -> bool:
    return not name.startswith(".")


def _list_csv(spark: SparkSession, folder: str) -> list[tuple[str, str, str, int, int]]:
    """(name, path, raw path, size, modification ms) of the ``*.csv`` files directly in a folder."""
    fs, path = _hadoop(spark, folder)
    out = []
    for status in fs.listStatus(path):
        p = status.getPath()
        name = p.getName()
        if status.isFile() and name.endswith(".csv") and _visible(name):
            out.append((name, p.toString(), p.toUri().getRawPath(), int(status.getLen()),
                        int(status.getModificationTime())))
    return out


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Every deliverable file under ``root``: dataset, file name, path, size, mtime."""
    rows = []
    base = root.rstrip("/")
    for dataset in RAW_TABLES:
        fs, folder = _hadoop(spark, f"{base}/{dataset}")
        if fs.exists(folder) and fs.getFileStatus(folder).isDirectory():
            rows += [(dataset, name, path, raw, size, mtime)
                     for name, path, raw, size, mtime in _list_csv(spark, f"{base}/{dataset}")]
            continue
        fs, single = _hadoop(spark, f"{base}/{dataset}.csv")
        if fs.exists(single) and fs.getFileStatus(single).isFile():
            status = fs.getFileStatus(single)
            rows.append((dataset, f"{dataset}.csv", status.getPath().toString(),
                         status.getPath().toUri().getRawPath(),
                         int(status.getLen()), int(status.getModificationTime())))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs, hpath = _hadoop(spark, path)
    if fs.exists(hpath):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def has_retractions(spark: SparkSession, warehouse: str) -> bool:
    """True when the warehouse records withdrawn loads."""
    fs, path = _hadoop(spark, f"{warehouse.rstrip('/')}/{RETRACTED_TABLE}")
    return bool(fs.exists(path))


def read_ingest_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """The load log; while it is rewritten, entries may be stored twice for a moment."""
    return _read_table(spark, f"{warehouse}/{LOG_TABLE}", INGEST_LOG_SCHEMA).dropDuplicates(["id"])


def read_retracted(spark: SparkSession, warehouse: str) -> DataFrame:
    return _read_table(spark, f"{warehouse}/{RETRACTED_TABLE}", INGEST_LOG_SCHEMA)


def known_deliveries(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest load of every file, and every withdrawn load.

    Older loads don't count: a file restored to an earlier version is news.
    """
    retracted = read_retracted(spark, warehouse)
    log = read_ingest_log(spark, warehouse).join(retracted.select("id"), "id", "left_anti")
    newest = log.groupBy("dataset", "file_name").agg(F.max("id").alias("id")).select("id")
    return log.join(newest, "id", "left_semi").unionByName(retracted)


def pending_files(listing: DataFrame, known: DataFrame) -> DataFrame:
    """Listed files not yet loaded (nor retracted): same name, size and time count as loaded."""
    keys = ["dataset", "file_name", "size", "modified_at"]
    return listing.join(known.select(*keys).distinct(), keys, "left_anti")


def raw_path(file: str) -> str:
    """The URI-encoded path part of a file name that Spark reports."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "", file)


def read_delivery_text(spark: SparkSession, dataset: str, paths: list[str]) -> DataFrame:
    """Read CSV files as text by position, flagging malformed records.

    Every column is read (so field counts are always checked); the header
    line is skipped and never used for names. Returns the dataset's columns,
    ``_corrupt_record`` (set for a record with the wrong field count or an
    unterminated quote) and ``_file``, the file's path as Spark names it
    (:func:`raw_path` makes it comparable with the listing).
    """
    schema = ", ".join(f"`{c}` string" for c in COLUMNS[dataset]) + f", `{_CORRUPT}` string"
    frame = (spark.read.schema(schema)
             .options(header=True, multiLine=True, escape='"', mode="PERMISSIVE",
                      columnNameOfCorruptRecord=_CORRUPT, nullValue=_NULL_SENTINEL, emptyValue="",
                      enforceSchema=True)
             .csv(paths))
    return frame.select(*COLUMNS[dataset], _CORRUPT, F.col("_metadata.file_path").alias("_file"))


def broken_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """Raw paths of files with an unclosed quote or an empty line outside quoted fields.

    The CSV reader accepts both: it ends an open quote with the file and passes
    over empty lines.
    """
    text = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("_file"), "value")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))

    def has_empty_line(value: Column) -> Column:
        return value.startswith("\n") | value.startswith("\r\n") | value.contains("\n\n") | value.contains("\n\r\n")
    # Quoted fields are only taken out of the few files that have an empty line anywhere.
    empty_line = F.when(has_empty_line(F.col("value")), has_empty_line(F.regexp_replace("value", r'"[^"]*"', "q"))).otherwise(False)
    return {raw_path(r["_file"]) for r in text.where((quotes % 2 == 1) | empty_line).select("_file").collect()}


def record_rejected(spark: SparkSession, warehouse: str, rejected: list[tuple]) -> None:
    """Keep one row for each refused delivery, however often it is offered."""
    path = f"{warehouse}/{REJECTED_TABLE}"
    new = spark.createDataFrame(rejected, REJECTED_SCHEMA).join(
        _read_table(spark, path, REJECTED_SCHEMA), ["dataset", "file_name", "size", "modified_at"], "left_anti").collect()
    if new:
        spark.createDataFrame(new, REJECTED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def partition_ids(spark: SparkSession, table_path: str) -> list[int]:
    """``file_id`` values of the partition folders of a raw table, logged or not."""
    fs, path = _hadoop(spark, table_path)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("file_id="):
            try:
                ids.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return ids


def next_load_id(spark: SparkSession, warehouse: str) -> int:
    """One above every id in the log, the retracted loads and the raw tables."""
    used = [0]
    for logged in (read_ingest_log(spark, warehouse), read_retracted(spark, warehouse)):
        row = logged.agg(F.max("id")).first()
        if row and row[0] is not None:
            used.append(int(row[0]))
    for table in RAW_TABLES.values():
        used += partition_ids(spark, f"{warehouse}/{table}.parquet")
    return max(used) + 1


@dataclass(frozen=True)
class IngestResult:
    """Files loaded (dataset, file_name, rows) and files refused (dataset, file_name)."""

    loaded: DataFrame
    rejected: DataFrame


def write_loads(spark: SparkSession, warehouse: str, dataset: str, rows: DataFrame) -> None:
    """Append tagged rows (dataset columns plus ``file_id``) as new ``file_id`` partitions."""
    (rows.select(*COLUMNS[dataset], "file_id")
     .write.mode("append").partitionBy("file_id")
     .parquet(f"{warehouse}/{RAW_TABLES[dataset]}.parquet"))


def append_log(spark: SparkSession, warehouse: str, entries: list[tuple]) -> None:
    """Append log rows (id, dataset, file_name, loaded_at, size, modified_at, path)."""
    if entries:
        spark.createDataFrame(entries, INGEST_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{warehouse}/{LOG_TABLE}")


def _refused(file) -> tuple:
    return file["dataset"], file["file_name"], file["size"], file["modified_at"]


def stage_files(spark: SparkSession, pending: list, start_id: int, now: dt.datetime):
    """Validate pending files and tag their rows with new load ids.

    Returns (tagged rows per dataset, log entries, loaded summary, rejected list).
    Validation is one aggregate per dataset over all its pending files.
    """
    by_dataset: dict[str, list] = {}
    for row in pending:
        by_dataset.setdefault(row["dataset"], []).append(row)
    next_id = start_id
    tagged, entries, loaded, rejected = {}, [], [], []
    for dataset in sorted(by_dataset):
        # Two deliveries of one file in a batch: the later path (delivery) gets the higher id.
        files = sorted(by_dataset[dataset], key=lambda r: (r["file_name"], r["path"]))
        unread = [f for f in files if f["path"].rsplit("/", 1)[-1].startswith("_")]
        rejected += [_refused(f) for f in unread]
        files = [f for f in files if f not in unread]
        if not files:
            continue
        broken = broken_files(spark, [r["path"] for r in files])
        text = read_delivery_text(spark, dataset, [r["path"] for r in files])
        # A hash over every column keeps all of them in the read, so field
        # counts are checked on every line (pruned CSV reads skip that check).
        stats = {raw_path(r["_file"]): r for r in text.groupBy("_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count(_CORRUPT).alias("bad"),
            F.max(F.xxhash64(*COLUMNS[dataset])).alias("_all_columns")).collect()}
        ids = []
        for f in files:
            found = stats.get(f["raw_path"])
            if (found and found["bad"]) or f["raw_path"] in broken:
                rejected.append(_refused(f))
                continue
            ids.append((found["_file"] if found else f["path"], next_id))
            entries.append((next_id, dataset, f["file_name"], now, f["size"], f["modified_at"], f["path"]))
            loaded.append((dataset, f["file_name"], found["rows"] if found else 0))
            next_id += 1
        if ids:
            id_map = F.broadcast(spark.createDataFrame(ids, "_file string, file_id bigint"))
            tagged[dataset] = text.join(id_map, "_file").drop(_CORRUPT, "_file")
    return tagged, entries, loaded, rejected


def ingest_folder(spark: SparkSession, root: str, warehouse: str,
                  now: dt.datetime | None = None) -> IngestResult:
    """Load every new delivery under ``root`` into the warehouse.

    Re-running over the same folder loads nothing; a file whose size or
    modification time changed loads again as a newer version.
    """
    warehouse = warehouse.rstrip("/")
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    pending = pending_files(discover_files(spark, root), known_deliveries(spark, warehouse)).collect()
    tagged, entries, loaded, rejected = stage_files(spark, pending, next_load_id(spark, warehouse), now)
    for dataset, rows in tagged.items():
        write_loads(spark, warehouse, dataset, rows)
    append_log(spark, warehouse, entries)
    if rejected:
        record_rejected(spark, warehouse, rejected)
    return IngestResult(spark.createDataFrame(loaded, "dataset string, file_name string, rows bigint"),
                        spark.createDataFrame(rejected, REJECTED_SCHEMA).select("dataset", "file_name"))


def current_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """(dataset, file_name, rows) of the current load of every logical file in the warehouse."""
    from ledgerline.operators.versions import latest_loads

    tables = read_warehouse(spark, warehouse)
    latest = latest_loads(tables.log)
    counts = reduce(DataFrame.unionByName, [
        tables.table(d).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(d).alias("_ds"), "file_id", "rows") for d in RAW_TABLES])
    joined = latest.join(counts, (latest["id"] == counts["file_id"]) & (latest["dataset"] == counts["_ds"]),
                         "left")
    return joined.select("dataset", "file_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def read_raw_table(spark: SparkSession, warehouse: str, dataset: str) -> DataFrame:
    """All stored rows of a dataset."""
    frame = _read_table(spark, f"{warehouse}/{RAW_TABLES[dataset]}.parquet", raw_schema(dataset))
    return frame.select(*COLUMNS[dataset], F.col("file_id").cast("bigint"))


def read_warehouse(spark: SparkSession, warehouse: str) -> RawTables:
    """The raw state held in a warehouse written by :func:`ingest_folder`.

    Retracted loads are left out of the log and of every raw table. Their list
    is short, so it goes to the raw rows, which are never shuffled for it.
    """
    warehouse = warehouse.rstrip("/")
    log = read_ingest_log(spark, warehouse).select(*LOG_COLUMNS)
    raw = {dataset: read_raw_table(spark, warehouse, dataset) for dataset in RAW_TABLES}
    if has_retractions(spark, warehouse):
        retracted = broadcast_if_small(read_retracted(spark, warehouse).select(F.col("id").alias("file_id")))
        log = log.join(retracted.withColumnRenamed("file_id", "id"), "id", "left_anti")
        raw = {dataset: rows.join(retracted, "file_id", "left_anti").select(*COLUMNS[dataset], "file_id")
               for dataset, rows in raw.items()}
    return RawTables(spark, log, raw)
