"""The raw state of the commission system: the load log and seven raw tables.

Every delivered file becomes one row of ``load_log`` (its load id, dataset,
file name and load time) and its lines land as text, unchanged, in the raw
table of its dataset with ``file_id`` pointing at the load. A file delivered
again under the same name supersedes the older delivery as a whole; the older
rows stay in the raw table and are filtered out by load id.

:class:`RawTables` bundles these DataFrames so a job can be pointed at a
folder of Parquet tables, at tables written by the ingest job, or at a
restricted state (``as_of`` a past moment, or with some loads removed).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Datasets whose deliveries are dated feed files, and their raw tables.
FEED_TABLES = {
    "tracked": "tracked_raw",
    "manual": "manual_raw",
    "counters": "counter_raw",
    "clicks": "click_raw",
}

# Datasets delivered as whole-file snapshots (lookups), and their raw tables.
SNAPSHOT_TABLES = {
    "deals": "deal_raw",
    "brand_map": "brand_map_raw",
    "operator_aliases": "operator_alias_raw",
}

RAW_TABLES = {**FEED_TABLES, **SNAPSHOT_TABLES}

# Business columns of each dataset in file order; ``file_id`` follows them.
COLUMNS = {
    "tracked": ["date", "marketing_source", "operator", "country", "countryCode",
                "raw_earnings", "visits", "signups"],
    "manual": ["date", "marketing_source", "operator", "raw_earnings", "visits", "signups"],
    "counters": ["date", "marketing_source", "operator", "country", "total_earnings", "visits"],
    "clicks": ["date", "brand", "clicks"],
    "deals": ["marketing_source", "deal", "comments"],
    "brand_map": ["brand", "marketing_source"],
    "operator_aliases": ["variants", "std_operator", "country"],
}

# Whole-number measure columns of each feed.
MEASURES = {
    "tracked": ["raw_earnings", "visits", "signups"],
    "manual": ["raw_earnings", "visits", "signups"],
    "counters": ["total_earnings", "visits"],
    "clicks": ["clicks"],
}

# The column holding money (or clicks) in each feed, for per-load amounts.
AMOUNT_COLUMN = {
    "tracked": "raw_earnings",
    "manual": "raw_earnings",
    "counters": "total_earnings",
    "clicks": "clicks",
}

LOG_COLUMNS = ["id", "dataset", "file_name", "loaded_at"]


def raw_schema(dataset: str) -> str:
    """DDL schema of a raw table: text columns plus the load id."""
    return ", ".join(f"`{c}` string" for c in COLUMNS[dataset]) + ", file_id bigint"


LOG_SCHEMA = "id bigint, dataset string, file_name string, loaded_at timestamp_ntz"



@dataclass(frozen=True)
class RawTables:
    """The load log and the raw table of every dataset."""

    spark: SparkSession
    log: DataFrame
    raw: dict[str, DataFrame]
    _memo: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Read ``load_log`` and the raw tables from ``<folder>/<table>.parquet``."""
        base = folder.rstrip("/")
        log = spark.read.parquet(f"{base}/load_log.parquet").select(*LOG_COLUMNS)
        raw = {
            dataset: spark.read.parquet(f"{base}/{table}.parquet").select(
                *COLUMNS[dataset], F.col("file_id").cast("bigint").alias("file_id"))
            for dataset, table in RAW_TABLES.items()
        }
        return cls(spark, log, raw)

    def table(self, dataset: str) -> DataFrame:
        return self.raw[dataset]

    def memo(self, key, build):
        """Build a derived DataFrame (or value) once per state."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def pin(self, key, frame: DataFrame) -> None:
        """Use ``frame`` (for instance a table just written) for a derived step from now on."""
        self._memo[key] = frame

    def row_bound(self, dataset: str | None = None) -> int:
        """Rows in a raw table (or the log when ``dataset`` is None).

        An upper bound for any lookup derived from that table; counting a
        plain Parquet scan reads only file footers.
        """
        key = ("row_bound", dataset)
        frame = self.log if dataset is None else self.raw[dataset]
        return self.memo(key, frame.count)

    def with_log(self, log: DataFrame) -> "RawTables":
        """The same raw tables seen through another load log."""
        bounds = {k: v for k, v in self._memo.items() if isinstance(k, tuple) and k[0] == "row_bound"}
        return replace(self, log=log, _memo=bounds)

    def with_raw(self, dataset: str, frame: DataFrame) -> "RawTables":
        raw = dict(self.raw)
        raw[dataset] = frame
        return replace(self, raw=raw, _memo={})

    def without_loads(self, ids: DataFrame) -> "RawTables":
        """The state with the given load ids (column ``id``) removed from the log.

        Their raw rows stay in place but are no longer current: current rows
        are found through the log, so an unlogged load is never adopted.
        """
        return self.with_log(self.log.join(ids.select("id").distinct(), "id", "left_anti"))

    def as_of(self, cutoff) -> "RawTables":
        """The state as it stood at ``cutoff``: loads made at or before it."""
        return self.with_log(self.log.where(F.col("loaded_at") <= F.lit(cutoff)))
