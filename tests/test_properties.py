"""Properties of the reports on the smallest table set."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from ledgerline.plans import counters, reports, tracked
from ledgerline.sources.tables import RawTables


def _bag(frame):
    return collections.Counter(tuple(r) for r in frame.collect())


def _tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_gap_fill_never_changes_an_observed_value(spark, data_dir):
    filled = counters.filled_counters(RawTables.read(spark, _tiny(data_dir)))
    changed = filled.where((F.col("raw_total_earnings").isNotNull()
                            & (F.col("raw_total_earnings") != F.col("total_earnings")))
                           | (F.col("raw_visits").isNotNull() & (F.col("raw_visits") != F.col("visits"))))
    assert changed.count() == 0


def test_partition_count_does_not_matter(spark, data_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _bag(reports.total_commission_by_source(RawTables.read(spark, _tiny(data_dir))))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = _bag(reports.total_commission_by_source(RawTables.read(spark, _tiny(data_dir))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_reloading_a_file_unchanged_leaves_reports_unchanged(spark, data_dir):
    tables = RawTables.read(spark, _tiny(data_dir))
    newest = tables.log.agg(F.max("id")).first()[0]
    # Deliver every current tracked file again, unchanged, under new load ids.
    latest = (tables.log.where(F.col("dataset") == "tracked")
              .groupBy("file_name").agg(F.max("id").alias("old_id")))
    reload_ids = latest.withColumn("id", F.col("old_id") + F.lit(newest))
    log = tables.log.unionByName(reload_ids.select(
        "id", F.lit("tracked").alias("dataset"), "file_name",
        F.lit("2024-06-01 00:00:00").cast("timestamp_ntz").alias("loaded_at")))
    rows = tables.table("tracked")
    copies = rows.join(reload_ids, rows["file_id"] == reload_ids["old_id"]).select(
        *[rows[c] for c in rows.columns if c != "file_id"], reload_ids["id"].alias("file_id"))
    reloaded = tables.with_log(log).with_raw("tracked", rows.unionByName(copies))
    assert _bag(reports.total_commission_by_source(reloaded)) == _bag(reports.total_commission_by_source(tables))
    assert _bag(reports.total_commission_by_operator(reloaded)) == _bag(reports.total_commission_by_operator(tables))


def test_unique_aliases_preserve_total_earnings(spark, data_dir):
    tables = RawTables.read(spark, _tiny(data_dir))
    aliases = tables.table("operator_aliases")
    unique = aliases.dropDuplicates(["variants", "file_id"])
    state = tables.with_raw("operator_aliases", unique)
    by_operator = tracked.reported_commission_by_operator(state).agg(F.sum("commission")).first()[0]
    terms = tracked.earning_terms(state).agg(F.sum("raw_earnings")).first()[0]
    assert by_operator == terms


def test_as_of_after_the_last_load_is_the_report(spark, data_dir):
    from ledgerline.plans import history

    tables = RawTables.read(spark, _tiny(data_dir))
    late = history.commission_as_of(tables, "2100-01-01 00:00:00")
    assert _bag(late) == _bag(reports.total_commission_by_source(RawTables.read(spark, _tiny(data_dir))))


def test_feed_rows_are_checked_once_for_a_past_state(spark, data_dir):
    from ledgerline.plans import history

    tables = RawTables.read(spark, _tiny(data_dir))
    log = history.state_as_of(tables, "2024-03-15 00:00:00").log
    assert log.count() and not [f for f in log.inputFiles() if "_raw.parquet" in f]
