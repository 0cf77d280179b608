"""Identical rows collapsed with a copy count, and restored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import make_tables, ts
from ledgerline.operators.copies import CHUNK, collapse_copies, expand_copies
from ledgerline.plans import counters


def test_expand_restores_every_copy(spark):
    frame = spark.createDataFrame([("a", 1), ("b", 3), ("c", CHUNK * 2 + 5), ("d", None)],
                                  "k string, copies bigint")
    counts = {r["k"]: r["count"] for r in expand_copies(frame).groupBy("k").count().collect()}
    assert counts == {"a": 1, "b": 3, "c": CHUNK * 2 + 5, "d": 1}
    again = collapse_copies(expand_copies(frame), ["k"]).collect()
    assert {r["k"]: r["copies"] for r in again} == counts


def test_repeated_null_reading_is_not_filled(spark):
    log = [(1, "counters", "2024-03-25_a.csv", ts("2024-03-26")), (2, "counters", "2024-03-26_a.csv", ts("2024-03-27")),
           (3, "counters", "2024-03-27_a.csv", ts("2024-03-28"))]
    readings = [
        ("2024-03-25", "S", "Op", "US", "100", "1", 1),
        ("2024-03-26", "S", "Op", "US", None, "1", 2),
        ("2024-03-27", "S", "Op", "US", "300", "1", 3),
        ("2024-03-25", "T", "Op", "US", "100", "1", 1),
        ("2024-03-26", "T", "Op", "US", None, "1", 2),
        ("2024-03-26", "T", "Op", "US", None, "1", 2),   # the same NULL reading delivered twice
        ("2024-03-27", "T", "Op", "US", "300", "1", 3),
    ]
    filled = counters.filled_counters(make_tables(spark, log, counters=readings))
    day = filled.where(F.col("date") == dt.date(2024, 3, 26))
    by_source = sorted((r["marketing_source"], r["total_earnings"]) for r in day.collect())
    # A single missing reading is filled; two copies of it are each other's neighbours and stay empty.
    assert by_source == [("S", 200), ("T", None), ("T", None)]


def test_repeated_click_rows_each_give_a_row(spark):
    log = [(1, "deals", "deals.csv", ts("2024-03-20")), (2, "brand_map", "brand_map.csv", ts("2024-03-20")),
           (3, "counters", "2024-03-25_a.csv", ts("2024-03-26")), (4, "clicks", "2024-03-25_a.csv", ts("2024-03-26"))]
    deals = [("Default", "x", "total commision= raw_earnings + clicks*2", 1)]
    clicks = [("2024-03-25", "b1", "5", 4)] * 4 + [("2024-03-25", "b1", "7", 4)]
    state = make_tables(spark, log, deals=deals, brand_map=[("b1", "S", 2)], clicks=clicks,
                        counters=[("2024-03-25", "S", "Op", "US", "100", "1", 3)])
    rows = sorted(r["commission"] for r in counters.counter_commission_by_source(state).collect())
    assert rows == [10, 10, 10, 10, 14]
