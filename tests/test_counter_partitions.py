"""Counter series are sorted and filled in tasks of bounded size."""

from __future__ import annotations

from helpers import make_tables, ts
from ledgerline.plans import counters


def test_partitions_grow_with_the_readings(spark, monkeypatch):
    monkeypatch.setattr(counters, "READINGS_PER_TASK", 2)
    raw = [("2024-03-01", f"S{i}", "Op", "US", "5", "1", 1) for i in range(40)]
    tables = make_tables(spark, [(1, "counters", "2024-03-01_a.csv", ts("2024-03-02"))], counters=raw)
    filled = counters.filled_series(tables)
    assert filled.count() == 40
    assert filled.rdd.getNumPartitions() == 20
