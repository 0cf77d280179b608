"""Plan shape: no Python in the hot path, partitioned windows, pruned scans."""

from __future__ import annotations

import re

import pytest

from ledgerline import jobs

CORE = ["daily_activity", "reported_commission_by_source", "filled_counters",
        "counter_commission_by_source", "total_commission_by_source", "total_commission_by_operator",
        "validate_feed_values"]


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_partitioned_windows(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Every window is partitioned: Spark prints an unpartitioned one as "Window [...], [], [...]".
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_tracked_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.tracked_daily_totals(spark, sf_small))
    scans = [l for l in plan.splitlines() if "tracked_raw" in l and "ReadSchema" in l]
    assert scans and all("countryCode" not in s and "operator" not in s for s in scans)


def test_no_cross_products_anywhere(spark, data_dir):
    import inspect
    import os

    folder = os.path.join(data_dir, "sf0.001")
    writers = {"daily_refresh", "retract_load", "validate_feed_values", "withdraw_and_republish", "enforce_retention", "incremental_refresh"}
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or job.__module__ != "ledgerline.jobs" or name in writers:
            continue
        plan = _plan(job(spark, folder))
        for marker in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert marker not in plan, (name, marker)


def test_counter_readings_are_scanned_once(spark, sf_small):
    frame = jobs.filled_counters(spark, sf_small)
    frame.write.format("noop").mode("overwrite").save()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet [^\n]*total_earnings", plan)) == 1
