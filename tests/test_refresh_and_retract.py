"""Publication is all or nothing; retraction makes the previous delivery current again."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from helpers import make_tables, ts
from ledgerline.plans import counters, refresh, reports
from ledgerline.session import delete_own, scratch_path
from test_pipeline import ALIASES, BRANDS, CLICKS, COUNTERS, DEALS, LOG, MANUAL, TRACKED


def _state(spark, deals=DEALS):
    return make_tables(spark, LOG, deals=deals, brand_map=BRANDS, operator_aliases=ALIASES,
                       tracked=TRACKED, manual=MANUAL, clicks=CLICKS, counters=COUNTERS)


def test_refresh_publishes_everything_or_nothing(spark, tmp_path):
    root = str(tmp_path / "published")
    first = refresh.daily_refresh(_state(spark), root)
    published = refresh.published_version(spark, root)
    assert sorted(tuple(r) for r in first.collect()) == sorted(
        tuple(r) for r in reports.total_commission_by_source(_state(spark)).collect())
    for table in refresh.PUBLISHED:
        refresh.read_published(spark, root, table).count()
    without_default = [d for d in DEALS if d[0] != "Default"]
    with pytest.raises(Exception):
        refresh.daily_refresh(_state(spark, without_default), root)
    assert refresh.published_version(spark, root) == published


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_refresh_fills_counter_series_once(spark, tmp_path):
    state = _state(spark)
    refresh.daily_refresh(state, str(tmp_path / "published"))
    assert "Window" not in _plan(counters.filled_series(state))


def _bag(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def _files(folder):
    return sorted(str(p) for p in folder.rglob("*") if p.is_file())


LATER = [(10, "manual", "2024-02-14_k.csv", ts("2024-02-16")), (11, "manual", "2024-02-18_k.csv", ts("2024-02-19"))]
CORRECTED = [("2024-02-14", "KITE-01", "Withdrawn Op", "1", "1", "0", 10), ("2024-02-18", "KITE-01", "Withdrawn Op", "9", "1", "0", 11)]


def _corrected(spark):
    return make_tables(spark, LOG + LATER, deals=DEALS, brand_map=BRANDS, operator_aliases=ALIASES,
                       tracked=TRACKED, manual=MANUAL + CORRECTED, clicks=CLICKS, counters=COUNTERS)


def test_folders_of_others_are_never_deleted(spark, tmp_path):
    (tmp_path / "file").write_text("kept")
    for path in (str(tmp_path), scratch_path(spark, "own") + "/../" + "other"):
        with pytest.raises(PermissionError):
            delete_own(spark, path)
    assert (tmp_path / "file").exists()
