"""File versions, load history, changed datasets and the calendar on hand-built logs."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import make_tables, ts
from ledgerline.operators import series, versions

LOG = [
    (1, "tracked", "2024-03-26_a.csv", ts("2024-03-27")),
    (2, "tracked", "2024-03-26_a.csv", ts("2024-03-29")),
    (3, "tracked", "2024-03-26_A.csv", ts("2024-03-28")),     # other case: another file
    (4, "manual", "2024-03-26_a.csv", None),
    (5, "manual", "2024-03-26_a.csv", ts("2024-04-30")),
]


def test_latest_loads_and_history(spark):
    log = make_tables(spark, LOG).log
    latest = {(r["dataset"], r["file_name"]): r["id"] for r in versions.latest_loads(log).collect()}
    assert latest == {("tracked", "2024-03-26_a.csv"): 2, ("tracked", "2024-03-26_A.csv"): 3,
                      ("manual", "2024-03-26_a.csv"): 5}
    history = {r["id"]: r["overwritten_at"] for r in versions.load_history(log).collect()}
    assert history[1] == ts("2024-03-29") and history[2] is None and history[3] is None
    # A load without a time sorts last: the timed load 5 is followed by load 4, whose time is NULL.
    assert history[5] is None and history[4] is None


def test_changed_datasets_ignores_untimed_loads(spark):
    log = make_tables(spark, LOG).log
    got = {r["dataset"]: (r["loads"], r["latest_loaded_at"])
           for r in versions.changed_datasets(log, "2024-03-28 00:00:00").collect()}
    assert got == {"tracked": (2, ts("2024-03-29")), "manual": (1, ts("2024-04-30"))}


def test_calendar_bounds(spark):
    days = [r["date"] for r in series.calendar_days(spark, "2024-02-27", "2024-03-02").collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                    dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    with pytest.raises(series.CalendarError):
        series.calendar_days(spark, "2024-03-02", "2024-03-01")


def test_feed_freshness(spark):
    from ledgerline.plans import audits

    log = [
        (1, "tracked", "2024-03-26_a.csv", ts("2024-03-27", 3)),     # 27 h after the file day
        (2, "tracked", "2024-03-26_a.csv", ts("2024-04-02", 3)),     # a later correction, not a first load
        (3, "tracked", "2024-03-27_a.csv", ts("2024-03-30", 1)),     # 73 h: late
        (4, "clicks", "2024-03-27_a.csv", None),                     # first load without a time
        (5, "clicks", "2024-03-28_a.csv", ts("2024-03-28", 0)),
        (6, "deals", "deals.csv", ts("2024-03-20")),                 # snapshots are not feeds
    ]
    got = {r["dataset"]: tuple(r)[1:] for r in audits.feed_freshness(make_tables(spark, log)).collect()}
    assert got == {
        "tracked": (2, 3, dt.date(2024, 3, 27), ts("2024-04-02", 3), 1, 73),
        "clicks": (2, 2, dt.date(2024, 3, 28), ts("2024-03-28", 0), 0, 0),
    }
