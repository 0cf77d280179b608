"""A replay of all run days fills each counter day once for every change nearby, with the results of each day's report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import make_tables, ts
from ledgerline.plans.replay import filled_totals, load_validity, replay_daily_runs, run_days
from ledgerline.plans.reports import total_commission_by_source

DEALS = [("Default", "NET", "total commision= raw_earnings", 1)]


def _corrected_counters(spark, quiet_days=0):
    """Made-up readings: a day that arrives late, one that a correction removes, and missing and repeated values."""
    log = [(1, "deals", "deals.csv", ts("2024-03-01"))]
    files = [("03-01", "03-02", [10, 10]), ("03-03", "03-04", [30]), ("03-02", "03-05", [None]), ("03-04", "03-05", [None, 50]),
             ("03-05", "03-06", [90]), ("03-03", "03-07", []), ("03-02", "03-08", [14]), ("03-04", "03-09", [None])]
    raw = []
    for load, (day, made, values) in enumerate(files, start=2):
        log.append((load, "counters", f"2024-{day}_a.csv", ts(f"2024-{made}")))
        raw += [(f"2024-{day}", "S", operator, "US", None if v is None else str(v + extra), "1", load)
                for v in values for operator, extra in (("A", 0), ("B", 7))]
    log += [(100 + i, "manual", f"quiet-{i}.csv", ts("2024-03-10") + dt.timedelta(days=i)) for i in range(quiet_days)]
    return make_tables(spark, log, deals=DEALS, counters=raw)


def test_replay_equals_the_report_of_each_day(spark):
    tables = _corrected_counters(spark)
    got = {r.run_day: (r.sol_2_commission, r.rows) for r in replay_daily_runs(tables).collect()}
    expected = {}
    for day in (2, 4, 5, 6, 7, 8, 9):
        report = total_commission_by_source(tables.as_of(ts(f"2024-03-{day:02}", 23)))
        expected[dt.date(2024, 3, day)] = tuple(report.agg(F.sum("sol_2_commission"), F.count("*")).first())
    assert got == expected


def test_quiet_run_days_add_no_filled_rows(spark):
    counts = []
    for quiet in (0, 60):
        tables = _corrected_counters(spark, quiet)
        counts.append(filled_totals(tables, load_validity(tables, run_days(tables.log))).count())
    assert counts[0] == counts[1] > 0
