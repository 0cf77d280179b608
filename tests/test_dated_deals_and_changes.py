"""Deals by their day of effect, and the report that changes month by month."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from helpers import make_tables, ts
from ledgerline.plans import changes, reports
from ledgerline.plans.dated_deals import commission_dated_deals, loads_in_force
from test_pipeline import ALIASES, BRANDS, CLICKS, COUNTERS, DEALS, LOG, MANUAL, TRACKED


def _state(spark, log=(), deals=()):
    return make_tables(spark, [*LOG, *log], deals=[*DEALS, *deals], brand_map=BRANDS, operator_aliases=ALIASES,
                       tracked=TRACKED, manual=MANUAL, clicks=CLICKS, counters=COUNTERS)


def _bag(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_the_newest_load_of_a_day_is_in_force_from_that_day_on():
    day = [dt.date(2024, 2, d) for d in range(1, 9)]
    assert loads_in_force([(7, day[2]), (5, day[4]), (8, day[4]), (3, day[6])]) == [
        (day[1], 3), (day[2], 7), (day[3], 7), (day[4], 8), (day[5], 8), (day[6], 8)]


def test_new_deals_leave_earlier_days_alone(spark):
    single = _bag(commission_dated_deals(_state(spark)))
    assert [r[:-1] for r in single] == _bag(reports.total_commission_by_source(_state(spark))) and {r[-1] for r in single} == {1}
    log = [(20, "deals", "deals.csv", ts("2024-02-12")), (21, "deals", "deals.csv", ts("2024-02-12", 9)), (22, "deals", "deals.csv", None)]
    broken, free = ("Default", "D", None, 20), ("Default", "D", "total commision= 0", 21)
    dated = _bag(commission_dated_deals(_state(spark, log, [broken, free])))
    noon = dt.date(2024, 2, 12)
    assert [r for r in dated if r[0] < noon] == [r for r in single if r[0] < noon]
    later = [r for r in dated if r[0] >= noon]
    assert later and all(r[-1] == 21 and not r[4] for r in later)
    with pytest.raises(Exception, match="no usable commission formula"):
        commission_dated_deals(_state(spark, log[:1], [broken])).collect()


SCHEMA = "date date, marketing_source string, sol_1_commission bigint, sol_2_commission bigint, total_commission bigint"


def test_only_changed_months_are_rewritten(spark, tmp_path):
    root = str(tmp_path / "report")
    jan, feb, mar = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5)
    first = [(jan, "A", 1, None, 1), (jan, "A", 1, None, 1), (jan, None, 2, 2, 4), (feb, "A", None, None, None), (feb, "B", 5, 5, 10)]
    second = [*first[:3], (feb, "A", None, None, None), (feb, "A", None, None, None), (mar, "B", 5, 6, 11)]

    def publish(rows):
        return _bag(changes.publish_changes(spark.createDataFrame(rows, SCHEMA).repartition(3), root))

    def files():
        return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*") if p.is_file()}

    assert {r[2] for r in publish(first)} == {"added"}
    january = changes.month_folders(spark, root)[dt.date(2024, 1, 1)]
    assert publish(second) == sorted([(feb, "A", "changed", None, None), (feb, "B", "removed", 10, None), (mar, "B", "added", None, 11)], key=repr)
    assert _bag(changes.read_report(spark, root, SCHEMA)) == sorted(second, key=repr)
    assert changes.month_folders(spark, root)[dt.date(2024, 1, 1)] == january
    before = files()
    assert publish(second) == [] and files() == before
    publish(first[:3])
    assert list(changes.month_folders(spark, root)) == [dt.date(2024, 1, 1)]
