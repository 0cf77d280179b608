"""Known answers on a small made-up raw state (both pricing methods and the reports).

One day of tracked and manual earnings with clicks, and four days of running
totals with a missing day, a reset, a series that stops and one that starts
late. All expected values are worked out by hand in the comments.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import make_tables, ts
from ledgerline.operators.rules import RuleError
from ledgerline.plans import counters, reports, tracked

DAYS = D11, D12, D13, D14 = tuple(dt.date(2024, 2, d) for d in (11, 12, 13, 14))

LOG = [
    (1, "deals", "deals.csv", ts("2024-02-01")),
    (2, "brand_map", "brand_map.csv", ts("2024-02-01")),
    (3, "operator_aliases", "operator_aliases.csv", ts("2024-02-01")),
    (4, "tracked", "2024-02-14_k.csv", ts("2024-02-15")),
    (5, "manual", "2024-02-14_k.csv", ts("2024-02-15")),
    (6, "clicks", "2024-02-14_k.csv", ts("2024-02-15")),
    (7, "counters", "2024-02-11_k.csv", ts("2024-02-12")),
    (8, "counters", "2024-02-12_k.csv", ts("2024-02-13")),
    (9, "counters", "2024-02-14_k.csv", ts("2024-02-15")),
]

DEALS = [
    ("KITE-01", "double", "total commision= raw_earnings*2 - clicks*3", 1),
    ("MOSS-02", "fee", "total commision= 75 + raw_earnings", 1),
    ("FERN-03", "mixed", "total commision= clicks*4 + raw_earnings + 60", 1),
    ("Default", "less", "total commision= raw_earnings - 20", 1),
]
BRANDS = [("c-kite", "KITE-01", 2), ("c-fern", "FERN-03", 2)]
ALIASES = [("Orbit NJ", "ORBNJ", "US", 3), ("orbit nj", "ORBNJ", "US", 3)]
TRACKED = [
    ("2024-02-14 00:00:00", "KITE-01", "Orbit NJ", "US", "NULL", "150", "7", "2", 4),
    ("2024/02/14", "KITE-01", "orbit nj", "US", None, " 35 ", "2", "0", 4),
    (None, "MOSS-02", "Comet", "", "NULL", "-90", "1", "0", 4),
    ("2024-02-14", "FERN-03", "Comet", "", "NULL", "12", "3", "1", 4),
]
MANUAL = [
    ("2024-02-14", "KITE-01", "Orbit NJ", "15", "1", "0", 5),
    ("2024-02-14", "OPAL-04", "Vega", "512", "0", "0", 5),
]
CLICKS = [("2024-02-14", "c-kite", "30", 6), ("2024/02/14 00:00:1", "c-fern", "9", 6)]
COUNTERS = [
    # date, source, operator, country, running total, visits, load
    ("2024-02-11", "HAZE-05", "Orbit", "US", "700", "1", 7),
    ("2024-02-12", "HAZE-05", "Orbit", "US", "760", "2", 8),
    ("2024-02-14", "HAZE-05", "Orbit", "US", "1000", "4", 9),
    ("2024-02-11", "MOSS-02", "Pluto", "US", "5000", "1", 7),
    ("2024-02-12", "MOSS-02", "Pluto", "US", "4100", "1", 8),
    ("2024-02-14", "MOSS-02", "Pluto", "US", "4500", "1", 9),
    ("2024-02-11", "FERN-03", "Comet", "DE", "900", "6", 7),
    ("2024-02-12", "FERN-03", "Comet", "DE", "930", "8", 8),
    ("2024-02-14", "OPAL-04", "Nova", "DE", "333", "3", 9),
]


@pytest.fixture(scope="module")
def state(spark):
    return make_tables(spark, LOG, deals=DEALS, brand_map=BRANDS, operator_aliases=ALIASES,
                       tracked=TRACKED, manual=MANUAL, clicks=CLICKS, counters=COUNTERS)


def _by_source(frame, value):
    return {r["marketing_source"]: r[value] for r in frame.collect()}


def test_method_one_commission(state):
    got = {r["marketing_source"]: (r["raw_earnings"], r["clicks"], r["commission"])
           for r in tracked.reported_commission_by_source(state).collect()}
    assert got == {
        "KITE-01": (200, 30, 310),   # 150 + 35 + 15 earned; 200 * 2 - 30 * 3
        "MOSS-02": (-90, 0, 0),      # 75 - 90 is negative and pays nothing
        "FERN-03": (12, 9, 108),     # 9 * 4 + 12 + 60
        "OPAL-04": (512, 0, 492),    # manual only; Default rule
    }


def test_correction_replaces_whole_file(spark, state):
    # A corrected tracked file without the FERN-03 row: its clicks go with it.
    log = LOG + [(10, "tracked", "2024-02-14_k.csv", ts("2024-02-16"))]
    corrected = [r[:-1] + (10,) for r in TRACKED if r[1] != "FERN-03"]
    fixed = make_tables(spark, log, deals=DEALS, brand_map=BRANDS, operator_aliases=ALIASES,
                        tracked=TRACKED + corrected, manual=MANUAL, clicks=CLICKS, counters=COUNTERS)
    got = _by_source(tracked.reported_commission_by_source(fixed), "commission")
    assert "FERN-03" not in got and got["KITE-01"] == 310


def test_filled_counters_and_daily_earnings(state):
    filled = {(r["marketing_source"], r["date"]): r["total_earnings"]
              for r in counters.filled_counters(state).collect()}
    assert [filled["HAZE-05", d] for d in DAYS] == [700, 760, 880, 1000]        # the mean of 760 and 1000
    assert [filled["MOSS-02", d] for d in DAYS] == [5000, 4100, 4300, 4500]
    assert [filled["FERN-03", d] for d in DAYS] == [900, 930, None, None]       # two missing days stay empty
    assert [filled["OPAL-04", d] for d in DAYS] == [None, None, None, 333]
    daily = {(r["marketing_source"], r["date"]): r["raw_earnings"]
             for r in counters.counter_daily_earnings(state).collect()}
    assert [daily["HAZE-05", d] for d in DAYS] == [0, 60, 120, 120]
    assert [daily["MOSS-02", d] for d in DAYS] == [0, 0, 200, 200]              # the fall to 4100 is a reset
    assert [daily["FERN-03", d] for d in DAYS] == [0, 30, 0, 0]
    assert [daily["OPAL-04", d] for d in DAYS] == [0, 0, 0, 0]


def test_method_two_commission(state):
    got = {(r["marketing_source"], r["date"]): r["commission"]
           for r in counters.counter_commission_by_source(state).collect()}
    assert [got["MOSS-02", d] for d in DAYS] == [75, 75, 275, 275]   # the fee is paid on idle days too
    # Without clicks the formula is NULL and the earnings are paid; on the last day it is 9 * 4 + 0 + 60.
    assert [got["FERN-03", d] for d in DAYS] == [0, 30, 0, 96]


def test_operator_reports(state):
    got = {r["operator"]: r["commission"] for r in tracked.reported_commission_by_operator(state).collect()}
    assert got == {"ORBNJ": 200, "Comet": -78, "Vega": 512}   # both Orbit spellings have an alias
    peaks = {r["operator"]: r["commission"] for r in counters.counter_commission_by_operator(state).collect()}
    assert peaks == {"Orbit": 1000, "Pluto": 5000, "Comet": 930, "Nova": 333}


def test_final_report_pairs_methods(state):
    report = {(r["marketing_source"], r["date"]): (r["sol_1_commission"], r["sol_2_commission"], r["total_commission"])
              for r in reports.total_commission_by_source(state).collect()}
    assert report["KITE-01", D14] == (310, None, 310)
    assert report["FERN-03", D14] == (108, 96, 204)
    assert [report["HAZE-05", d][0] for d in DAYS] == [None] * 4


def test_formulas_are_computed_in_64_bits(spark):
    log = [(1, "deals", "deals.csv", ts("2024-02-01")), (2, "manual", "2024-02-14_k.csv", ts("2024-02-15"))]
    deals = [("Default", "x", "total commision= raw_earnings + 100000*100000", 1)]
    manual = [("2024-02-14", "S1", "Op", "7", "1", "0", 2)]
    got = _by_source(tracked.reported_commission_by_source(make_tables(spark, log, manual=manual, deals=deals)), "commission")
    assert got == {"S1": 10_000_000_007}


def test_tie_break_and_failures(spark):
    log = [(1, "deals", "deals.csv", ts("2024-03-20")), (2, "manual", "2024-03-26_a.csv", ts("2024-03-27"))]
    manual = [("2024-03-26", "S1", "Op", "100", "1", "2", 2), ("2024-03-26", "S2", "Op", "-50", "1", "0", 2)]
    deals = [("S1", "x", "total commision= raw_earnings + 7", 1), ("S1", "x", "total commision= raw_earnings + 5", 1),
             ("Default", "x", "total commision= raw_earnings - 1", 1)]
    got = _by_source(tracked.reported_commission_by_source(make_tables(spark, log, manual=manual, deals=deals)),
                     "commission")
    assert got == {"S1": 105, "S2": 0}  # first formula by text wins; negative pays nothing
    with pytest.raises(RuleError):
        tracked.reported_commission_by_source(make_tables(spark, log, manual=manual, deals=deals[:2])).collect()
    broken = deals + [("S2", "x", "total commision= raw_earnings; drop table x", 1)]
    with pytest.raises(Exception, match="no usable commission formula"):
        tracked.reported_commission_by_source(make_tables(spark, log, manual=manual, deals=broken)).collect()


def test_malformed_current_text_fails_but_superseded_is_ignored(spark):
    log = [(1, "manual", "2024-03-26_a.csv", ts("2024-03-27")), (2, "manual", "2024-03-26_a.csv", ts("2024-03-28"))]
    good = ("2024-03-26", "S1", "Op", "5", "1", "0", 2)
    bad = ("31/02/2024", "S1", "Op", "1,200", "1", "0", 1)   # made up malformed text in the old load
    from ledgerline.operators.clean import clean_manual
    assert clean_manual(make_tables(spark, log, manual=[good, bad])).count() == 1
    bad_current = ("2024-03-26", "S1", "Op", "12.5", "1", "0", 2)
    with pytest.raises(Exception, match="malformed"):
        clean_manual(make_tables(spark, log, manual=[good, bad_current])).collect()
