"""Deal maintenance audits on a small hand-built deals table."""

from __future__ import annotations

from helpers import make_tables, ts
from ledgerline.plans import audits
from ledgerline.plans.counters import counter_commission_by_operator
from ledgerline.plans.tracked import reported_commission_by_operator

LOG = [(1, "deals", "deals.csv", ts("2024-03-20")), (2, "manual", "2024-03-26_a.csv", ts("2024-03-27"))]
DEALS = [
    ("Default", "D", "total commision= raw_earnings", 1),
    ("alpha ", "P", "total commision= raw_earnings + 5", 1),          # near miss for 'ALPHA'
    ("Beta", "P", "total commision= raw_earnings + 7", 1),
    ("Beta", "P", "total commision= raw_earnings + 3", 1),
    ("Beta", "P", "total commision= raw_earnings + 3", 1),
]
MANUAL = [("2024-03-26", "ALPHA", "Op", "10", "1", "0", 2), ("2024-03-26", "Beta", "Op", "4", "1", "0", 2),
          ("2024-03-26", "Gamma", "Op", "6", "1", "0", 2)]


def test_sources_on_default_deal(spark):
    got = {tuple(r) for r in audits.sources_on_default_deal(make_tables(spark, LOG, deals=DEALS, manual=MANUAL)).collect()}
    assert got == {("ALPHA", 1, 10, "alpha "), ("Gamma", 1, 6, None)}


def test_conflicting_deal_rules(spark):
    got = {tuple(r) for r in audits.conflicting_deal_rules(make_tables(spark, LOG, deals=DEALS)).collect()}
    assert got == {("Beta", " raw_earnings + 3", 2, True), ("Beta", " raw_earnings + 7", 1, False)}


def test_a_missing_formula_is_the_applied_one(spark):
    got = {tuple(r) for r in audits.conflicting_deal_rules(make_tables(spark, LOG, deals=[*DEALS, ("Beta", "P", None, 1)])).collect()}
    assert got == {("Beta", None, 1, True), ("Beta", " raw_earnings + 3", 2, False), ("Beta", " raw_earnings + 7", 1, False)}


def test_an_alias_without_a_code_keeps_the_spelling(spark):
    log = [*LOG, (3, "operator_aliases", "operator_aliases.csv", ts("2024-03-20")), (4, "counters", "2024-03-26_a.csv", ts("2024-03-27"))]
    tables = make_tables(spark, log, manual=MANUAL, operator_aliases=[("Op", None, None, 3)],
                         counters=[("2024-03-26", "Beta", "Op", None, "8", "1", 4)])
    assert [tuple(r) for r in reported_commission_by_operator(tables).select("operator", "commission").collect()] == [("Op", 20)]
    assert [tuple(r) for r in counter_commission_by_operator(tables).select("operator", "commission").collect()] == [("Op", 8)]
