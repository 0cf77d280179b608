"""Column functions: feed dates, measures, formulas and guards."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.formulas import formula_is_allowed, formula_text_is_allowed
from ledgerline.functions.money import clamp_delta, guard_commission, null_safe_total
from ledgerline.functions.parse import (
    feed_date,
    feed_date_is_valid,
    feed_date_text,
    measure,
    measure_is_valid,
)

DATES = [
    ("2024-03-26 00:00:00", "2024-03-27_a.csv", dt.date(2024, 3, 26), True),
    ("2024/03/26 00:00:5", "2024-03-27_a.csv", dt.date(2024, 3, 26), True),
    ("2024-03-26", "x", dt.date(2024, 3, 26), True),
    ("2024/03/26", "x", dt.date(2024, 3, 26), True),
    (None, "2024-03-28_acct.csv", dt.date(2024, 3, 28), True),
    ("31/02/2024", "2024-03-28_a.csv", None, False),
    ("2024-02-30", "x", None, False),
    ("2024-1-05", "x", None, False),
    ("2024-03-26T00:00:00", "x", None, False),
    ("2024-03-26 00:00", "x", None, False),
    ("2024-03-26\n", "x", None, False),
    ("", "2024-03-28_a.csv", None, False),
]


def test_feed_dates(spark):
    df = spark.createDataFrame([(d, f) for d, f, _, _ in DATES], "date string, file_name string")
    text = feed_date_text(F.col("date"), F.col("file_name"))
    got = df.select(feed_date(text).alias("d"), feed_date_is_valid(text).alias("ok")).collect()
    for (raw, _, day, ok), row in zip(DATES, got):
        assert row["ok"] is ok, raw
        if ok:
            assert row["d"] == day, raw


MEASURES = [
    ("12", 12, True), (" 7 ", 7, True), ("-5", -5, True), ("0007", 7, True),
    ("2147483647", 2147483647, True), ("-2147483648", -2147483648, True), (None, None, True),
    ("2147483648", None, False), ("12.5", None, False), ("1,200", None, False), ("", None, False),
    ("n/a", None, False), ("7e3", None, False), ("-", None, False), ("+5", None, False),
    ("5\n", None, False),
]


def test_measures(spark):
    df = spark.createDataFrame([(m,) for m, _, _ in MEASURES], "m string")
    got = df.select(measure(F.col("m")).alias("v"), measure_is_valid(F.col("m")).alias("ok")).collect()
    for (raw, value, ok), row in zip(MEASURES, got):
        assert row["ok"] is ok, raw
        if ok:
            assert row["v"] == value, raw


FORMULAS = [
    (" raw_earnings", True), (" raw_earnings + clicks*10", True), ("raw_earnings + 200 + clicks*5", True),
    ("raw_earnings - 150", True), ("raw_earnings*2", True), ("(raw_earnings + 5) * (clicks - 1)", True),
    ("((raw_earnings))", True), ("raw_earnings + signups*3", True), ("raw_earnings; select 1", False),
    ("raw_earnings / 2", False), ("raw_earnings +", False), ("(raw_earnings", False),
    ("raw_earnings) + (1", False), ("reflect('java.lang.System', 'exit', 0)", False),
    ("raw_earnings -- comment", False), ("raw_earnings\t+ 1", False), ("", False), ("clicks clicks", False),
]


def test_formula_checks_agree(spark):
    df = spark.createDataFrame([(f,) for f, _ in FORMULAS], "f string")
    got = [r[0] for r in df.select(formula_is_allowed(F.col("f"))).collect()]
    for (text, ok), column_ok in zip(FORMULAS, got):
        assert formula_text_is_allowed(text) is ok, text
        assert bool(column_ok) is ok, text


def test_guards(spark):
    df = spark.createDataFrame([(-5, 10), (None, 7), (3, 1), (None, None)], "v bigint, e bigint")
    got = df.select(guard_commission(F.col("v"), F.col("e")), clamp_delta(F.col("v")),
                    null_safe_total(F.col("v"), F.col("e"))).collect()
    assert [tuple(r) for r in got] == [(0, 0, 5), (7, 0, 7), (3, 3, 4), (None, 0, 0)]


@pytest.mark.parametrize("text", ["raw_earnings + clicks*10", " raw_earnings"])
def test_allowed_samples(text):
    assert formula_text_is_allowed(text)


def test_formula_with_a_thousand_parentheses(spark):
    deep = "(" * 1000 + "clicks" + ")" * 1000
    frame = spark.createDataFrame([(deep,), (deep[:-1],)], "f string")
    assert [r[0] for r in frame.select(formula_is_allowed(F.col("f"))).collect()] == [True, False]
