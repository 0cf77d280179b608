"""Unusual days, key columns, alias proposals and statements against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import make_tables, ts
from ledgerline import jobs
from ledgerline.plans import quality
from ledgerline.plans.alias_suggestions import close_pairs, suggest_operator_aliases


@pytest.fixture(scope="module")
def sf_tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_outliers_match_sorted_lists(spark):
    choose = random.Random(2)
    rows = [(f"2024-01-{d:02}", s, "Op", str(choose.choice([5, 6, 7, 8, 9, 90, -40])), "1", "0", 1) for s in "ABC" for d in range(1, 5 * ord(s) % 23 + 4)]
    log = [(1, "manual", "2024-01-31_a.csv", ts("2024-02-01"))]
    got = {tuple(r) for r in quality.earnings_outliers(make_tables(spark, log, manual=rows), 2).collect()}
    expected = set()
    for source in "ABC":
        days = {r[0]: int(r[3]) for r in rows if r[1] == source}
        values = sorted(days.values())
        q1, q3 = values[math.ceil(len(values) / 4) - 1], values[math.ceil(3 * len(values) / 4) - 1]
        low, high = q1 - 2 * (q3 - q1), q3 + 2 * (q3 - q1)
        expected |= {(dt.date.fromisoformat(d), source, v, low, high) for d, v in days.items() if not low <= v <= high}
    assert got == expected and got


def test_key_counts_match_a_count_per_set(spark):
    choose = random.Random(4)
    rows = [tuple(choose.choice([None, "x", "y"]) for _ in range(3)) + (choose.choice([1, 1, 2]),) for _ in range(40)]
    frame = spark.createDataFrame(rows, "a string, b string, c string, n int")
    got = {r.key_columns: tuple(r)[1:] for r in quality.key_counts(frame, ["a", "b", "c"]).collect()}
    expected = {}
    for chosen in ("a", "b", "c", "a,b", "a,c", "b,c", "a,b,c"):
        keys = defaultdict(set)
        for row in rows:
            keys[tuple(row["abc".index(c)] for c in chosen.split(","))].add(row)
        expected[chosen] = len(rows), len(keys), len(rows) - len(keys), sum(len(x) > 1 for x in keys.values())
    assert got == expected
    assert {tuple(r)[1:] for r in quality.key_counts(frame.where("1 = 0"), ["a", "b", "c"]).collect()} == {(0, 0, 0, 0)}


@pytest.mark.parametrize("apart", [["c"], ["b", "c"], ["a", "b", "c"]])
def test_key_counts_do_not_depend_on_where_rows_lie(spark, apart):
    choose = random.Random(5)
    frame = spark.createDataFrame([tuple(choose.choice([None, "x", "y", "z"]) for _ in range(4)) for _ in range(60)], "a string, b string, c string, n string")
    columns = ["a", "b", "c"]
    assert sorted(quality.key_counts(frame, columns, apart).collect()) == sorted(quality.key_counts(frame, columns).collect())


def test_whole_rows_are_shuffled_once_by_the_dividing_columns(spark):
    frame = spark.range(9).select(*[F.col("id").alias(c) for c in "abcn"])
    plan = quality.key_counts(frame, ["a", "b", "c"], ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    shuffles = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert "Expand" not in plan and shuffles
    assert all("REPARTITION_BY_NUM" in x or x.startswith("_set#") for x in shuffles)


def test_all_forty_column_sets(spark, sf_tiny):
    rows = jobs.feed_key_candidates(spark, sf_tiny).collect()
    assert Counter(r.feed for r in rows) == {"tracked": 15, "counters": 15, "manual": 7, "clicks": 3}


@pytest.mark.parametrize("most", [1, 3])
def test_close_pairs_match_all_pairs(spark, most):
    choose = random.Random(most)
    def texts(n):
        return {"".join(choose.choice("abäc ") for _ in range(choose.randrange(0, 12))) for _ in range(n)}
    left, right = texts(120), texts(120)
    got = {tuple(r) for r in close_pairs(*(spark.createDataFrame([(x,) for x in side], "t string") for side in (left, right)), most).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE l AS SELECT unnest(?) AS t", [sorted(left)])
    con.execute("CREATE TABLE r AS SELECT unnest(?) AS t", [sorted(right)])
    pairs = [(a, b, _edits(a, b)) for a, in con.execute("SELECT t FROM l").fetchall() for b, in con.execute("SELECT t FROM r").fetchall()]
    assert got == {p for p in pairs if p[2] <= most}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_aliases_are_proposed(spark):
    log = [(1, "manual", "2024-01-31_a.csv", ts("2024-02-01")), (2, "operator_aliases", "operator_aliases.csv", ts("2024-02-01"))]
    manual = [("2024-01-31", "S", operator, "1", "1", "0", 1) for operator in (" ORBIT  nj", "Orbit NY", "Orbit NY", "Vega", "Nothing alike", None)]
    aliases = [("Orbit NJ", "ORBNJ", None, 2), ("Orbit NX", "ORBNX", None, 2), ("Orbit NZ", None, None, 2), ("Vega", "VEGA", None, 2), ("  ", "BLANK", None, 2)]
    got = {tuple(r) for r in suggest_operator_aliases(make_tables(spark, log, manual=manual, operator_aliases=aliases)).collect()}
    assert got == {(" ORBIT  nj", "ORBNJ", 0, 1), ("Orbit NY", "ORBNJ", 1, 2), ("Orbit NY", "ORBNX", 1, 2)}


def test_statements_add_up_to_each_months_book(spark, sf_tiny):
    rows = jobs.monthly_settlement(spark, sf_tiny).collect()
    assert all(r.payable == r.commission + r.adjustment for r in rows)
    months = sorted({r.month for r in rows})
    for month in (months[1], months[-1]):
        following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        end = dt.datetime.combine(following, dt.time()) - dt.timedelta(microseconds=1)
        book = jobs.commission_as_of(spark, sf_tiny, str(end)).groupBy("marketing_source").agg(
            F.coalesce(F.sum("total_commission"), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(F.trunc("date", "month") == F.lit(month), F.col("total_commission"))), F.lit(0)).alias("own"))
        expected = {r.marketing_source: (r.total, r.own) for r in book.collect()}
        paid, own = Counter(), {}
        for r in rows:
            if r.month <= month:
                paid[r.marketing_source] += r.payable
            if r.month == month:
                own[r.marketing_source] = r.commission
        assert {s: (paid[s], own[s]) for s in expected} == expected
        assert all(paid[s] == 0 for s in paid if s not in expected)
