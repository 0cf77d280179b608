"""Feed-date and measure rules against plain-Python readings of them, on random text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.parse import feed_date, feed_date_is_valid, feed_date_text, measure, measure_is_valid


def _date(text: str):
    text = text.replace("/", "-")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?", text):
        return False, None
    try:
        return True, dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return False, None


def _measure(text: str):
    core = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", core) or not -2**31 <= int(core) < 2**31:
        return False, None
    return True, int(core)


YEAR = st.sampled_from(["2024", "2023", "1999", "24", "20245"])
TWO = st.sampled_from(["01", "02", "12", "13", "29", "30", "31", "00", "1", "5", "123"])
SEP = st.sampled_from(["-", "/", "."])
TIME = st.sampled_from(["", " 00:00:00", " 0:0:5", " 23:59:59", " 1:2", "T00:00:00", " 00:00:000", "  00:00:00", "\n"])
DATES = st.builds(lambda y, s1, m, s2, d, t: f"{y}{s1}{m}{s2}{d}{t}", YEAR, SEP, TWO, SEP, TWO, TIME)
MEASURES = st.lists(st.sampled_from([" ", "-", "+", "0", "1", "7", "9", ".", ",", "e", "\t"]), max_size=12).map("".join)


@settings(max_examples=6, deadline=None)
@given(st.lists(DATES, min_size=20, max_size=80), st.lists(MEASURES, min_size=20, max_size=80))
def test_rules_match_plain_python(spark, dates, measures):
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    text = feed_date_text(F.col("d"), F.lit("2000-01-01_x.csv"))
    for raw, row in zip(dates, df.select(feed_date_is_valid(text).alias("ok"), feed_date(text).alias("v")).collect()):
        ok, value = _date(raw)
        assert row["ok"] is ok, raw
        if ok:
            assert row["v"] == value, raw
    mf = spark.createDataFrame([(m,) for m in measures], "m string")
    for raw, row in zip(measures, mf.select(measure_is_valid(F.col("m")).alias("ok"), measure(F.col("m")).alias("v")).collect()):
        ok, value = _measure(raw)
        assert row["ok"] is ok, repr(raw)
        if ok:
            assert row["v"] == value, repr(raw)
