"""The dense gap fill against a plain-Python reading of the rule, on random series."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import make_tables, ts
from ledgerline.plans import counters

DAYS = [dt.date(2024, 3, 25) + dt.timedelta(days=i) for i in range(6)]
VALUE = st.one_of(st.none(), st.sampled_from([-7, 0, 3, 100]))
READING = st.tuples(st.sampled_from(["S1", "S2"]), st.integers(min_value=0, max_value=5), VALUE, VALUE)


def _expected(readings):
    lo = min(DAYS[d] for _, d, _, _ in readings)
    hi = max(DAYS[d] for _, d, _, _ in readings)
    out = []
    for source in sorted({r[0] for r in readings}):
        rows = []
        day = lo
        while day <= hi:
            found = [(te, v) for s, d, te, v in readings if s == source and DAYS[d] == day]
            rows += [(day, te, v) for te, v in found] if found else [(day, None, None)]
            day += dt.timedelta(days=1)
        rows.sort(key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] is None, r[2] or 0))

        def fill(i, k):
            if rows[i][k] is not None:
                return rows[i][k]
            if 0 < i < len(rows) - 1 and rows[i - 1][k] is not None and rows[i + 1][k] is not None:
                total = rows[i - 1][k] + rows[i + 1][k]
                return int(total / 2)          # truncated toward zero
            return None
        out += [(r[0], source, r[1], fill(i, 1), r[2], fill(i, 2)) for i, r in enumerate(rows)]
    return collections.Counter(out)


@settings(max_examples=20, deadline=None)
@given(st.lists(READING, min_size=1, max_size=14))
def test_fill_matches_brute_force(spark, readings):
    log = [(i + 1, "counters", f"{DAYS[i]:%Y-%m-%d}_a.csv", ts(f"{DAYS[i]:%Y-%m-%d}")) for i in range(6)]
    raw = [(f"{DAYS[d]:%Y-%m-%d}", s, "Op", "US", None if te is None else str(te),
            None if v is None else str(v), d + 1) for s, d, te, v in readings]
    got = counters.filled_counters(make_tables(spark, log, counters=raw)).collect()
    actual = collections.Counter((r["date"], r["marketing_source"], r["raw_total_earnings"], r["total_earnings"],
                                  r["raw_visits"], r["visits"]) for r in got)
    assert actual == _expected(readings)
