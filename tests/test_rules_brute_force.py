"""Formula evaluation against Python arithmetic on random well-formed formulas."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.rules import apply_rules, rule_book

NAMES = ["raw_earnings", "clicks", "signups"]
LEAF = st.one_of(st.sampled_from(NAMES), st.integers(min_value=0, max_value=40).map(str))
FORMULA = st.recursive(
    LEAF,
    lambda inner: st.one_of(
        st.tuples(inner, st.sampled_from([" + ", "-", " * ", " - ", "*"]), inner).map("".join),
        inner.map(lambda f: f"({f})")),
    max_leaves=6)
VALUE = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))


def _python(formula: str, row: dict):
    if any(name in formula and row[name] is None for name in NAMES):
        return None
    return eval(formula, {}, dict(row))


@settings(max_examples=10, deadline=None)
@given(st.lists(FORMULA, min_size=1, max_size=6, unique=True),
       st.lists(st.tuples(VALUE, VALUE, VALUE), min_size=1, max_size=6))
def test_formulas_evaluate_like_python(spark, formulas, values):
    sources = [f"S{i}" for i in range(len(formulas))]
    deals = spark.createDataFrame([(s, f) for s, f in zip(sources, formulas)] + [("Default", "raw_earnings")],
                                  "marketing_source string, calc_formula string")
    rows = [(s, e, c, g) for s in sources for e, c, g in values]
    frame = spark.createDataFrame(rows, "marketing_source string, raw_earnings bigint, clicks bigint, signups bigint")
    got = apply_rules(frame, rule_book(deals)).collect()
    by_source = dict(zip(sources, formulas))
    for r in got:
        expected = _python(by_source[r["marketing_source"]], {n: r[n] for n in NAMES})
        assert r["formula_value"] == expected, (by_source[r["marketing_source"]], r)
