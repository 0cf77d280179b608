"""The allowed-formula check against Python's own expression parser on random token strings."""

from __future__ import annotations

import ast
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.formulas import formula_is_allowed, formula_text_is_allowed

TOKENS = ["raw_earnings", "clicks", "signups", "7", "0", "25", "+", "-", "*", "/", "(", ")", " ", "x", ";"]
NAMES = {"raw_earnings", "clicks", "signups"}


def _well_formed(text: str) -> bool:
    """Binary + - * over the measure names and unsigned integers, nothing else."""
    if not re.fullmatch(r"[a-z_0-9+\-*() ]*", text):
        return False
    if any(w not in NAMES and not w.isdecimal() for w in re.findall(r"[a-z_0-9]+", text)):
        return False  # the parser below would take 0x7 for a number
    try:
        tree = ast.parse(re.sub(r"\b0+(\d)", r"\1", text.strip(" ")), mode="eval")
    except SyntaxError:
        return False

    def ok(node) -> bool:
        if isinstance(node, ast.BinOp):
            return isinstance(node.op, (ast.Add, ast.Sub, ast.Mult)) and ok(node.left) and ok(node.right)
        if isinstance(node, ast.Name):
            return node.id in NAMES
        return isinstance(node, ast.Constant) and type(node.value) is int and node.value >= 0
    return ok(tree.body)


TEXT = st.lists(st.sampled_from(TOKENS), min_size=1, max_size=9).map("".join)


@settings(max_examples=400, deadline=None)
@given(TEXT)
def test_driver_check_matches_parser(text):
    assert formula_text_is_allowed(text) == _well_formed(text), text


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=5, max_size=30))
def test_column_check_matches_driver_check(spark, texts):
    frame = spark.createDataFrame([(t,) for t in texts], "f string")
    got = [r[0] for r in frame.select(formula_is_allowed(F.col("f"))).collect()]
    assert [bool(g) for g in got] == [formula_text_is_allowed(t) for t in texts]
