"""Commission formulas stored as text in the deals table.

A deal's comment reads ``total commision= <formula>`` (spelled so). The
formula is arithmetic over the day's measures. Before any formula reaches
Spark's expression parser it must pass :func:`formula_is_allowed`, which
admits only the measure names, unsigned integers, ``+ - *``, parentheses and
spaces, arranged as a well-formed expression. Nothing else (functions,
comments, SQL text, division) can get through.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker in the deals comment text that precedes the formula.
FORMULA_PREFIX = "total commision="

# The measures a formula may name.
FORMULA_VARIABLES = ("raw_earnings", "clicks", "signups")

# A resolved parenthesised group is replaced by this placeholder operand. It
# cannot merge with a neighbouring digit or name (as a literal would), and a
# formula containing it is rejected outright.
_GROUP_MARK = "#"
_OPERAND = r"(raw_earnings|clicks|signups|[0-9]+|#)"
_CHAIN = rf"{_OPERAND}( *[-+*] *{_OPERAND})*"
# An innermost parenthesised group; each pass replaces all of them by the mark.
_GROUP = rf"\( *{_CHAIN} *\)"
_FLAT = rf"^{_CHAIN}\z"


def extract_formula(comments: Column) -> Column:
    """The formula text: every occurrence of the marker removed, nothing else."""
    return F.replace(comments, F.lit(FORMULA_PREFIX), F.lit(""))


def paren_count(formula: Column) -> Column:
    """Number of opening parentheses, an upper bound on the nesting depth."""
    return F.length(formula) - F.length(F.replace(formula, F.lit("("), F.lit("")))


def formula_is_allowed(formula: Column) -> Column:
    """True when the trimmed formula is a well-formed allowed expression.

    Nested parentheses are resolved from the inside out: each pass replaces
    every innermost group by a placeholder, with one pass per opening
    parenthesis of the formula. NULL formulas yield NULL.
    """
    passes = F.sequence(F.lit(1), F.greatest(paren_count(formula), F.lit(1)))
    reduced = F.aggregate(passes, F.trim(formula), lambda text, _: F.regexp_replace(text, _GROUP, _GROUP_MARK))
    return reduced.rlike(_FLAT) & (F.instr(formula, _GROUP_MARK) == 0)


def formula_text_is_allowed(text: str | None) -> bool:
    """:func:`formula_is_allowed` for one formula held on the driver (same patterns)."""
    if text is None or _GROUP_MARK in text:
        return False
    reduced = text.strip(" ")
    while True:
        step = re.sub(_GROUP, _GROUP_MARK, reduced)
        if step == reduced:
            break
        reduced = step
    return re.fullmatch(_CHAIN, reduced) is not None


def formula_text_names(text: str, variable: str) -> bool:
    """True when a formula text mentions the given measure."""
    return variable in text


def formula_names(formula: Column, variable: str) -> Column:
    """True when an (allowed) formula mentions the given measure."""
    return F.instr(formula, variable) > 0
