"""Column expressions shared by every job: feed parsing, formulas, money."""

from ledgerline.functions.parse import (
    DATE_PATTERN,
    MEASURE_PATTERN,
    feed_date,
    feed_date_is_valid,
    feed_date_text,
    measure,
    measure_is_valid,
)
from ledgerline.functions.formulas import (
    FORMULA_PREFIX,
    extract_formula,
    formula_is_allowed,
    formula_names,
    formula_text_is_allowed,
    paren_count,
)
from ledgerline.functions.money import (
    clamp_delta,
    guard_commission,
    month_start,
    null_safe_total,
    sum_or_null,
)

__all__ = [
    "DATE_PATTERN", "MEASURE_PATTERN", "feed_date", "feed_date_is_valid", "feed_date_text",
    "measure", "measure_is_valid", "FORMULA_PREFIX", "extract_formula", "formula_is_allowed",
    "formula_names", "formula_text_is_allowed", "paren_count", "clamp_delta", "guard_commission", "month_start",
    "null_safe_total", "sum_or_null",
]
