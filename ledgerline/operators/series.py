"""Daily series: calendar, dense grids, single-gap filling and differencing.

Every window here is partitioned by its series key, so a window never pulls a
whole table into one task; the ordered partition of one series is bounded by
the calendar length times the readings per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import clamp_delta


class CalendarError(ValueError):
    """Calendar bounds are missing or reversed."""


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def calendar_bounds(dates: DataFrame, column: str = "date") -> tuple[dt.date, dt.date] | None:
    """Earliest and latest non-NULL date of a column (one scalar aggregate)."""
    row = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def calendar_days(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; reversed bounds fail."""
    lo, hi = _as_date(start), _as_date(end)
    if lo > hi:
        raise CalendarError(f"calendar start {lo} is after its end {hi}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("date"))


def series_grid(rows: DataFrame, keys: list[str], start, end, placeholder: str = "placeholder") -> DataFrame:
    """Add a placeholder row for every calendar day on which a series has no row: its other columns are NULL and ``placeholder`` is true.

    Dates lie inside the calendar; a row without a date only makes its series
    known and is dropped. Each row brings the missing days just before it, and
    the last row of a series those after it, inside the series' own partition:
    the rows are read once, and no day is made that is not kept.
    """
    lo, hi = _as_date(start), _as_date(end)
    if lo > hi:
        raise CalendarError(f"calendar start {lo} is after its end {hi}")
    values = [f for f in rows.schema if f.name not in keys]

    def row(cells, filled_in: bool):
        return F.struct(*[cells.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in values], F.lit(filled_in).alias(placeholder))

    def days(first, last):
        return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    series, before = Window.partitionBy(*keys).orderBy("date"), F.date_sub(F.lit(lo), 1)
    placed = rows.withColumns({"_previous": F.coalesce(F.lag("date").over(series), before),
                               "_last": F.lead(F.lit(True)).over(series).isNull()})
    missing = F.concat(days(F.date_add("_previous", 1), F.date_sub("date", 1)),
                       F.when(F.col("_last"), days(F.date_add(F.coalesce("date", before), 1), F.lit(hi))).otherwise(F.array().cast("array<date>")))
    own = F.when(F.col("date").isNotNull(), F.array(row({f.name: F.col(f.name) for f in values}, False)))
    made = F.transform(missing, lambda day: row({"date": day}, True))
    return placed.select(*keys, F.explode(F.when(F.col("date").isNull(), made).otherwise(F.concat(own, made))).alias("_row")).select(*keys, "_row.*")


def fill_single_gaps(frame: DataFrame, keys: list[str], order: list[Column],
                     columns: dict[str, str], copies: str | None = None) -> DataFrame:
    """Fill a NULL that has non-NULL neighbours on both sides with their mean.

    ``columns`` maps each observed column to the filled column it produces.
    The mean is truncated toward zero; longer runs and edge gaps stay NULL,
    observed values never change. With ``copies`` the rows are collapsed
    identical rows: a NULL repeated two or more times has a NULL copy as a
    neighbour, so it is never filled.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    single = F.lit(True) if copies is None else (F.col(copies) == 1)
    filled = {}
    for observed, target in columns.items():
        prev, nxt = F.lag(observed).over(w), F.lead(observed).over(w)
        mean = F.call_function("div", prev.cast("bigint") + nxt.cast("bigint"), F.lit(2))
        filled[target] = F.coalesce(F.col(observed), F.when(single, mean.cast("int")))
    return frame.withColumns(filled)


def running_to_daily(frame: DataFrame, keys: list[str], order: str,
                     columns: dict[str, str]) -> DataFrame:
    """Turn running totals into daily changes against the previous row.

    The first row, a fall (reset) and a NULL total all give 0.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    deltas = {}
    for running, target in columns.items():
        deltas[target] = clamp_delta(F.col(running) - F.lag(running).over(w)).cast("bigint")
    return frame.withColumns(deltas)
