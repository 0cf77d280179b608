"""Commission method 2: scraped running totals turned into daily earnings.

Readings are densified to one row per series and calendar day (missing days
as NULL readings), single missing readings are filled from their neighbours,
totals are added across operators per (date, source) and differenced against
the previous calendar day. All windows are partitioned by series or source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import guard_commission, month_start, sum_or_null
from ledgerline.functions.parse import feed_date, feed_date_text
from ledgerline.operators.clean import clean_counters, clean_operator_map
from ledgerline.operators.copies import collapse_copies, expand_copies
from ledgerline.operators.lookups import attach_standard_operator, broadcast_if_small
from ledgerline.operators.rules import apply_rules
from ledgerline.operators.series import (
    calendar_bounds,
    calendar_days,
    fill_single_gaps,
    running_to_daily,
    series_grid,
)
from ledgerline.operators.versions import current_rows
from ledgerline.plans.tracked import KEYS, current_rule_book, mapped_clicks
from ledgerline.sources.tables import RawTables

SERIES = ["operator", "marketing_source"]
#: Readings that one task sorts by series, about 100 bytes each in memory.
READINGS_PER_TASK = 250_000


def default_calendar(tables: RawTables) -> tuple[dt.date, dt.date] | None:
    """Earliest and latest feed date among current counter readings.

    Reads only the date text of current rows; malformed text fails the job.
    """
    def build():
        text = feed_date_text(F.col("date"), F.col("file_name"))
        day = feed_date(text)
        dates = current_rows(tables, "counters").select(
            F.when(text.isNull() | day.isNotNull(), day)
            .otherwise(F.raise_error(F.concat(F.lit("malformed feed date: "), text)).cast("date")).alias("date"))
        return calendar_bounds(dates)
    return tables.memo("calendar", build)


def calendar(tables: RawTables, start=None, end=None) -> DataFrame:
    """The inclusive daily calendar (bounds default to the counter readings)."""
    if start is None or end is None:
        bounds = default_calendar(tables)
        if bounds is None:
            return tables.spark.createDataFrame([], "date date")
        start = bounds[0] if start is None else start
        end = bounds[1] if end is None else end
    return calendar_days(tables.spark, start, end)


def distinct_by_series(readings: DataFrame, readings_bound: int) -> DataFrame:
    """Distinct rows with their copy count, hash-partitioned by series.

    ``readings_bound``, the most rows there can be, sets the number of
    partitions, so that a task holds no more rows as the feed grows. Copies are
    first counted apart for each part of the input: a reading repeated very
    often is then counted by many tasks.
    """
    columns = readings.columns
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings_bound // READINGS_PER_TASK))
    spread = readings.withColumn("_part", F.spark_partition_id()).repartition(tasks, *SERIES, "date", "_part")
    return (collapse_copies(spread, [*columns, "_part"]).repartition(tasks, *SERIES)
            .groupBy(*columns).agg(F.sum("copies").alias("copies")))


def densify(readings: DataFrame, start, end, readings_bound: int) -> DataFrame:
    """Distinct readings per series day with their copy count, or one NULL placeholder.

    Placeholders are made and gaps filled inside the partitioning of
    :func:`distinct_by_series`, so the readings are scanned once and the grid
    is never shuffled. Readings with a NULL key never match (their series keeps
    only placeholders) and readings outside the calendar drop out.
    """
    distinct = distinct_by_series(readings.select(
        "date", *SERIES, F.col("total_earnings").alias("raw_total_earnings"),
        F.col("visits").alias("raw_visits")), readings_bound)
    counts = F.col("operator").isNotNull() & F.col("marketing_source").isNotNull() & F.col("date").between(F.lit(start), F.lit(end))
    return series_grid(distinct.withColumn("date", F.when(counts, F.col("date"))), SERIES, start, end).select(
        "date", "operator", "marketing_source", "raw_total_earnings", "raw_visits", F.coalesce("copies", F.lit(1)).alias("copies"))


def filled_series(tables: RawTables, start=None, end=None) -> DataFrame:
    """Distinct dense readings per series with ``copies``, single missing readings filled."""
    def build():
        if start is None or end is None:
            bounds = default_calendar(tables)
            if bounds is None:
                return tables.spark.createDataFrame(
                    [], "date date, operator string, marketing_source string, raw_total_earnings int, "
                        "total_earnings int, raw_visits int, visits int, copies bigint")
            lo, hi = bounds
        else:
            lo, hi = start, end
        dense = densify(clean_counters(tables), lo if start is None else start, hi if end is None else end,
                        tables.row_bound("counters"))
        order = [F.col("date").asc(), F.col("raw_total_earnings").asc_nulls_last(),
                 F.col("raw_visits").asc_nulls_last()]
        filled = fill_single_gaps(dense, SERIES, order,
                                  {"raw_total_earnings": "total_earnings", "raw_visits": "visits"},
                                  copies="copies")
        return filled.select("date", "operator", "marketing_source", "raw_total_earnings",
                             "total_earnings", "raw_visits", "visits", "copies")
    if start is None and end is None:
        return tables.memo("filled_series", build)
    return build()


def filled_counters(tables: RawTables, start=None, end=None) -> DataFrame:
    """Dense daily readings per series, single missing readings filled; one row per reading."""
    return expand_copies(filled_series(tables, start, end))


def counter_daily_earnings(tables: RawTables) -> DataFrame:
    """Daily earnings and visits per (date, source) from the filled running totals."""
    def build():
        # Identical readings count once per copy.
        totals = filled_series(tables).groupBy(*KEYS).agg(
            sum_or_null(F.col("total_earnings") * F.col("copies")).alias("running_total_earnings"),
            sum_or_null(F.col("visits") * F.col("copies")).alias("running_total_visits"))
        daily = running_to_daily(totals, ["marketing_source"], "date",
                                 {"running_total_earnings": "raw_earnings",
                                  "running_total_visits": "visits"})
        return daily.select(*KEYS, "running_total_earnings", "running_total_visits",
                            "raw_earnings", "visits")
    return tables.memo("counter_daily_earnings", build)


def attach_click_rows(daily: DataFrame, mapped: DataFrame) -> DataFrame:
    """Pair each daily row with the click rows of its date and non-NULL source.

    Identical click rows are collapsed first, so each output row stands for
    ``copies`` click rows with the same clicks value (NULL ``copies`` and
    ``clicks`` when the day has none). A (date, source) with many repeated
    click rows thus joins as a handful of rows instead of skewing one task.
    """
    clicks = collapse_copies(
        mapped.where(F.col("marketing_source").isNotNull()).select(
            F.col("date").alias("_c_date"), F.col("marketing_source").alias("_c_source"), "clicks"),
        ["_c_date", "_c_source", "clicks"])
    cond = (daily["date"] == clicks["_c_date"]) & (daily["marketing_source"] == clicks["_c_source"])
    return daily.join(clicks, cond, "left").drop("_c_date", "_c_source")


def counter_earning_rows(tables: RawTables) -> DataFrame:
    """Daily counter earnings paired with their click rows, ready to be priced."""
    return attach_click_rows(counter_daily_earnings(tables).select(*KEYS, "raw_earnings", "visits"), mapped_clicks(tables))


def counter_commission_by_source(tables: RawTables, keep_value: bool = False,
                                 collapsed: bool = False) -> DataFrame:
    """Method 2 commission per (date, source) and click row.

    With ``collapsed`` identical rows come once with their ``copies`` count.
    """
    def build():
        priced = apply_rules(counter_earning_rows(tables), current_rule_book(tables), variables=("raw_earnings", "clicks"),
                             strict=True)
        return priced.withColumn("commission",
                                 guard_commission(F.col("formula_value"), F.col("raw_earnings")))
    priced = tables.memo("counter_priced", build)
    columns = [*KEYS, "raw_earnings", "visits", "clicks", "commission"]
    if collapsed:
        return priced.select(*columns, "copies")
    return expand_copies(priced.select(*columns, *(["formula_value"] if keep_value else []), "copies"))


def peak_growth(peaks: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``growth``: the peak minus the peak of the previous month present for the keys.

    The first month's growth is its whole peak; a NULL earlier peak counts as
    0; growth is never clamped, so a falling peak is negative.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    previous = F.coalesce(F.lag("peak").over(w).cast("bigint"), F.lit(0).cast("bigint"))
    return peaks.withColumn("growth", F.col("peak").cast("bigint") - previous)


def counter_commission_by_operator(tables: RawTables) -> DataFrame:
    """Method 2 per (month, standard operator): growth of the monthly peak reading.

    Peaks are taken per (month, spelling) first; the alias join then runs on
    that small set and a second MAX merges spellings of one standard code
    (MAX over a union equals MAX of the parts, and repeats do not change it).
    """
    per_spelling = (clean_counters(tables)
                    .groupBy(month_start(F.col("date")).alias("month"), "operator")
                    .agg(F.max("total_earnings").alias("peak")))
    lookup = broadcast_if_small(clean_operator_map(tables).select("variants", "std_operator"),
                                tables.row_bound("operator_aliases"))
    peaks = attach_standard_operator(per_spelling, lookup).groupBy("month", "operator").agg(
        F.max("peak").alias("peak"))
    return peak_growth(peaks, ["operator"]).select(
        "month", "operator", F.col("growth").alias("commission"))


def series_monthly_growth(tables: RawTables) -> DataFrame:
    """Per series and month: peak reading and its growth (no aliases, no filling)."""
    peaks = (clean_counters(tables)
             .groupBy(month_start(F.col("date")).alias("month"), *SERIES)
             .agg(F.max("total_earnings").alias("peak")))
    return peak_growth(peaks, SERIES).select("month", "operator", "marketing_source", "peak", "growth")
