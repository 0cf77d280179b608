"""The final daily report, each day priced by the deals that were in force on it.

Deals carry no dates of validity, so the usual reports price all of history by
the newest delivery. Here a delivery takes effect on the day it was loaded: it
prices that day and later ones, until the next delivery. Days before the first
delivery are priced by the one with the lowest id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.formulas import extract_formula
from ledgerline.functions.money import guard_commission
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.operators.rules import RuleError, apply_dated_rules
from ledgerline.plans.counters import counter_earning_rows
from ledgerline.plans.reports import reconcile
from ledgerline.plans.tracked import KEYS, daily_activity
from ledgerline.sources.tables import RawTables


def loads_in_force(loads: list[tuple[int, dt.date]]) -> list[tuple[dt.date, int]]:
    """The deals load in force on every day from the one before the first load to the last load's day.

    ``loads`` are ids with their load days. The first entry also stands for all
    earlier days, the last one for all later days.
    """
    newest_of_day: dict[dt.date, int] = {}
    for load, day in loads:
        newest_of_day[day] = max(load, newest_of_day.get(day, load))
    first, last = min(newest_of_day), max(newest_of_day)
    out, current = [(first - dt.timedelta(days=1), min(load for load, _ in loads))], None
    for offset in range((last - first).days + 1):
        day = first + dt.timedelta(days=offset)
        if day in newest_of_day:
            current = newest_of_day[day] if current is None else max(current, newest_of_day[day])
        out.append((day, current))
    return out


def _with_deals(frame: DataFrame, in_force: list[tuple[dt.date, int]]) -> DataFrame:
    """Add ``deals_id``, the load in force on each row's date: an as-of join, as an equality on days within the loads' span."""
    days = frame.sparkSession.createDataFrame(in_force, "_day date, deals_id bigint")
    day = F.greatest(F.least(F.col("date"), F.lit(in_force[-1][0])), F.lit(in_force[0][0]))
    return frame.withColumn("_day", day).join(broadcast_if_small(days, len(in_force)), "_day", "left").drop("_day")


def commission_dated_deals(tables: RawTables) -> DataFrame:
    """Both commission methods and their total per (date, source), with the deals load that priced the row."""
    loads = [(r["id"], r["day"]) for r in tables.log.where((F.col("dataset") == "deals") & F.col("loaded_at").isNotNull())
             .select("id", F.to_date("loaded_at").alias("day")).collect()]  # one for each deals delivery
    if not loads:
        raise RuleError("no deals delivery has a load time")
    in_force = loads_in_force(loads)
    deals = tables.table("deals").where(F.col("file_id").isin(sorted({load for _, load in in_force}))).select(
        "file_id", "marketing_source", extract_formula(F.col("comments")).alias("calc_formula"))

    def priced(rows: DataFrame, *variables: str) -> DataFrame:
        valued = apply_dated_rules(_with_deals(rows, in_force), deals, ("raw_earnings", *variables), tables.row_bound("deals"))
        return valued.withColumn("commission", guard_commission(F.col("formula_value"), F.col("raw_earnings")))

    reported = priced(daily_activity(tables), "clicks", "signups").select(*KEYS, "commission")
    counted = priced(counter_earning_rows(tables), "clicks").select(*KEYS, "commission", "copies")
    return _with_deals(reconcile(reported, counted, KEYS, copies="copies"), in_force)
