"""Restatements: reports under an earlier lookup delivery or at a past moment.

Lookups (aliases, brand map, deals) have no validity dates, so a new delivery
restates all of history. These jobs show the effect of the newest delivery
against the previous one, and rebuild the final daily report from the loads
that existed at a chosen moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.formulas import extract_formula
from ledgerline.functions.money import month_start, sum_or_null
from ledgerline.plans.audits import rejected_deal_loads, rejected_feed_loads, snapshot_rows, snapshot_versions
from ledgerline.plans.reports import total_commission_by_source
from ledgerline.operators.rules import rule_book
from ledgerline.plans.tracked import daily_activity, mapped_clicks, price_activity, reported_commission_by_operator
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import RawTables


def _compare(previous: DataFrame, current: DataFrame, keys: list[str], value: str,
             previous_name: str, current_name: str, null_as_zero: bool = True) -> DataFrame:
    """Full comparison on keys (NULL keys compare equal), dropping unchanged groups."""
    p = previous.select(*keys, F.col(value).alias(previous_name))
    c = current.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col(value).alias(current_name))
    cond = [p[k].eqNullSafe(c[f"_c_{k}"]) for k in keys]
    joined = p.join(c, cond, "full")
    out = joined.select(*[F.coalesce(F.col(k), F.col(f"_c_{k}")).alias(k) for k in keys],
                        previous_name, current_name)
    if null_as_zero:
        diff = F.coalesce(F.col(current_name), F.lit(0)) - F.coalesce(F.col(previous_name), F.lit(0))
    else:
        diff = F.col(current_name) - F.col(previous_name)
    unchanged = (F.col(previous_name).isNotNull() & F.col(current_name).isNotNull()
                 & (F.col(previous_name) == F.col(current_name)))
    return out.withColumn("difference", diff.cast("bigint")).where(~unchanged)


def _has_version(tables: RawTables, dataset: str, version: int) -> bool:
    return snapshot_versions(tables, dataset).where(F.col("version") == version).limit(1).count() > 0


def alias_change_impact(tables: RawTables) -> DataFrame:
    """Monthly earnings per operator under the previous and the newest alias delivery."""
    schema = ("month date, operator string, previous_commission bigint, "
              "current_commission bigint, difference bigint")
    if not _has_version(tables, "operator_aliases", 2):
        return tables.spark.createDataFrame([], schema)
    previous = reported_commission_by_operator(tables, snapshot_rows(tables, "operator_aliases", 2))
    current = reported_commission_by_operator(tables, snapshot_rows(tables, "operator_aliases", 1))
    return _compare(previous, current, ["month", "operator"], "commission",
                    "previous_commission", "current_commission")


def brand_map_change_impact(tables: RawTables) -> DataFrame:
    """Monthly clicks per source under the previous and the newest brand map."""
    schema = ("month date, marketing_source string, previous_clicks bigint, "
              "current_clicks bigint, difference bigint")
    if not _has_version(tables, "brand_map", 2):
        return tables.spark.createDataFrame([], schema)

    def monthly(version: int) -> DataFrame:
        mapped = mapped_clicks(tables, snapshot_rows(tables, "brand_map", version))
        return mapped.groupBy(month_start(F.col("date")).alias("month"), "marketing_source").agg(
            sum_or_null("clicks").alias("clicks"))
    return _compare(monthly(2), monthly(1), ["month", "marketing_source"], "clicks",
                    "previous_clicks", "current_clicks")


def deal_repricing_impact(tables: RawTables) -> DataFrame:
    """Method-1 commission per (month, source) under the previous and the newest deals.

    The previous deals are the newest deals load made on an earlier calendar
    day than the current one; their broken rules price as NULL instead of
    failing the job.
    """
    schema = ("month date, marketing_source string, previous_commission bigint, "
              "current_commission bigint, difference bigint")
    versions = snapshot_versions(tables, "deals")
    current = versions.where(F.col("version") == 1).select(
        F.col("id").alias("_cur_id"), F.to_date("loaded_at").alias("_cur_day"))
    earlier = versions.join(current, F.to_date("loaded_at") < F.col("_cur_day")).agg(
        F.max("id").alias("id")).first()
    if earlier is None or earlier["id"] is None:
        return tables.spark.createDataFrame([], schema)
    raw = tables.table("deals")

    def deals_of(load_id) -> DataFrame:
        return raw.where(F.col("file_id") == F.lit(load_id)).select(
            "marketing_source", extract_formula(F.col("comments")).alias("calc_formula"))
    current_id = current.first()["_cur_id"]
    activity = daily_activity(tables)

    def monthly(deals: DataFrame, strict: bool) -> DataFrame:
        priced = price_activity(activity, rule_book(deals, tables.row_bound("deals")), strict=strict)
        return priced.groupBy(month_start(F.col("date")).alias("month"), "marketing_source").agg(
            sum_or_null("commission").alias("commission"))
    previous = monthly(deals_of(earlier["id"]), strict=False)
    now = monthly(deals_of(current_id), strict=True)
    p = previous.select("month", "marketing_source", F.col("commission").alias("previous_commission"))
    c = now.select(F.col("month").alias("_m"), F.col("marketing_source").alias("_s"),
                   F.col("commission").alias("current_commission"))
    joined = p.join(c, p["month"].eqNullSafe(c["_m"]) & p["marketing_source"].eqNullSafe(c["_s"]), "full")
    return joined.select(
        F.coalesce("month", "_m").alias("month"), F.coalesce("marketing_source", "_s").alias("marketing_source"),
        "previous_commission", "current_commission",
        (F.col("current_commission") - F.col("previous_commission")).cast("bigint").alias("difference"))


def state_as_of(tables: RawTables, cutoff) -> RawTables:
    """The raw state at ``cutoff``: loads made by then, minus loads that must be rejected.

    A feed load with any malformed date or measure text and a deals load that
    cannot price (NULL or disallowed formula, formula naming signups, no
    Default rule) count as never made, so an earlier delivery stays current.
    Their ids are written once: every later step asks which loads are current,
    and would otherwise check all feed rows again.
    """
    state = tables.as_of(cutoff)
    rejected = write_table(rejected_feed_loads(state).unionByName(rejected_deal_loads(state)), name="rejected-loads")
    return state.without_loads(rejected)


def commission_as_of(tables: RawTables, cutoff="2024-03-15 00:00:00") -> DataFrame:
    """The final daily report as it stood at ``cutoff``; no rows without a deals load."""
    state = state_as_of(tables, F.lit(cutoff).cast("timestamp_ntz"))
    schema = ("date date, marketing_source string, sol_1_commission bigint, "
              "sol_2_commission bigint, total_commission bigint")
    if state.log.where(F.col("dataset") == "deals").limit(1).count() == 0:
        return tables.spark.createDataFrame([], schema)
    return total_commission_by_source(state)
