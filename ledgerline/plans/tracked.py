"""Commission method 1: tracked plus manual daily earnings, priced per source.

Plan shape: the big tracked feed is filtered to current loads by a broadcast
join on the load id, validated and aggregated per (date, source) with a
map-side partial aggregate; clicks are pre-aggregated per (date, source)
before they meet the earnings, so a source with many click rows multiplies a
single number instead of fanning out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import guard_commission, month_start, sum_or_null
from ledgerline.operators.clean import (
    clean_brand_map,
    clean_clicks,
    clean_deals,
    clean_manual,
    clean_operator_map,
    clean_tracked,
)
from ledgerline.operators.lookups import attach_standard_operator, broadcast_if_small
from ledgerline.operators.rules import RuleBook, apply_rules, rule_book
from ledgerline.sources.tables import RawTables

KEYS = ["date", "marketing_source"]


def map_clicks(clicks: DataFrame, brand_map: DataFrame, bound: int | None = None) -> DataFrame:
    """Attach a marketing source to every click row through the brand map.

    Exact brand match (case counts, NULL never matches); a brand listed k
    times yields k rows; an unknown brand keeps one row with a NULL source.
    Click rows are never summed here. ``bound`` caps the map's rows.
    """
    lookup = broadcast_if_small(brand_map.select(F.col("brand").alias("_map_brand"),
                                                 "marketing_source"), bound)
    joined = clicks.join(lookup, clicks["brand"] == lookup["_map_brand"], "left")
    return joined.select("date", "marketing_source", "clicks")


def mapped_clicks(tables: RawTables, brand_map: DataFrame | None = None) -> DataFrame:
    """Current click rows with their marketing source (see :func:`map_clicks`)."""
    bound = tables.row_bound("brand_map")
    if brand_map is None:
        return tables.memo("mapped_clicks", lambda: map_clicks(clean_clicks(tables),
                                                               clean_brand_map(tables), bound))
    return map_clicks(clean_clicks(tables), brand_map, bound)


def tracked_daily_totals(tables: RawTables) -> DataFrame:
    """Tracked earnings, visits and signups summed per (date, source)."""
    return tables.memo("tracked_daily_totals", lambda: daily_totals(clean_tracked(tables)))


def daily_totals(tracked: DataFrame) -> DataFrame:
    return tracked.groupBy(*KEYS).agg(
        sum_or_null("raw_earnings").alias("raw_earnings"),
        sum_or_null("visits").alias("visits"),
        sum_or_null("signups").alias("signups"),
    )


def click_summary(mapped: DataFrame) -> DataFrame:
    """Per (date, non-NULL source): number of click rows and their click sum."""
    return (mapped.where(F.col("marketing_source").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("click_rows"), sum_or_null("clicks").alias("clicks")))


def merge_daily_activity(totals: DataFrame, manual: DataFrame, clicks: DataFrame,
                         keys: list[str] = KEYS) -> DataFrame:
    """One row per (date, source) of the tracked totals or the manual rows.

    A tracked total counts once per click row of its day and source (at least
    once), as joining unsummed clicks would; manual rows count once and get no
    clicks. Clicks reach only days with tracked totals; NULL sums become 0.
    """
    tracked_terms = (
        totals.join(clicks, keys, "left")
        .select(
            *keys,
            *[(F.col(c) * F.coalesce(F.col("click_rows"), F.lit(1))).alias(c)
              for c in ("raw_earnings", "visits", "signups")],
            F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        )
    )
    manual_terms = manual.select(
        *keys,
        F.col("raw_earnings").cast("bigint").alias("raw_earnings"),
        F.col("visits").cast("bigint").alias("visits"),
        F.col("signups").cast("bigint").alias("signups"),
        F.lit(None).cast("bigint").alias("clicks"),
    )
    return (
        tracked_terms.unionByName(manual_terms)
        .groupBy(*keys)
        .agg(
            sum_or_null("raw_earnings").alias("raw_earnings"),
            sum_or_null("visits").alias("visits"),
            sum_or_null("signups").alias("signups"),
            F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        )
    )


def daily_activity(tables: RawTables) -> DataFrame:
    """Tracked and manual daily earnings merged with clicks, per (date, source)."""
    return tables.memo("daily_activity", lambda: merge_daily_activity(
        tracked_daily_totals(tables), clean_manual(tables), click_summary(mapped_clicks(tables))))


def current_rule_book(tables: RawTables) -> RuleBook:
    """The rules of the current deals, chosen once per state."""
    return tables.memo("rule_book", lambda: rule_book(
        clean_deals(tables).select("marketing_source", "calc_formula"), tables.row_bound("deals")))


def price_activity(activity: DataFrame, book: RuleBook, strict: bool = True) -> DataFrame:
    """Daily activity plus the formula value and the guarded commission.

    Without ``strict``, rows whose rule cannot be used get a NULL commission
    instead of failing the job.
    """
    priced = apply_rules(activity, book, variables=("raw_earnings", "clicks", "signups"),
                         strict=strict)
    commission = guard_commission(F.col("formula_value"), F.col("raw_earnings"))
    if strict:
        return priced.withColumn("commission", commission)
    return (priced.withColumn("commission", F.when(F.col("rule_usable"), commission))
            .drop("rule_usable"))


def reported_commission_by_source(tables: RawTables, keep_value: bool = False) -> DataFrame:
    """Method 1 commission per (date, source)."""
    priced = tables.memo("reported_priced",
                         lambda: price_activity(daily_activity(tables), current_rule_book(tables)))
    columns = [*KEYS, "raw_earnings", "visits", "signups", "clicks", "commission"]
    return priced.select(*columns, "formula_value") if keep_value else priced.select(*columns)


def earning_terms(tables: RawTables) -> DataFrame:
    """Tracked and manual rows as (date, source, operator, measures), repeats kept."""
    cols = ["date", "marketing_source", "operator", "raw_earnings", "visits", "signups"]
    return clean_tracked(tables).select(*cols).unionByName(clean_manual(tables).select(*cols))


def monthly_operator_earnings(terms: DataFrame, aliases: DataFrame,
                              bound: int | None = None) -> DataFrame:
    """Monthly earnings per standard operator.

    Terms are first reduced per (month, spelling) — the alias join then runs
    on that small set, and a second aggregate adds spellings that share a
    standard code. Summation is linear, so this equals matching every row.
    """
    per_spelling = (terms.groupBy(month_start(F.col("date")).alias("month"), "operator")
                    .agg(sum_or_null("raw_earnings").alias("commission")))
    lookup = broadcast_if_small(aliases.select("variants", "std_operator"), bound)
    standardized = attach_standard_operator(per_spelling, lookup)
    return standardized.groupBy("month", "operator").agg(
        sum_or_null("commission").alias("commission"))


def reported_commission_by_operator(tables: RawTables, aliases: DataFrame | None = None) -> DataFrame:
    """Method 1 per (month, standard operator): tracked plus manual earnings, no deals."""
    if aliases is None:
        aliases = clean_operator_map(tables)
    return monthly_operator_earnings(earning_terms(tables), aliases,
                                     tables.row_bound("operator_aliases"))


def source_operator_monthly(tables: RawTables) -> DataFrame:
    """Monthly earnings, visits, signups and term count per (source, standard operator)."""
    per_spelling = (
        earning_terms(tables)
        .groupBy(month_start(F.col("date")).alias("month"), "marketing_source", "operator")
        .agg(sum_or_null("raw_earnings").alias("raw_earnings"),
             sum_or_null("visits").alias("visits"),
             sum_or_null("signups").alias("signups"),
             F.count(F.lit(1)).alias("rows"))
    )
    lookup = broadcast_if_small(clean_operator_map(tables).select("variants", "std_operator"),
                                tables.row_bound("operator_aliases"))
    standardized = attach_standard_operator(per_spelling, lookup)
    return standardized.groupBy("month", "marketing_source", "operator").agg(
        sum_or_null("raw_earnings").alias("raw_earnings"),
        sum_or_null("visits").alias("visits"),
        sum_or_null("signups").alias("signups"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
