"""Replaying the daily run for every day loads arrived, as one distributed plan.

For run day R the state is every valid load made before the end of R (loads
holding malformed text, and deals loads that cannot price, count as never
made). Instead of recomputing the reports once per run day, the replay uses
the fact that a load is the current delivery of its file for an *interval*
of run days: from the day it was made until the day a newer valid load of the
same file was made. Feed rows are reduced to per-load partial aggregates
once, each partial is expanded over the run days its load is current, and
every report step then simply carries ``run_day`` as one more key.

The expansion multiplies only the per-load partials and the click rows, which
the click pairing needs individually, by the length of their validity
interval, never the raw tracked rows. Counter gaps are filled once for each
span of run days without a change nearby, and only sums are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.formulas import extract_formula, formula_text_is_allowed
from ledgerline.functions.money import guard_commission, month_start, sum_or_null
from ledgerline.functions.parse import feed_date, feed_date_text, measure
from ledgerline.operators.copies import collapse_copies
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.operators.rules import DEFAULT_KEY, formula_case
from ledgerline.operators.series import fill_single_gaps, running_to_daily
from ledgerline.plans.audits import rejected_deal_loads, rejected_feed_loads
from ledgerline.plans.counters import SERIES, distinct_by_series
from ledgerline.plans.reports import reconcile
from ledgerline.plans.tracked import merge_daily_activity
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import RawTables

RUN = "run_day"


def run_days(log: DataFrame) -> DataFrame:
    """Each calendar day on which a load was made."""
    return log.where(F.col("loaded_at").isNotNull()).select(F.to_date("loaded_at").alias(RUN)).distinct()


def load_validity(tables: RawTables, days: DataFrame) -> DataFrame:
    """(id, dataset, run_day) for every run day in ``days`` on which a valid load is current.

    A load becomes current on the day it is made and stays current until the
    first day a valid load of the same file with a higher id is made.
    """
    rejected = rejected_feed_loads(tables).unionByName(rejected_deal_loads(tables)).distinct()
    valid = (tables.log.where(F.col("loaded_at").isNotNull())
             .join(rejected, "id", "left_anti")
             .withColumn("start", F.to_date("loaded_at")))
    later = Window.partitionBy("dataset", "file_name").orderBy(F.col("id").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    valid = valid.withColumn("stop", F.min("start").over(later))
    last = days.agg(F.max(RUN)).first()[0]
    spans = (valid.where(F.col("stop").isNull() | (F.col("stop") > F.col("start")))
             .select("id", "dataset", "file_name", F.explode(F.sequence(
                 F.col("start"), F.coalesce(F.date_sub("stop", 1), F.lit(last)))).alias(RUN)))
    return spans.join(broadcast_if_small(days), RUN).select("id", "dataset", "file_name", RUN)


def _expand(rows: DataFrame, validity: DataFrame, dataset: str) -> DataFrame:
    """Rows of a dataset's loads, repeated for every run day their load is current."""
    loads = validity.where(F.col("dataset") == dataset).select(F.col("id").alias("file_id"), RUN)
    return rows.join(loads, "file_id")


def _named(tables: RawTables, dataset: str) -> DataFrame:
    log = broadcast_if_small(tables.log.select(F.col("id").alias("file_id"), "file_name"), tables.row_bound())
    return tables.table(dataset).join(log, "file_id")


def _feed_date() -> F.Column:
    return feed_date(feed_date_text(F.col("date"), F.col("file_name")))


def replay_daily_runs(tables: RawTables) -> DataFrame:
    """Per (run day, month): both methods' commission and row count of that day's final report."""
    return (replayed_reports(tables, run_days(tables.log)).groupBy(RUN, month_start(F.col("date")).alias("month"))
            .agg(sum_or_null("sol_1_commission").alias("sol_1_commission"),
                 sum_or_null("sol_2_commission").alias("sol_2_commission"),
                 sum_or_null("total_commission").alias("total_commission"),
                 F.count(F.lit(1)).alias("rows")))


def monthly_settlement(tables: RawTables) -> DataFrame:
    """Per statement month and source: the month's own commission, and what earlier months changed since the last statement.

    The book of a month is the final report after the month's last load. All
    books come from one replay. Each source's total is paid less what the
    statement before had paid in all, so payables always add up to the newest book.
    """
    days = run_days(tables.log).groupBy(month_start(F.col(RUN)).alias("month")).agg(F.max(RUN).alias(RUN))
    months = sorted(r["month"] for r in days.select("month").collect())  # one for each statement
    own = F.sum(F.when(month_start(F.col("date")) == month_start(F.col(RUN)), F.col("total_commission")))
    books = write_table(replayed_reports(tables, days.select(RUN)).groupBy(month_start(F.col(RUN)).alias("month"), "marketing_source").agg(
        F.coalesce(own, F.lit(0)).alias("commission"), F.coalesce(F.sum("total_commission"), F.lit(0)).alias("payable")), name="books")
    following = tables.spark.createDataFrame(list(zip(months, months[1:])), "month date, next date")
    paid = books.join(broadcast_if_small(following, len(months)), "month").select(
        F.col("next").alias("month"), "marketing_source", F.lit(0).alias("commission"), (-F.col("payable")).alias("payable"))
    return books.unionByName(paid).groupBy("month", "marketing_source").agg(
        F.sum("commission").alias("commission"), F.sum("payable").alias("payable")).select(
        "month", "marketing_source", "commission", (F.col("payable") - F.col("commission")).alias("adjustment"), "payable")


def filled_totals(tables: RawTables, validity: DataFrame) -> DataFrame:
    """Filled counter totals per date and source: ``total_earnings`` holds on run days from ``start`` to before ``stop``.

    A filled reading depends only on the readings of its own day and of the
    days before and after. So each day of a series is filled once for every
    span of run days on which the same loads hold those three days, not once
    for every run day. Several rows of a date and source add up.
    """
    spans = validity.where(F.col("dataset") == "counters").groupBy(F.col("id").alias("file_id")).agg(
        F.min(RUN).alias("_from"), F.date_add(F.max(RUN), 1).alias("_until"))
    readings = _named(tables, "counters").select(
        "file_id", _feed_date().alias("date"), *SERIES, measure(F.col("total_earnings")).alias("raw_total_earnings")).join(
        broadcast_if_small(spans, tables.row_bound()), "file_id").drop("file_id").dropna(subset=["date", *SERIES])
    near = distinct_by_series(readings, tables.row_bound("counters")).withColumn(
        "day", F.explode(F.array(F.date_sub("date", 1), "date", F.date_add("date", 1))))
    series_day = Window.partitionBy(*SERIES, "day")
    edges = F.array_union(F.collect_set("_from").over(series_day), F.collect_set("_until").over(series_day))
    parts = near.withColumn("_edges", edges).withColumn("start", F.explode(
        F.filter("_edges", lambda edge: (edge >= F.col("_from")) & (edge < F.col("_until"))))).withColumn(
        "stop", F.array_min(F.filter("_edges", lambda edge: edge > F.col("start"))))

    # A day without a reading of its own gets a NULL reading between its neighbours.
    state = [*SERIES, "day", "start", "stop"]
    whole = Window.partitionBy(*state)
    bare = ~F.max(F.col("date") == F.col("day")).over(whole) & (F.row_number().over(whole.orderBy("date")) == 1)
    own = F.struct("date", "raw_total_earnings", "copies")
    gap = F.struct(F.col("day").alias("date"), F.lit(None).cast("int").alias("raw_total_earnings"), F.lit(1).cast("bigint").alias("copies"))
    dense = parts.withColumn("_bare", bare).select(*state, F.explode(
        F.when(F.col("_bare"), F.array(own, gap)).otherwise(F.array(own))).alias("_row")).select(*state, "_row.*")
    filled = fill_single_gaps(dense, state, [F.col("date").asc(), F.col("raw_total_earnings").asc_nulls_last()],
                              {"raw_total_earnings": "total_earnings"}, copies="copies")
    return filled.where(F.col("date") == F.col("day")).groupBy("date", "marketing_source", "start", "stop").agg(
        sum_or_null(F.col("total_earnings") * F.col("copies")).alias("total_earnings"))


def replayed_reports(tables: RawTables, days: DataFrame) -> DataFrame:
    """The final daily report as each run day in ``days`` would have produced it: ``run_day`` and the report's columns."""
    spark = tables.spark
    validity = broadcast_if_small(write_table(load_validity(tables, days), name="load-validity"))
    keys = [RUN, "date", "marketing_source"]

    # Method 1: per-load partials of the earnings feeds, expanded over run days.
    def partials(dataset: str) -> DataFrame:
        return (_named(tables, dataset)
                .groupBy("file_id", _feed_date().alias("date"), "marketing_source")
                .agg(*[sum_or_null(measure(F.col(c))).alias(c) for c in ("raw_earnings", "visits", "signups")]))
    totals = _expand(partials("tracked"), validity, "tracked").groupBy(*keys).agg(
        *[sum_or_null(c).alias(c) for c in ("raw_earnings", "visits", "signups")])
    manual = _expand(partials("manual"), validity, "manual")

    brand_map = _expand(tables.table("brand_map"), validity, "brand_map").select(
        F.col(RUN).alias("_map_run"), F.col("brand").alias("_map_brand"), "marketing_source")
    clicks = _expand(_named(tables, "clicks").select(
        "file_id", _feed_date().alias("date"), "brand", measure(F.col("clicks")).alias("clicks")),
        validity, "clicks")
    mapped = clicks.join(brand_map, (F.col(RUN) == F.col("_map_run")) & (F.col("brand") == F.col("_map_brand")),
                         "left").select(RUN, "date", "marketing_source", "clicks")
    click_summary = (mapped.where(F.col("marketing_source").isNotNull()).groupBy(*keys)
                     .agg(F.count(F.lit(1)).alias("click_rows"), sum_or_null("clicks").alias("clicks")))
    activity = merge_daily_activity(totals, manual, click_summary, keys)

    # Rules of the deals load current on each run day.
    deals = _expand(tables.table("deals").select(
        "file_id", "marketing_source", extract_formula(F.col("comments")).alias("calc_formula")),
        validity, "deals")
    rules = deals.groupBy(RUN, "marketing_source").agg(F.min("calc_formula").alias("formula"))
    formulas = tuple(sorted(r[0] for r in rules.select("formula").distinct().collect() if r[0] is not None))
    usable = [i for i, text in enumerate(formulas) if formula_text_is_allowed(text)]
    ids = F.broadcast(spark.createDataFrame([(t, i) for i, t in enumerate(formulas)], "formula string, _fid int"))
    keyed = rules.join(ids, "formula").select(RUN, F.col("marketing_source").alias("_key"), "_fid")
    defaults = (keyed.where(F.col("_key") == DEFAULT_KEY)
                .select(RUN, F.col("_fid").alias("_default")))
    own = keyed.where(F.col("_key") != DEFAULT_KEY).withColumnRenamed(RUN, "_own_run")

    def price(frame: DataFrame, variables: tuple[str, ...]) -> DataFrame:
        joined = (frame.join(defaults, RUN)
                  .join(own, (F.col(RUN) == F.col("_own_run")) & (F.col("marketing_source") == F.col("_key")),
                        "left")
                  .drop("_own_run", "_key"))
        rule_id = F.coalesce(F.col("_fid"), F.col("_default"))
        operands = {v: f"_op_{v}" for v in variables}
        joined = joined.withColumns({alias: F.col(v).cast("bigint") for v, alias in operands.items()})
        missing = [v for v in ("raw_earnings", "clicks", "signups") if v not in variables]
        ids_ok = [i for i in usable if not any(v in formulas[i] for v in missing)]
        value = formula_case(rule_id, formulas, ids_ok, operands)
        return joined.withColumn("commission", guard_commission(value, F.col("raw_earnings")))

    method_1 = price(activity, ("raw_earnings", "clicks", "signups")).select(*keys, "commission")

    # Method 2: every source with a reading has one running total per day of the run day's calendar.
    present = _expand(_named(tables, "counters").groupBy("file_id", "marketing_source").agg(
        F.min(_feed_date()).alias("_lo"), F.max(_feed_date()).alias("_hi")), validity, "counters")
    bounds = present.groupBy(RUN).agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    grid = (present.select(RUN, "marketing_source").distinct().join(bounds, RUN)
            .select(RUN, "marketing_source", F.explode(F.sequence("_lo", "_hi")).alias("date")))
    runs = F.array(*[F.lit(r[RUN]) for r in days.collect()]).cast("array<date>")  # one for each run day
    totals = filled_totals(tables, validity).withColumn(RUN, F.explode(
        F.filter(runs, lambda run: (run >= F.col("start")) & (run < F.col("stop")))))
    running = grid.join(totals.groupBy(*keys).agg(sum_or_null("total_earnings").alias("running_total_earnings")), keys, "left")
    daily = running_to_daily(running, [RUN, "marketing_source"], "date", {"running_total_earnings": "raw_earnings"})
    click_rows = collapse_copies(mapped.where(F.col("marketing_source").isNotNull()).select(
        *[F.col(c).alias(f"_c_{c}") for c in keys], "clicks"), [f"_c_{c}" for c in keys] + ["clicks"])
    paired = daily.join(click_rows, [daily[c] == click_rows[f"_c_{c}"] for c in keys], "left").select(
        *keys, "raw_earnings", "clicks", "copies")
    method_2 = price(paired, ("raw_earnings", "clicks")).select(*keys, "commission", "copies")

    return reconcile(method_1, method_2, keys, copies="copies")
