"""Audits of the raw state: data quality, lineage, lookups and load history.

These reports help maintain the feeds and lookup tables (unknown aliases and
brands, conflicting deals), find broken or suspicious deliveries (malformed
values, corrections, repeats, empty replacements, orphaned rows) and inspect
counter series (gaps, resets, duplicate readings). All are aggregates over
whole tables. Row-content comparisons are exact: per-load hash fingerprints
only rule out pairs that differ, and the remaining candidates are grouped on
the full row, where NULLs compare equal, as in set semantics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.formulas import formula_is_allowed, formula_names
from ledgerline.functions.money import month_start, sum_or_null
from ledgerline.functions.parse import (
    feed_date_is_valid,
    feed_date_text,
    measure,
    measure_is_valid,
)
from ledgerline.operators.clean import (
    clean_brand_map,
    clean_clicks,
    clean_counters,
    clean_deals,
    clean_manual,
    clean_operator_map,
    clean_tracked,
    typed_feed,
)
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.operators.rules import DEFAULT_KEY
from ledgerline.operators.versions import current_loads, latest_loads
from ledgerline.plans.counters import SERIES, default_calendar
from ledgerline.plans.tracked import daily_activity
from ledgerline.sources.tables import (
    AMOUNT_COLUMN,
    COLUMNS,
    FEED_TABLES,
    MEASURES,
    RAW_TABLES,
    RawTables,
)

def _log_names(tables: RawTables) -> DataFrame:
    """Load id to file name and currency, small enough to broadcast after a check."""
    def build():
        current_ids = latest_loads(tables.log).select(F.col("id").alias("_cur_id"))
        log = tables.log.select(F.col("id").alias("_log_id"), F.col("dataset").alias("_log_dataset"),
                                F.col("file_name"), F.col("loaded_at"))
        named = log.join(current_ids, log["_log_id"] == current_ids["_cur_id"], "left").select(
            "_log_id", "_log_dataset", "file_name", "loaded_at",
            F.col("_cur_id").isNotNull().alias("is_current"))
        return broadcast_if_small(named, tables.row_bound())
    return tables.memo("log_names", build)


# Data quality ---------------------------------------------------------------

def bad_feed_cells(tables: RawTables) -> DataFrame:
    """Every malformed date or measure cell in every delivery of the four feeds.

    Rows with a bad cell are picked by a plain filter, as few hold one. Their
    cells are then unpivoted with a filtered array (only bad cells leave the
    row) and counted per (table, load, column, value) with a partial aggregate.
    """
    log = _log_names(tables)
    parts = []
    for dataset, table in FEED_TABLES.items():
        raw = tables.table(dataset)
        rows = raw.join(log, raw["file_id"] == log["_log_id"], "left")
        text = feed_date_text(F.col("date"), F.col("file_name"))
        date_bad = text.isNotNull() & ~feed_date_is_valid(text)
        checks = {"date": date_bad, **{name: ~measure_is_valid(F.col(name)) for name in MEASURES[dataset]}}
        cells = [F.struct(F.lit(name).alias("column"), F.col(name).alias("value"), is_bad.alias("bad"))
                 for name, is_bad in checks.items()]
        bad = F.filter(F.array(*cells), lambda c: c["bad"])
        parts.append(
            rows.where(reduce(Column.__or__, checks.values())).select(F.lit(table).alias("table"), "file_id", "file_name",
                        F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
                        F.explode(bad).alias("cell"))
            .select("table", "file_id", F.col("cell.column").alias("column"),
                    F.col("cell.value").alias("value"), "file_name", "is_current"))
    cells = reduce(DataFrame.unionByName, parts)
    return (cells.groupBy("table", "file_id", "column", "value")
            .agg(F.first("file_name").alias("file_name"),
                 F.count(F.lit(1)).alias("bad_cells"),
                 F.first("is_current").alias("is_current"))
            .select("table", "file_id", "column", "value", "file_name", "bad_cells", "is_current"))


def rejected_feed_loads(tables: RawTables) -> DataFrame:
    """Ids of feed loads holding any malformed date or measure text."""
    return bad_feed_cells(tables).select(F.col("file_id").alias("id")).distinct()


def deal_rule_problems(tables: RawTables) -> DataFrame:
    """Problems of every deals delivery that would break or mislead pricing."""
    log = _log_names(tables)
    raw = tables.table("deals")
    deals = raw.join(log, raw["file_id"] == log["_log_id"], "left").select(
        "file_id", "marketing_source",
        F.replace(F.col("comments"), F.lit("total commision="), F.lit("")).alias("calc_formula"),
        F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"))
    allowed = formula_is_allowed(F.col("calc_formula"))
    per_row = deals.select(
        "file_id", "marketing_source", "calc_formula", "is_current",
        F.when(F.col("calc_formula").isNull(), F.lit("null_formula"))
        .when(~allowed, F.lit("bad_formula"))
        .when(formula_names(F.col("calc_formula"), "signups"), F.lit("uses_signups"))
        .alias("problem"),
    ).where(F.col("problem").isNotNull())
    duplicate = (deals.groupBy("file_id", "marketing_source", "is_current")
                 .agg(F.countDistinct("calc_formula").alias("formulas"))
                 .where(F.col("formulas") >= 2)
                 .select("file_id", "marketing_source", F.lit(None).cast("string").alias("calc_formula"),
                         F.lit("duplicate_key").alias("problem"), "is_current"))
    loads = (tables.log.where(F.col("dataset") == "deals").select(F.col("id").alias("file_id"))
             .unionByName(deals.select("file_id")).distinct())
    with_default = deals.where(F.col("marketing_source") == DEFAULT_KEY).select("file_id").distinct()
    no_default = (loads.join(with_default, "file_id", "left_anti")
                  .join(log, F.col("file_id") == log["_log_id"], "left")
                  .select("file_id", F.lit(None).cast("string").alias("marketing_source"),
                          F.lit(None).cast("string").alias("calc_formula"),
                          F.lit("no_default").alias("problem"),
                          F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current")))
    return (per_row.select("file_id", "marketing_source", "calc_formula", "problem", "is_current")
            .unionByName(duplicate).unionByName(no_default))


def rejected_deal_loads(tables: RawTables) -> DataFrame:
    """Ids of deals loads that cannot price: NULL, disallowed or signups formulas, no Default."""
    return deal_rule_problems(tables).where(F.col("problem") != "duplicate_key").select(
        F.col("file_id").alias("id")).distinct()


# Lookup maintenance -----------------------------------------------------------

def _spellings(tables: RawTables) -> DataFrame:
    parts = [clean_tracked(tables).select(F.lit("tracked").alias("feed"), "operator",
                                          F.col("raw_earnings").cast("bigint").alias("amount")),
             clean_manual(tables).select(F.lit("manual").alias("feed"), "operator",
                                         F.col("raw_earnings").cast("bigint").alias("amount")),
             clean_counters(tables).select(F.lit("counters").alias("feed"), "operator",
                                           F.col("total_earnings").cast("bigint").alias("amount"))]
    return reduce(DataFrame.unionByName, parts)


def standardize_operators(tables: RawTables) -> DataFrame:
    """Every current operator spelling with each standard code its exact aliases give."""
    counts = _spellings(tables).groupBy("operator").agg(F.count(F.lit(1)).alias("rows"))
    aliases = broadcast_if_small(clean_operator_map(tables).select("variants", "std_operator").distinct(),
                                 tables.row_bound("operator_aliases"))
    joined = counts.join(aliases, counts["operator"] == aliases["variants"], "left")
    return joined.select("operator", "std_operator", "rows").distinct()


def unmapped_operators(tables: RawTables) -> DataFrame:
    """Spellings with no exact alias, per feed, with the rows and earnings they carry."""
    aliases = broadcast_if_small(clean_operator_map(tables).select("variants").distinct(),
                                 tables.row_bound("operator_aliases"))
    spellings = _spellings(tables).where(F.col("operator").isNotNull())
    unmatched = spellings.join(aliases, spellings["operator"] == aliases["variants"], "left_anti")
    return (unmatched.groupBy("feed", "operator")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.when(F.col("feed") == "counters", F.max("amount"))
                 .otherwise(F.sum("amount")).cast("bigint").alias("earnings")))


def unknown_click_brands(tables: RawTables) -> DataFrame:
    """Click brands that reach no marketing source through the current map."""
    known = broadcast_if_small(clean_brand_map(tables).where(F.col("marketing_source").isNotNull())
                               .select(F.col("brand").alias("_known")).distinct(),
                               tables.row_bound("brand_map"))
    clicks = clean_clicks(tables).where(F.col("brand").isNotNull())
    unknown = clicks.join(known, clicks["brand"] == known["_known"], "left_anti")
    return unknown.groupBy("brand").agg(
        F.count(F.lit(1)).alias("click_rows"), sum_or_null("clicks").alias("clicks"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def sources_on_default_deal(tables: RawTables) -> DataFrame:
    """Active sources without a deal of their own, with the nearest deals key."""
    keys = clean_deals(tables).where(F.col("marketing_source").isNotNull()).select(
        F.col("marketing_source").alias("_key")).distinct()
    keys = broadcast_if_small(keys, tables.row_bound("deals"))
    activity = daily_activity(tables).where(
        F.col("marketing_source").isNotNull() & (F.col("marketing_source") != DEFAULT_KEY))
    own = activity.join(keys.where(F.col("_key") != DEFAULT_KEY),
                        activity["marketing_source"] == F.col("_key"), "left_anti")
    per_source = own.groupBy("marketing_source").agg(
        F.count(F.lit(1)).alias("days"), sum_or_null("raw_earnings").alias("raw_earnings"))
    near = keys.select(F.lower(F.trim(F.col("_key"))).alias("_norm"), "_key")
    matched = per_source.join(near, F.lower(F.trim(F.col("marketing_source"))) == F.col("_norm"), "left")
    return matched.groupBy("marketing_source", "days", "raw_earnings").agg(
        F.min("_key").alias("near_key"))


def conflicting_deal_rules(tables: RawTables) -> DataFrame:
    """Deals keys with several distinct formulas; ``applied`` marks the one pricing uses.

    A NULL formula sorts before any text, so where a key has one it is the
    applied one, and pricing that key fails.
    """
    deals = clean_deals(tables).where(F.col("marketing_source").isNotNull())
    pairs = deals.groupBy("marketing_source", "calc_formula").agg(F.count(F.lit(1)).alias("rows"))
    source = Window.partitionBy("marketing_source")
    first = F.row_number().over(source.orderBy(F.col("calc_formula").asc_nulls_first())) == 1
    return (pairs.withColumns({"_formulas": F.count("calc_formula").over(source), "applied": first})
            .where(F.col("_formulas") >= 2)
            .select("marketing_source", "calc_formula", "rows", "applied"))


def duplicate_click_keys(tables: RawTables) -> DataFrame:
    """(date, source) pairs with several click rows, which multiply tracked earnings."""
    lookup = broadcast_if_small(clean_brand_map(tables).select(F.col("brand").alias("_map_brand"),
                                                               "marketing_source"),
                                tables.row_bound("brand_map"))
    clicks = clean_clicks(tables)
    mapped = clicks.join(lookup, clicks["brand"] == lookup["_map_brand"], "left").where(
        F.col("marketing_source").isNotNull())
    return (mapped.groupBy("date", "marketing_source")
            .agg(F.count(F.lit(1)).alias("click_rows"), F.countDistinct("brand").alias("brands"),
                 sum_or_null("clicks").alias("clicks"))
            .where(F.col("click_rows") >= 2))


# Feed timing ---------------------------------------------------------------------

def _file_day(file_name: Column) -> Column:
    return F.when(F.substring(file_name, 1, 10).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.substring(file_name, 1, 10).try_cast("date"))


def feed_freshness(tables: RawTables) -> DataFrame:
    """Per feed: files, loads, reach of the data and lateness of first deliveries."""
    log = (tables.log.where(F.col("dataset").isin(*FEED_TABLES))
           .withColumn("file_day", _file_day(F.col("file_name")))
           .where(F.col("file_day").isNotNull()))
    first = (log.groupBy("dataset", "file_name", "file_day")
             .agg(F.min_by("loaded_at", "id").alias("first_loaded_at")))
    delay = F.expr("timestampdiff(SECOND, CAST(file_day AS TIMESTAMP_NTZ), first_loaded_at)")
    # Compared as timestamps: a difference in whole seconds would lose fractions.
    late = F.expr("first_loaded_at > CAST(file_day AS TIMESTAMP_NTZ) + INTERVAL 48 HOURS")
    per_file = first.withColumns({"_delay": delay, "_late": late})
    files = per_file.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_late"), 1)).alias("late_files"),
        F.floor(F.max("_delay") / 3600).cast("bigint").alias("max_delay_hours"))
    loads = log.groupBy("dataset").agg(F.count(F.lit(1)).alias("loads"),
                                       F.max("file_day").alias("last_day"),
                                       F.max("loaded_at").alias("last_loaded_at"))
    return loads.join(files, "dataset").select(
        "dataset", "files", "loads", "last_day", "last_loaded_at", "late_files", "max_delay_hours")


def late_rows(tables: RawTables) -> DataFrame:
    """Current rows dated before the day their file covers, per feed, file and day.

    Rows are counted per (feed, file, day) first and lateness is judged on the
    groups: a row filter on the typed date would be moved below the cleaning
    projection and run the row check a second time.
    """
    parts = []
    for dataset in FEED_TABLES:
        rows = typed_feed(tables, dataset)
        parts.append(rows.select(F.lit(dataset).alias("feed"), "file_name", "date"))
    days_late = F.datediff(_file_day(F.col("file_name")), F.col("date"))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("feed", "file_name", "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.max(days_late).cast("int").alias("days_late"))
            .where(F.col("days_late") > 0))


# Counter series -------------------------------------------------------------------

def duplicate_counter_readings(tables: RawTables) -> DataFrame:
    """Series-days with several readings, where the gap fill depends on the tie-break."""
    return (clean_counters(tables).groupBy("date", "operator", "marketing_source")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct(F.struct("total_earnings", "visits")).alias("distinct_values"),
                 F.min("total_earnings").alias("min_total_earnings"),
                 F.max("total_earnings").alias("max_total_earnings"))
            .where(F.col("readings") >= 2))


def series_keys(tables: RawTables) -> DataFrame:
    """Each counter series with its first and last day, readings and missing days."""
    return (clean_counters(tables).groupBy(*SERIES)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("readings"), F.countDistinct("date").alias("days"))
            .withColumn("missing_days",
                        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("bigint"))
            .select(*SERIES, "first_date", "last_date", "readings", "days", "missing_days"))


def monthly_counter_peaks(tables: RawTables) -> DataFrame:
    """Largest reading per (month, operator spelling, source) and the number of readings."""
    return (clean_counters(tables)
            .groupBy(month_start(F.col("date")).alias("month"), *SERIES)
            .agg(F.max("total_earnings").alias("max_total_earnings"),
                 F.count(F.lit(1)).alias("readings")))


def counter_resets(tables: RawTables) -> DataFrame:
    """Readings below the previous reading of their series on an earlier date.

    The previous reading is the last earlier row with a total (NULL totals
    are skipped inside the window rather than filtered out before it, so the
    row check of the cleaning step is not evaluated a second time). Identical
    readings are reduced to one first: a later copy has its twin, on the same
    date, as previous reading and never qualifies, so the result is the same
    while a large group of copies no longer fills one window partition.
    """
    readings = clean_counters(tables).select("date", *SERIES, "total_earnings", "visits").distinct()
    w = (Window.partitionBy(*SERIES)
         .orderBy(F.col("date").asc(), F.col("total_earnings").asc_nulls_last(), F.col("visits").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    has_total = F.col("total_earnings").isNotNull()
    with_prev = (readings
                 .withColumn("previous_date", F.last(F.when(has_total, F.col("date")), ignorenulls=True).over(w))
                 .withColumn("previous_total", F.last("total_earnings", ignorenulls=True).over(w)))
    return (with_prev.where(has_total & (F.col("previous_date") < F.col("date"))
                            & (F.col("total_earnings") < F.col("previous_total")))
            .select("date", "operator", "marketing_source", "previous_date", "previous_total",
                    "total_earnings",
                    (F.col("previous_total").cast("bigint") - F.col("total_earnings")).alias("drop")))


def counter_gaps(tables: RawTables) -> DataFrame:
    """Maximal runs of calendar days without a reading, per series.

    Computed from the days that do have readings (gaps and islands): each
    reading day is compared with the previous one of its series, so the dense
    series x calendar grid is never materialised.
    """
    spark = tables.spark
    schema = ("operator string, marketing_source string, gap_start date, gap_end date, "
              "days int, kind string, fillable boolean")
    bounds = default_calendar(tables)
    if bounds is None:
        return spark.createDataFrame([], schema)
    lo, hi = F.lit(bounds[0]), F.lit(bounds[1])
    readings = clean_counters(tables)
    series = readings.select(*SERIES).distinct()
    present = (readings.where(F.col("operator").isNotNull() & F.col("marketing_source").isNotNull()
                              & (F.col("date") >= lo) & (F.col("date") <= hi))
               .select(*SERIES, "date").distinct())
    w = Window.partitionBy(*SERIES).orderBy("date")
    inner = (present.withColumn("_prev", F.lag("date").over(w))
             .where(F.datediff("date", "_prev") > 1)
             .select(*SERIES, F.date_add("_prev", 1).alias("gap_start"),
                     F.date_sub("date", 1).alias("gap_end")))
    span = present.groupBy(*SERIES).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    with_span = series.join(span, [series[c].eqNullSafe(span[c]) for c in SERIES], "left").select(
        *[series[c] for c in SERIES], "_first", "_last")
    leading = with_span.where(F.col("_first").isNull() | (F.col("_first") > lo)).select(
        *SERIES, lo.alias("gap_start"), F.coalesce(F.date_sub("_first", 1), hi).alias("gap_end"))
    trailing = with_span.where(F.col("_last").isNotNull() & (F.col("_last") < hi)).select(
        *SERIES, F.date_add("_last", 1).alias("gap_start"), hi.alias("gap_end"))
    gaps = inner.unionByName(leading).unionByName(trailing)
    kind = (F.when(F.col("gap_start") == lo, F.lit("leading"))
            .when(F.col("gap_end") == hi, F.lit("trailing")).otherwise(F.lit("interior")))
    days = (F.datediff("gap_end", "gap_start") + 1).cast("int")
    return gaps.select(*SERIES, "gap_start", "gap_end", days.alias("days"), kind.alias("kind"),
                       ((kind == "interior") & (days == 1)).alias("fillable"))


# Load lineage -----------------------------------------------------------------------

def _content(dataset: str) -> Column:
    """The row content of a raw table: every column but the load id."""
    return F.struct(*[F.col(c) for c in COLUMNS[dataset]])


def _loads_with_rows(tables: RawTables) -> DataFrame:
    """Row count per (dataset, load id) across all raw tables."""
    parts = [tables.table(d).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(d).alias("dataset"), "file_id", "rows") for d in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _content_counts(tables: RawTables, datasets, loads: DataFrame | None = None) -> DataFrame:
    """Count of each distinct row content per (dataset, load id).

    With ``loads`` (column ``id``), only rows of those loads are read and
    grouped: the full-row grouping is the expensive part, so it runs only
    where an exact comparison is needed.
    """
    parts = []
    for d in datasets:
        rows = tables.table(d)
        if loads is not None:
            wanted = broadcast_if_small(loads.select(F.col("id").alias("file_id")).distinct(), tables.row_bound())
            rows = rows.join(wanted, "file_id", "left_semi")
        parts.append(rows.groupBy("file_id", F.to_json(_content(d)).alias("content"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(d).alias("dataset"), "file_id", "content", "n"))
    return reduce(DataFrame.unionByName, parts)


def _fingerprints(tables: RawTables, datasets) -> DataFrame:
    """Per (dataset, load): row count and two order-independent sums of row hashes.

    Equal multisets of rows have equal fingerprints, so loads with different
    fingerprints differ; only loads whose fingerprints agree need an exact
    comparison. The aggregate combines map-side, so it costs one pass.
    """
    parts = []
    for d in datasets:
        cols = [F.col(c) for c in COLUMNS[d]]
        parts.append(tables.table(d).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
            F.sum(F.xxhash64(F.lit("second"), *cols).cast("decimal(38,0)")).alias("h2"))
            .select(F.lit(d).alias("dataset"), "file_id", "rows", "h1", "h2"))
    return reduce(DataFrame.unionByName, parts)


def _equal_pairs(tables: RawTables, pairs: DataFrame, datasets) -> DataFrame:
    """The (id, previous_id) pairs of ``pairs`` whose loads hold equal multisets of rows.

    ``pairs`` has ``dataset``, ``id`` and ``previous_id``. Fingerprints rule
    out most pairs; the rest are compared exactly on full row content.
    """
    prints = _fingerprints(tables, datasets)
    empty = F.struct(F.lit(0).cast("bigint").alias("rows"), F.lit(None).cast("decimal(38,0)").alias("h1"),
                     F.lit(None).cast("decimal(38,0)").alias("h2"))
    cur = prints.select(F.col("dataset").alias("_d1"), F.col("file_id").alias("_f1"),
                        F.struct("rows", "h1", "h2").alias("_p1"))
    prev = prints.select(F.col("dataset").alias("_d2"), F.col("file_id").alias("_f2"),
                         F.struct("rows", "h1", "h2").alias("_p2"))
    matched = (pairs.join(cur, (pairs["dataset"] == cur["_d1"]) & (pairs["id"] == cur["_f1"]), "left")
               .join(prev, (pairs["dataset"] == prev["_d2"]) & (pairs["previous_id"] == prev["_f2"]), "left")
               .where(F.coalesce(F.col("_p1"), empty).eqNullSafe(F.coalesce(F.col("_p2"), empty)))
               .select("dataset", "id", "previous_id"))
    candidates = matched.select("id").unionByName(matched.select(F.col("previous_id").alias("id")))
    contents = _content_counts(tables, datasets, candidates).select(
        F.col("dataset").alias("_cd"), F.col("file_id").alias("_cf"), "content", "n")
    m = matched.select(F.col("dataset").alias("_md"), F.col("id").alias("_mid"),
                       F.col("previous_id").alias("_mprev"))
    as_current = contents.join(m, (F.col("_cf") == F.col("_mid")) & (F.col("_cd") == F.col("_md"))).select(
        F.col("_mid").alias("load"), "content", F.col("n").alias("cur"), F.lit(0).alias("prev"))
    as_previous = contents.join(m, (F.col("_cf") == F.col("_mprev")) & (F.col("_cd") == F.col("_md"))).select(
        F.col("_mid").alias("load"), "content", F.lit(0).alias("cur"), F.col("n").alias("prev"))
    differing = (as_current.unionByName(as_previous).groupBy("load", "content")
                 .agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev"))
                 .where(F.col("cur") != F.col("prev")).select("load").distinct())
    return matched.join(differing.withColumnRenamed("load", "_diff_id"), F.col("id") == F.col("_diff_id"),
                        "left_anti")


def correction_impact(tables: RawTables) -> DataFrame:
    """Corrected feed files: previous against current delivery in rows, amount and content."""
    w = Window.partitionBy("dataset", "file_name").orderBy(F.col("id").desc())
    ranked = (tables.log.where(F.col("dataset").isin(*FEED_TABLES))
              .withColumn("version", F.row_number().over(w))
              .withColumn("loads", F.count(F.lit(1)).over(Window.partitionBy("dataset", "file_name"))))
    pairs = ranked.where((F.col("loads") >= 2) & (F.col("version") <= 2)).select(
        "dataset", "file_name", "id", "version")
    pairs = broadcast_if_small(pairs, tables.row_bound())
    stats = []
    for dataset in FEED_TABLES:
        raw = tables.table(dataset)
        amount = F.col(AMOUNT_COLUMN[dataset])
        stats.append(raw.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(measure_is_valid(amount), measure(amount))).cast("bigint").alias("amount"))
            .select(F.lit(dataset).alias("_ds"), "file_id", "rows", "amount"))
    per_load = reduce(DataFrame.unionByName, stats)
    loads = pairs.join(per_load, (pairs["id"] == per_load["file_id"]) & (pairs["dataset"] == per_load["_ds"]),
                       "left")
    summary = loads.groupBy("dataset", "file_name").agg(
        F.max(F.when(F.col("version") == 2, F.col("id"))).alias("previous_id"),
        F.max(F.when(F.col("version") == 1, F.col("id"))).alias("current_id"),
        F.coalesce(F.max(F.when(F.col("version") == 2, F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("previous_rows"),
        F.coalesce(F.max(F.when(F.col("version") == 1, F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("current_rows"),
        F.max(F.when(F.col("version") == 2, F.col("amount"))).alias("previous_amount"),
        F.max(F.when(F.col("version") == 1, F.col("amount"))).alias("current_amount"))
    versions = pairs.groupBy("dataset", "file_name").agg(
        F.max(F.when(F.col("version") == 1, F.col("id"))).alias("id"),
        F.max(F.when(F.col("version") == 2, F.col("id"))).alias("previous_id"))
    same = _equal_pairs(tables, versions.select("dataset", "id", "previous_id"), FEED_TABLES)
    same = same.select(F.col("dataset").alias("_sd"), F.col("id").alias("_sid"), F.lit(True).alias("_same"))
    return (summary.join(same, (summary["dataset"] == same["_sd"]) & (summary["current_id"] == same["_sid"]), "left")
            .select("dataset", "file_name", "previous_id", "current_id", "previous_rows",
                    "current_rows", "previous_amount", "current_amount",
                    F.col("_same").isNull().alias("changed")))


def duplicate_loads(tables: RawTables) -> DataFrame:
    """Loads whose rows repeat the previous load of the same file exactly."""
    w = Window.partitionBy("dataset", "file_name").orderBy("id")
    pairs = (tables.log.withColumn("previous_id", F.lag("id").over(w))
             .withColumn("_prev_at", F.lag("loaded_at").over(w))
             .where(F.col("previous_id").isNotNull()))
    pairs = broadcast_if_small(pairs, tables.row_bound())
    equal = _equal_pairs(tables, pairs.select("dataset", "id", "previous_id"), RAW_TABLES)
    equal = pairs.join(equal.select(F.col("id").alias("_eid")), pairs["id"] == F.col("_eid"), "left_semi")
    counts = _loads_with_rows(tables)
    with_rows = equal.join(counts, (equal["id"] == counts["file_id"]) & (equal["dataset"] == counts["dataset"]),
                           "left")
    minutes = F.floor(F.expr("timestampdiff(SECOND, _prev_at, loaded_at)") / 60).cast("bigint")
    return with_rows.select(equal["id"], "previous_id", equal["dataset"], "file_name",
                            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                            minutes.alias("minutes_apart"))


def empty_current_files(tables: RawTables) -> DataFrame:
    """Files whose current load has no rows, hiding the rows of earlier loads."""
    counts = _loads_with_rows(tables)
    w = Window.partitionBy("dataset", "file_name")
    log = (tables.log.withColumn("loads", F.count(F.lit(1)).over(w))
           .withColumn("current_id", F.max("id").over(w)))
    joined = log.join(counts, (log["id"] == counts["file_id"]) & (log["dataset"] == counts["dataset"]), "left")
    per_file = joined.groupBy(log["dataset"], "file_name", "current_id", "loads").agg(
        F.sum(F.when(F.col("id") == F.col("current_id"), F.col("rows"))).alias("_current_rows"),
        F.coalesce(F.sum(F.when(F.col("id") != F.col("current_id"), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("hidden_rows"))
    return (per_file.where(F.col("_current_rows").isNull())
            .select("dataset", "file_name", "current_id", F.col("loads").cast("bigint"), "hidden_rows"))


def raw_table_audit(tables: RawTables) -> DataFrame:
    """Per raw table: loads, files, current, superseded, orphaned and repeated rows."""
    log = _log_names(tables)
    parts = []
    for dataset, table in RAW_TABLES.items():
        raw = tables.table(dataset)
        per_load = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        # Repeats are counted among current rows only, so only those are grouped on full content.
        current = raw.join(current_loads(tables).select(F.col("id").alias("file_id")), "file_id", "left_semi")
        repeated = (current.groupBy(*COLUMNS[dataset], "file_id").agg(F.count(F.lit(1)).alias("n"))
                    .groupBy("file_id").agg(F.sum(F.col("n") - 1).alias("extra")))
        joined = (per_load.join(repeated, "file_id", "left")
                  .join(log, F.col("file_id") == log["_log_id"], "left"))
        logged = F.col("_log_id").isNotNull()
        parts.append(joined.agg(
            F.count_distinct(F.col("file_id")).alias("loads"),
            F.count_distinct(F.when(logged, F.struct("_log_dataset", "file_name"))).alias("files"),
            F.coalesce(F.sum(F.when(logged & F.col("is_current"), F.col("rows"))), F.lit(0)).alias("current_rows"),
            F.coalesce(F.sum(F.when(logged & ~F.col("is_current"), F.col("rows"))), F.lit(0)).alias("superseded_rows"),
            F.coalesce(F.sum(F.when(~logged, F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            F.coalesce(F.sum(F.when(logged & F.col("is_current"), F.col("extra"))), F.lit(0)).alias("repeated_rows"),
        ).select(F.lit(table).alias("table"), *[F.col(c).cast("bigint").alias(c) for c in
                 ("loads", "files", "current_rows", "superseded_rows", "orphan_rows", "repeated_rows")]))
    return reduce(DataFrame.unionByName, parts)


def lineage_integrity(tables: RawTables) -> DataFrame:
    """Raw rows whose load id is NULL, unlogged, or logged under another dataset."""
    log = _log_names(tables)
    parts = []
    for dataset, table in RAW_TABLES.items():
        per_load = tables.table(dataset).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        joined = per_load.join(log, per_load["file_id"] == log["_log_id"], "left")
        problem = (F.when(F.col("file_id").isNull(), F.lit("null_id"))
                   .when(F.col("_log_id").isNull(), F.lit("unlogged"))
                   .when(F.col("_log_dataset") != F.lit(dataset), F.lit("wrong_dataset")))
        parts.append(joined.select(F.lit(table).alias("table"), "file_id", problem.alias("problem"),
                                   "rows").where(F.col("problem").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


# Snapshot comparisons ------------------------------------------------------------------

_SNAPSHOT_FIELDS = {
    "deals": ("marketing_source", "comments", "deal"),
    "brand_map": ("brand", "marketing_source", None),
    "operator_aliases": ("variants", "std_operator", "country"),
}


def snapshot_versions(tables: RawTables, dataset: str) -> DataFrame:
    """Loads of a lookup dataset ranked from the newest (``version`` 1)."""
    w = Window.partitionBy("dataset").orderBy(F.col("id").desc())
    return (tables.log.where(F.col("dataset") == dataset)
            .withColumn("version", F.row_number().over(w)).select("id", "loaded_at", "version"))


def snapshot_rows(tables: RawTables, dataset: str, version: int) -> DataFrame:
    """Rows of the ``version``-th newest load of a lookup dataset."""
    ids = broadcast_if_small(snapshot_versions(tables, dataset).where(F.col("version") == version)
                             .select(F.col("id").alias("_v_id"), F.col("loaded_at").alias("_v_at")),
                             tables.row_bound())
    raw = tables.table(dataset)
    return raw.join(ids, raw["file_id"] == ids["_v_id"]).drop("_v_id")


def snapshot_changes(tables: RawTables) -> DataFrame:
    """Row contents whose count differs between the two newest loads of each lookup."""
    parts = []
    for dataset, (key, value, detail) in _SNAPSHOT_FIELDS.items():
        detail_col = F.col(detail) if detail else F.lit(None).cast("string")
        versions = broadcast_if_small(snapshot_versions(tables, dataset).where(F.col("version") <= 2),
                                      tables.row_bound())
        raw = tables.table(dataset)
        rows = raw.join(versions, raw["file_id"] == versions["id"])
        counts = rows.groupBy(F.col(key).alias("key"), F.col(value).alias("value"),
                              detail_col.alias("detail")).agg(
            F.sum(F.when(F.col("version") == 2, 1).otherwise(0)).cast("bigint").alias("old_count"),
            F.sum(F.when(F.col("version") == 1, 1).otherwise(0)).cast("bigint").alias("new_count"))
        has_two = versions.where(F.col("version") == 2).limit(1).count() > 0
        if not has_two:
            continue
        parts.append(counts.where(F.col("old_count") != F.col("new_count"))
                     .select(F.lit(dataset).alias("dataset"), "key", "value", "detail",
                             "old_count", "new_count"))
    if not parts:
        return tables.spark.createDataFrame(
            [], "dataset string, key string, value string, detail string, old_count bigint, new_count bigint")
    return reduce(DataFrame.unionByName, parts)
