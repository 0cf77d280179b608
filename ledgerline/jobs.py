"""One entry point per report: ``job(spark, folder) -> DataFrame``.

``folder`` holds the Parquet tables ``load_log.parquet`` and the seven raw
tables (``tracked_raw``, ``manual_raw``, ``counter_raw``, ``click_raw``,
``deal_raw``, ``brand_map_raw``, ``operator_alias_raw``). Each job reads them
whole and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import clean, versions
from ledgerline.plans import alias_suggestions, audits, changes, counters, dated_deals, history, quality, refresh, replay, reports, tracked
from ledgerline.session import scratch_path
from ledgerline.sources import ingest, retract
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import RawTables
from ledgerline.streaming import feeds


def _tables(spark: SparkSession, folder: str) -> RawTables:
    """The raw state in ``folder``; a warehouse with recorded retractions leaves them out."""
    if ingest.has_retractions(spark, folder):
        return ingest.read_warehouse(spark, folder)
    return RawTables.read(spark, folder)


# Load bookkeeping -----------------------------------------------------------

def load_log_view(spark: SparkSession, folder: str) -> DataFrame:
    """The load log, one typed row per load."""
    return versions.load_log_view(_tables(spark, folder).log)


def latest_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The current (newest) load of every logical file."""
    return versions.latest_loads(_tables(spark, folder).log)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every load with the time the next delivery of its file replaced it."""
    return versions.load_history(_tables(spark, folder).log)


def changed_datasets(spark: SparkSession, folder: str, since: str = "2024-04-25 00:00:00") -> DataFrame:
    """Datasets with loads after ``since``: what a daily run must refresh."""
    return versions.changed_datasets(_tables(spark, folder).log, since)


def calendar_days(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The inclusive daily calendar (default: span of current counter readings)."""
    return counters.calendar(_tables(spark, folder), start, end)


# Cleaned current rows ---------------------------------------------------------

def clean_tracked(spark: SparkSession, folder: str) -> DataFrame:
    """Typed current tracked-earnings rows."""
    return clean.clean_tracked(_tables(spark, folder))


def clean_manual(spark: SparkSession, folder: str) -> DataFrame:
    """Typed current manual-earnings rows."""
    return clean.clean_manual(_tables(spark, folder))


def clean_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Typed current running-total readings."""
    return clean.clean_counters(_tables(spark, folder))


def clean_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed current click rows."""
    return clean.clean_clicks(_tables(spark, folder))


def clean_brand_map(spark: SparkSession, folder: str) -> DataFrame:
    """Current brand-to-source map."""
    return clean.clean_brand_map(_tables(spark, folder))


def clean_operator_map(spark: SparkSession, folder: str) -> DataFrame:
    """Current operator aliases."""
    return clean.clean_operator_map(_tables(spark, folder))


def clean_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Current deals with their formula text."""
    return clean.clean_deals(_tables(spark, folder))


# Method 1 -------------------------------------------------------------------------

def mapped_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Current click rows with their marketing source."""
    return tracked.mapped_clicks(_tables(spark, folder))


def tracked_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked earnings, visits and signups per (date, source)."""
    return tracked.tracked_daily_totals(_tables(spark, folder))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked and manual earnings with clicks per (date, source)."""
    return tracked.daily_activity(_tables(spark, folder))


def reported_commission_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Method 1 commission per (date, source)."""
    return tracked.reported_commission_by_source(_tables(spark, folder))


def reported_commission_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Method 1 earnings per (month, standard operator)."""
    return tracked.reported_commission_by_operator(_tables(spark, folder))


def source_operator_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly earnings per (source, standard operator)."""
    return tracked.source_operator_monthly(_tables(spark, folder))


# Method 2 -------------------------------------------------------------------------

def filled_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Dense daily counter readings with single gaps filled."""
    return counters.filled_counters(_tables(spark, folder))


def counter_daily_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily earnings and visits per (date, source) from running totals."""
    return counters.counter_daily_earnings(_tables(spark, folder))


def counter_commission_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Method 2 commission per (date, source) and click row."""
    return counters.counter_commission_by_source(_tables(spark, folder))


def counter_commission_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Method 2 per (month, standard operator): growth of the peak reading."""
    return counters.counter_commission_by_operator(_tables(spark, folder))


def series_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and month: peak reading and growth."""
    return counters.series_monthly_growth(_tables(spark, folder))


# Final reports ---------------------------------------------------------------------

def total_commission_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Final daily report: both methods and their total per (date, source)."""
    return reports.total_commission_by_source(_tables(spark, folder))


def total_commission_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Final monthly report per (month, standard operator)."""
    return reports.total_commission_by_operator(_tables(spark, folder))


def commission_by_source_month(spark: SparkSession, folder: str) -> DataFrame:
    """Final daily report summed per (month, source)."""
    return reports.commission_by_source_month(_tables(spark, folder))


def top_sources_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Ten sources with the highest total commission per month."""
    return reports.top_sources_monthly(_tables(spark, folder))


def method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The two methods compared per (month, source)."""
    return reports.method_comparison(_tables(spark, folder))


def idle_day_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Method-2 fixed fees paid on days without earnings."""
    return reports.idle_day_fees(_tables(spark, folder))


def commission_guard_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where the commission guard overrode the formula value."""
    return reports.commission_guard_hits(_tables(spark, folder))


# Audits ---------------------------------------------------------------------------

def validate_feed_values(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine report of malformed feed cells, written as a table and read back."""
    return write_table(audits.bad_feed_cells(_tables(spark, folder)), output, "feed_quarantine")


def validate_deal_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of every deals delivery: missing Default, NULL, disallowed or conflicting rules."""
    return audits.deal_rule_problems(_tables(spark, folder))


def standardize_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Each current operator spelling with its standard codes and row count."""
    return audits.standardize_operators(_tables(spark, folder))


def unmapped_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Operator spellings with no alias, with the rows and earnings they carry."""
    return audits.unmapped_operators(_tables(spark, folder))


def unknown_click_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Click brands the brand map does not route to a source."""
    return audits.unknown_click_brands(_tables(spark, folder))


def sources_on_default_deal(spark: SparkSession, folder: str) -> DataFrame:
    """Active sources priced by the Default rule, with a near-miss deals key."""
    return audits.sources_on_default_deal(_tables(spark, folder))


def conflicting_deal_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Deals keys holding several formulas, and which one applies."""
    return audits.conflicting_deal_rules(_tables(spark, folder))


def duplicate_click_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(date, source) pairs with several click rows."""
    return audits.duplicate_click_keys(_tables(spark, folder))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: reach of the data and lateness of deliveries."""
    return audits.feed_freshness(_tables(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows dated before their file's day."""
    return audits.late_rows(_tables(spark, folder))


def duplicate_counter_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Series-days with several counter readings."""
    return audits.duplicate_counter_readings(_tables(spark, folder))


def series_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Counter series with their span and missing days."""
    return audits.series_keys(_tables(spark, folder))


def monthly_counter_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Largest reading per month, operator spelling and source."""
    return audits.monthly_counter_peaks(_tables(spark, folder))


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Readings below the previous reading of their series."""
    return audits.counter_resets(_tables(spark, folder))


def counter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing readings per series and whether the fill repairs them."""
    return audits.counter_gaps(_tables(spark, folder))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected feed files: previous against current delivery."""
    return audits.correction_impact(_tables(spark, folder))


def duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads that repeat the previous load of their file exactly."""
    return audits.duplicate_loads(_tables(spark, folder))


def empty_current_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose current load is empty."""
    return audits.empty_current_files(_tables(spark, folder))


def raw_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per raw table by lineage status."""
    return audits.raw_table_audit(_tables(spark, folder))


def lineage_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose load is missing from the log or belongs to another dataset."""
    return audits.lineage_integrity(_tables(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between the two newest deliveries of each lookup."""
    return audits.snapshot_changes(_tables(spark, folder))


def earnings_outliers(spark: SparkSession, folder: str, factor: int = 3) -> DataFrame:
    """Days on which a source earned far more or less than it usually does."""
    return quality.earnings_outliers(_tables(spark, folder), factor)


def feed_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """How well every set of describing columns identifies the rows of its feed."""
    return quality.feed_key_candidates(_tables(spark, folder))


def suggest_operator_aliases(spark: SparkSession, folder: str, max_distance: int = 3) -> DataFrame:
    """Standard codes for spellings without an alias, by the closest known spelling."""
    return alias_suggestions.suggest_operator_aliases(_tables(spark, folder), max_distance)


# Restatements ---------------------------------------------------------------------

def alias_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly operator earnings under the previous and newest alias delivery."""
    return history.alias_change_impact(_tables(spark, folder))


def brand_map_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly clicks per source under the previous and newest brand map."""
    return history.brand_map_change_impact(_tables(spark, folder))


def deal_repricing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly method-1 commission under the previous and newest deals."""
    return history.deal_repricing_impact(_tables(spark, folder))


def commission_as_of(spark: SparkSession, folder: str, cutoff: str = "2024-03-15 00:00:00") -> DataFrame:
    """The final daily report as it stood at ``cutoff``."""
    return history.commission_as_of(_tables(spark, folder), cutoff)


def commission_dated_deals(spark: SparkSession, folder: str) -> DataFrame:
    """The final daily report with each day priced by the deals in force on that day."""
    return dated_deals.commission_dated_deals(_tables(spark, folder))


# Load management and the daily run -----------------------------------------------

def retract_load(spark: SparkSession, folder: str, ids: list[int] | None = None) -> DataFrame:
    """Withdraw loads (default: the newest load of every corrected file) from a working copy of the warehouse.

    Reports, per affected file, the load now current and its rows.
    """
    tables = _tables(spark, folder)
    chosen = (retract.newest_of_corrected_files(tables.log) if ids is None
              else spark.createDataFrame([(int(i),) for i in ids], "id bigint"))
    chosen = write_table(chosen, None, "retracted-ids")
    warehouse = retract.copy_warehouse(tables)
    retract.record_retraction(spark, warehouse, ingest.read_ingest_log(spark, warehouse), chosen)
    retract.delete_withdrawn(spark, warehouse)
    return retract.retraction_report(tables.log, ingest.read_warehouse(spark, warehouse), chosen)


def _published_copy(spark: SparkSession, folder: str) -> tuple[str, str, dict[str, str]]:
    """A working copy of the warehouse with published reports and streamed daily totals: its folder, root and stream states."""
    warehouse, root = retract.copy_warehouse(_tables(spark, folder)), scratch_path(spark, "published")
    state = scratch_path(spark, "stream-state")
    feeds.run_partials(feeds.raw_row_stream(spark, "tracked", f"{warehouse}/tracked_raw.parquet"),
                       feeds.tracked_partials(lambda: ingest.read_ingest_log(spark, warehouse)), state, scratch_path(spark, "stream-checkpoint"))
    refresh.daily_refresh(ingest.read_warehouse(spark, warehouse), root)
    return warehouse, root, {state: feeds.TRACKED_PARTIALS}


def withdraw_and_republish(spark: SparkSession, folder: str, ids: list[int] | None = None) -> DataFrame:
    """Withdraw loads for good (default: manual files of April 2024) from a published working copy; the report without them."""
    warehouse, root, streams = _published_copy(spark, folder)
    log = ingest.read_ingest_log(spark, warehouse)
    chosen = (log.where((F.col("dataset") == "manual") & F.col("file_name").startswith("2024-04")).select("id") if ids is None
              else spark.createDataFrame([(int(i),) for i in ids], "id bigint"))
    return refresh.withdraw_and_republish(spark, warehouse, chosen, root, streams)


def enforce_retention(spark: SparkSession, folder: str, keep_days: int = 30) -> DataFrame:
    """Delete long-replaced feed rows, publications and stream batches from a published working copy; counts per feed table."""
    warehouse, root, streams = _published_copy(spark, folder)
    return refresh.enforce_retention(spark, warehouse, keep_days, root, streams)


def monthly_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payout per source: the month's commission and adjustments of earlier months."""
    return replay.monthly_settlement(_tables(spark, folder))


def daily_refresh(spark: SparkSession, folder: str, publish_root: str | None = None) -> DataFrame:
    """Rebuild and publish every cleaned table and report; return the final daily report."""
    return refresh.daily_refresh(_tables(spark, folder), publish_root or scratch_path(spark, "published"))


def incremental_refresh(spark: SparkSession, folder: str, since: str = "2024-04-25 00:00:00") -> DataFrame:
    """Publish the report as of ``since``, then bring it up to date; the days and sources that changed."""
    tables, root = _tables(spark, folder), scratch_path(spark, "monthly-report")
    changes.publish_changes(history.commission_as_of(tables, since), root)
    return changes.publish_changes(reports.total_commission_by_source(tables), root)


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of the final daily report as each day's run would have produced them."""
    return replay.replay_daily_runs(_tables(spark, folder))
