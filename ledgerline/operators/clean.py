"""Typed current rows of every raw table.

Each cleaner keeps exactly the rows of current loads (repeats included, never
deduplicated), types feed dates and measures, and keeps text columns verbatim.
Malformed text in a current row fails the job; superseded rows are never
judged.

Each row's date and measures are parsed once into a checked struct,
``CASE WHEN <all cells valid> THEN struct(<typed cells>) ELSE raise_error(...)
END``, and the typed columns are read from that struct. So the check runs in
the projection after the join that keeps current rows (projections are not
pushed below joins), each regex runs once per cell, and no typed value can be
used without the whole row having been checked. Text columns are read
directly, so a job that needs only some of them still scans only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.formulas import extract_formula
from ledgerline.functions.parse import (
    feed_date,
    feed_date_is_valid,
    feed_date_text,
    measure,
    measure_is_valid,
)
from ledgerline.operators.versions import current_rows
from ledgerline.sources.tables import MEASURES, RAW_TABLES, RawTables


def row_is_valid(dataset: str) -> Column:
    """True when a feed row's date and measure texts all follow the rules."""
    date_ok = F.coalesce(feed_date_is_valid(feed_date_text(F.col("date"), F.col("file_name"))),
                         F.lit(False))
    ok = date_ok
    for name in MEASURES[dataset]:
        ok = ok & measure_is_valid(F.col(name))
    return ok


def typed_feed(tables: RawTables, dataset: str) -> DataFrame:
    """Current rows of a feed with typed date and measures, ``file_id`` and ``file_name``."""
    return tables.memo(("typed_feed", dataset), lambda: _typed_feed(tables, dataset))


def _typed_feed(tables: RawTables, dataset: str) -> DataFrame:
    rows = current_rows(tables, dataset)
    day = feed_date(feed_date_text(F.col("date"), F.col("file_name")))
    typed = {"date": day, **{name: measure(F.col(name)) for name in MEASURES[dataset]}}
    valid = day.isNotNull()
    for name in MEASURES[dataset]:
        valid = valid & (F.col(name).isNull() | typed[name].isNotNull())
    checked = F.struct(*[value.alias(name) for name, value in typed.items()])
    message = F.concat(
        F.lit(f"malformed date or measure text in {RAW_TABLES[dataset]}, file "),
        F.coalesce(F.col("file_name"), F.lit("?")), F.lit(", load "), F.col("file_id").cast("string"))
    row_type = rows.select(checked.alias("_row")).schema["_row"].dataType
    guarded = F.when(valid, checked).otherwise(F.raise_error(message).cast(row_type))
    return rows.select(*[c for c in rows.columns if c not in typed], guarded.alias("_row")).select(
        *[F.col("_row")[c].alias(c) if c in typed else F.col(c) for c in rows.columns])


def clean_tracked(tables: RawTables) -> DataFrame:
    """Current tracked-earnings rows, typed; ``countryCode`` and ``file_id`` dropped."""
    return tables.memo("clean_tracked", lambda: typed_feed(tables, "tracked").select(
        "date", "marketing_source", "operator", "country",
        "raw_earnings", "visits", "signups", "loaded_at"))


def clean_manual(tables: RawTables) -> DataFrame:
    """Current manually entered earnings rows, typed, with their load id."""
    return tables.memo("clean_manual", lambda: typed_feed(tables, "manual").select(
        "date", "marketing_source", "operator", "raw_earnings", "visits", "signups",
        "file_id", "loaded_at"))


def clean_counters(tables: RawTables) -> DataFrame:
    """Current running-total readings, typed; each keeps its own date."""
    return tables.memo("clean_counters", lambda: typed_feed(tables, "counters").select(
        "date", "marketing_source", "operator", "country", "total_earnings", "visits",
        "file_id"))


def clean_clicks(tables: RawTables) -> DataFrame:
    """Current click rows per campaign brand and day, typed."""
    return tables.memo("clean_clicks", lambda: typed_feed(tables, "clicks").select(
        "date", "brand", "clicks", "file_id", "loaded_at"))


def clean_brand_map(tables: RawTables) -> DataFrame:
    """Current brand-to-source map, verbatim."""
    return tables.memo("clean_brand_map", lambda: current_rows(tables, "brand_map").select(
        "brand", "marketing_source", "file_id", "loaded_at"))


def clean_operator_map(tables: RawTables) -> DataFrame:
    """Current operator aliases, verbatim."""
    return tables.memo("clean_operator_map", lambda: current_rows(tables, "operator_aliases").select(
        "variants", "std_operator", "country", "file_id", "loaded_at"))


def clean_deals(tables: RawTables) -> DataFrame:
    """Current deals with the formula extracted from the comment; nothing is checked here."""
    return tables.memo("clean_deals", lambda: current_rows(tables, "deals").select(
        "marketing_source", "deal", extract_formula(F.col("comments")).alias("calc_formula"),
        "file_id", "loaded_at"))
