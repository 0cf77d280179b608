"""Identical rows carried as one row with a copy count.

Repeated rows are legal everywhere in the feeds (a line delivered twice
counts twice), and a single group of identical copies may hold a large share
of a table. Such rows are collapsed to ``(row, copies)`` with a map-side
combined aggregate before any shuffle, windows and joins run on the distinct
rows, and the copies are restored only at the end, where a report lists one
row per original row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies generated from one row in a single step; larger groups are
# generated chunk by chunk.
CHUNK = 1024


def collapse_copies(frame: DataFrame, columns: list[str], copies: str = "copies") -> DataFrame:
    """One row per distinct ``columns`` value with the number of identical rows."""
    return frame.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))


def expand_copies(frame: DataFrame, copies: str = "copies") -> DataFrame:
    """Restore one row per copy (a NULL count means one row), dropping the count.

    A narrow step: each row is exploded into chunks of at most ``CHUNK``
    copies and each chunk into its copies, so no array ever holds more than
    ``CHUNK`` elements or ``copies / CHUNK`` chunks, whatever the group size.
    The input is evaluated once; no shuffle is added.
    """
    columns = [c for c in frame.columns if c != copies]
    count = F.coalesce(F.col(copies), F.lit(1)).cast("bigint")
    chunks = frame.select(*columns, count.alias("_count"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), ((count - 1) / CHUNK).cast("bigint"))).alias("_chunk"))
    size = F.least(F.lit(CHUNK).cast("bigint"), F.col("_count") - F.col("_chunk") * CHUNK)
    return chunks.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_copy")).drop(
        "_copy")
