"""Joins against lookups whose size is checked before they are broadcast.

Broadcasting a side avoids shuffling the large side of a join, but only pays
off (and only stays safe) when the broadcast side is small. Every lookup in
this library is derived from a snapshot table or the load log, whose size
does not grow with the feeds; :func:`broadcast_if_small` still counts it
before hinting and falls back to a shuffled join beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count hinted for broadcast. Lookup rows are a few short
# strings (well under 200 bytes), so this keeps a broadcast below ~200 MB.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(frame: DataFrame, bound: int | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(frame)`` when it holds at most ``max_rows`` rows, else ``frame``.

    ``bound`` is a proven upper bound on the frame's rows, typically the row
    count of the snapshot table it was derived from (read from Parquet
    metadata, so free). Without it the frame is counted, stopping after
    ``max_rows + 1`` rows. Beyond the limit the join stays a shuffled join.
    """
    rows = bound if bound is not None else frame.limit(max_rows + 1).count()
    return F.broadcast(frame) if rows <= max_rows else frame


def attach_standard_operator(frame: DataFrame, aliases: DataFrame,
                             operator: str = "operator") -> DataFrame:
    """Replace each operator spelling by its standard code through exact aliases.

    ``aliases`` holds ``variants`` and ``std_operator``. A spelling matching
    k alias rows yields k rows (one per alias row, as the alias table says);
    an unmatched spelling, NULL included, is kept as it is, and so is one
    whose alias has no standard code. Matching is exact:
    no trimming, no case folding, and the alias country is ignored.
    """
    lookup = aliases.select(F.col("variants"), F.col("std_operator"))
    joined = frame.join(lookup, frame[operator] == lookup["variants"], "left")
    return joined.withColumn(operator, F.coalesce("std_operator", operator)).drop("variants", "std_operator")
