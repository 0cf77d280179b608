"""Parsing of feed text into dates and whole-number measures.

Every business column of a raw table is text exactly as delivered. The rules
here decide what text is a valid feed date or measure; the cleaning steps fail
a job on invalid *current* text, and the quarantine reports list it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed date after '/' is read as '-': year-month-day, optionally followed by
# a space and an h:m:s time whose fields have one or two digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?\z"

# A measure: optional minus and digits, surrounded by any number of spaces.
# (Patterns end in \z, not $, which in Java also matches before a final line break.)
MEASURE_PATTERN = r"^ *-?[0-9]+ *\z"


def feed_date_text(date: Column, file_name: Column) -> Column:
    """The text a feed date is read from.

    A NULL date means "the day the file covers", which is the first ten
    characters of the load's file name. Slashes are read as dashes.
    """
    return F.translate(F.coalesce(date, F.substring(file_name, 1, 10)), "/", "-")


def feed_date_is_valid(text: Column) -> Column:
    """True when the text has the feed-date shape and names a real calendar day.

    NULL text (no date and no file name) yields NULL, which callers treat as
    "cannot be judged".
    """
    return text.rlike(DATE_PATTERN) & F.substring(text, 1, 10).try_cast("date").isNotNull()


def feed_date(text: Column) -> Column:
    """The calendar day of a valid feed-date text, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def measure_is_valid(text: Column) -> Column:
    """NULL or a signed 32-bit whole number, spaces around it ignored."""
    return text.isNull() | (
        text.rlike(MEASURE_PATTERN) & F.trim(text).try_cast("int").isNotNull()
    )


def measure(text: Column) -> Column:
    """The 32-bit value of a valid measure text, else NULL."""
    return F.when(text.rlike(MEASURE_PATTERN), F.trim(text).try_cast("int"))
