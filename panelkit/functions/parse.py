"""Parsing landed text into typed columns without ever raising.

Landed files carry prices and dates as text that may be padded, empty, a
placeholder word or a spreadsheet error.  These expressions return ``NULL``
for anything that is not a clean value, so one bad cell never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date, exactly YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(col: Column) -> Column:
    """Remove surrounding white space (any Unicode space, not only blanks)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_iso_date(col: Column) -> Column:
    """Text to DATE; anything but a real ``YYYY-MM-DD`` calendar date is NULL."""
    text = strip_text(col)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_decimal(col: Column) -> Column:
    """Text to DOUBLE; NULL for words, NaN, infinity, separators or empty text."""
    text = strip_text(col)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number otherwise."""
    return F.when(~F.isnan(col), col)


def category_key(col: Column) -> Column:
    """Matching key for category and series names: trimmed and lower-cased."""
    return F.lower(strip_text(col))


def parse_dates(col: Column, strict: bool) -> Column:
    """Text to DATE.  ``strict`` raises on an unreadable value (ANSI cast), otherwise NULL."""
    text = strip_text(col)
    return text.cast("date") if strict else parse_iso_date(col)
