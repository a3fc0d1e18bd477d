"""Typing the landed weekly price file and setting aside unreadable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.parse import parse_decimal, parse_iso_date


def coerce_prices(raw: DataFrame) -> DataFrame:
    """``(series, price_date STRING, price STRING)`` to typed columns.

    One row per input row (repeats stay).  Unreadable dates and prices become
    NULL; zero stays zero.
    """
    return raw.select(
        F.col("series"),
        parse_iso_date(F.col("price_date")).alias("price_date"),
        parse_decimal(F.col("price")).alias("price"),
    )


def split_bad_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the landed file into (clean typed rows, quarantined raw rows).

    A row is quarantined when its date or its price cannot be read; the
    reason is ``bad_date`` if the date fails, else ``bad_price``.  The two
    outputs partition the input exactly: clean rows are typed, quarantined
    rows keep their original text.
    """
    checked = raw.select(
        "series",
        "price_date",
        "price",
        parse_iso_date(F.col("price_date")).alias("_date"),
        parse_decimal(F.col("price")).alias("_price"),
    )
    clean = checked.where(F.col("_date").isNotNull() & F.col("_price").isNotNull()).select(
        "series", F.col("_date").alias("price_date"), F.col("_price").alias("price")
    )
    quarantined = checked.where(F.col("_date").isNull() | F.col("_price").isNull()).select(
        "series",
        "price_date",
        "price",
        F.when(F.col("_date").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_price")).alias("reason"),
    )
    return clean, quarantined


def quarantine_bad_prices(raw: DataFrame) -> DataFrame:
    """Only the quarantined rows of :func:`split_bad_prices`."""
    return split_bad_prices(raw)[1]


def price_points(raw: DataFrame) -> DataFrame:
    """One mean price per ``(series, date)``; rows without a readable date dropped.

    The mean ignores unreadable prices and is NULL when a pair has none, so
    the pair itself is kept.  Repeated rows are folded by the map-side
    partial aggregate before any shuffle, so even a pair delivered a great
    many times reaches one task as a single partial row; the per-series
    windows that follow then shuffle the de-duplicated panel only.
    """
    typed = coerce_prices(raw).where(F.col("price_date").isNotNull())
    return typed.groupBy("series", F.col("price_date").alias("date")).agg(F.avg("price").alias("price"))


def coerce_numeric(df: DataFrame, col: str) -> DataFrame:
    """Replace a text column by its strict decimal value (NULL when unreadable)."""
    return df.withColumn(col, parse_decimal(F.col(col)))
