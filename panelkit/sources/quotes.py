"""Vendor daily bars: current versions, source choice and coverage.

Vendors restate bars and redeliver copies.  The current version of a
``(symbol, bar_date)`` is the one with the latest ``as_of``; among equal
``as_of`` the larger close wins with NULL closes last.  Picking it is a max
over a struct, which Spark computes with a map-side partial aggregate, so a
symbol with a huge number of versions never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
DEFAULT_START = "2018-01-01"


def _version_rank() -> list:
    # Winner ordering for a bar: latest as_of, then the larger close (NULL lowest),
    # then the remaining columns so the choice is deterministic.
    return [F.col("as_of"), F.col("close"), F.col("open"), F.col("high"), F.col("low"),
            F.col("adj_close"), F.col("volume")]


def latest_quote_revisions(quotes: DataFrame) -> DataFrame:
    """One row per ``(symbol, bar_date)``: all columns of its current version."""
    best = F.max(F.struct(*_version_rank())).alias("v")
    return quotes.groupBy("symbol", "bar_date").agg(best).select(
        "symbol", "bar_date", *[F.col(f"v.{c}").alias(c) for c in QUOTE_VALUES], F.col("v.as_of").alias("as_of")
    )


def current_closes(quotes: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """``(symbol, bar_date, close)`` of the current versions from ``start`` on."""
    if start is not None:
        quotes = quotes.where(F.col("bar_date") >= F.lit(dt.date.fromisoformat(start)))
    best = F.max(F.struct(F.col("as_of"), F.col("close"))).alias("v")
    return quotes.groupBy("symbol", "bar_date").agg(best).select(
        "symbol", "bar_date", F.col("v.close").alias("close")
    )


def _preferences(preferences: DataFrame) -> DataFrame:
    return preferences.select("series", "symbol", "priority").distinct()


def normalize_quotes(quotes: DataFrame, preferences: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Every preferred symbol's bars from ``start`` on, labelled with its series.

    ``(date, series, symbol, priority, price)``, price being the current close.
    """
    prefs = _preferences(preferences)
    closes = current_closes(quotes.join(prefs.select("symbol").distinct(), "symbol", "left_semi"), start)
    return prefs.join(closes, "symbol").select(
        F.col("bar_date").alias("date"), "series", "symbol", "priority", F.col("close").alias("price")
    )


def pick_price_source(quotes: DataFrame, preferences: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Per series, its first symbol by priority that has any bar since ``start``.

    ``(series, symbol, priority, bars)``; series without such a symbol are absent.
    The choice is for the whole history: there is no per-date fallback.
    """
    prefs = _preferences(preferences)
    since = quotes.where(F.col("bar_date") >= F.lit(dt.date.fromisoformat(start)))
    bars = (
        since.join(prefs.select("symbol").distinct(), "symbol", "left_semi")
        .groupBy("symbol")
        .agg(F.count_distinct("bar_date").alias("bars"))
    )
    first = F.min(F.struct("priority", "symbol", "bars")).alias("p")
    return prefs.join(bars, "symbol").groupBy("series").agg(first).select(
        "series", F.col("p.symbol").alias("symbol"), F.col("p.priority").alias("priority"),
        F.col("p.bars").alias("bars"),
    )


def fetch_index_prices(quotes: DataFrame, preferences: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """The long price table ``(date, series, symbol, price)`` from the chosen sources.

    Each series takes the whole history (from ``start``) of the symbol chosen
    by :func:`pick_price_source`; output is ordered by series, then date.
    """
    chosen = pick_price_source(quotes, preferences, start).select("series", "symbol")
    closes = current_closes(quotes.join(chosen.select("symbol").distinct(), "symbol", "left_semi"), start)
    return (
        chosen.join(closes, "symbol")
        .select(F.col("bar_date").alias("date"), "series", "symbol", F.col("close").alias("price"))
        .orderBy("series", "date")
    )


def stack_series(*frames: DataFrame) -> DataFrame:
    """Union-all of per-series extracts aligned by column name.

    Columns may come in any order; a column missing from one input is NULL in
    its rows.  Repeated rows are kept.
    """
    if not frames:
        raise ValueError("stack_series needs at least one table")
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), frames)


def series_coverage(quotes: DataFrame) -> DataFrame:
    """Per symbol: history span, distinct bars, versions, restated bars, NULL closes.

    ``versions`` counts rows, copies included; a bar is restated when it has
    more than one distinct version; ``null_close_bars`` counts bars whose
    current version has no close.  Copies are folded by the first aggregate
    (partial, map-side), so the later ones work on one row per version.
    """
    cols = ["symbol", "bar_date", *QUOTE_VALUES, "as_of"]
    versions = quotes.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_bar = versions.groupBy("symbol", "bar_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.max(F.struct(*_version_rank())).alias("v"),
    )
    return per_bar.groupBy("symbol").agg(
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count("bar_date").alias("bars"),
        F.sum("rows").alias("versions"),
        F.count_if(F.col("distinct_versions") > 1).alias("restated_bars"),
        F.count_if(F.col("v.close").isNull()).alias("null_close_bars"),
    )
