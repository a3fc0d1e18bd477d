"""The intraday print feed: redelivered copies and late arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICK_COLUMNS = ["tick_id", "symbol", "ts", "price", "size", "received_at"]


def dedupe_ticks(ticks: DataFrame, columns: list[str] = TICK_COLUMNS) -> DataFrame:
    """One row per ``tick_id``; copies share every column, so any copy will do.

    Late prints and NaN/NULL prices are kept.  Because copies are identical
    in every column, a distinct over the print columns keeps exactly one row
    per ``tick_id``; it runs as a keys-only hash aggregate with a map-side
    partial step, so a print delivered many times is folded before the
    shuffle (grouping treats NaN and NULL prices as equal values).
    ``columns`` (which must include ``tick_id``) limits the read to what the
    caller uses; copies agree on every subset of columns too.
    """
    if "tick_id" not in columns:
        raise ValueError("de-duplication needs tick_id")
    return ticks.select(*columns).distinct()


def delay_seconds(ts: str = "ts", received_at: str = "received_at"):
    """Arrival delay in seconds, fractions kept (zone-less, so no DST shifts)."""
    return F.timestamp_diff("MICROSECOND", F.col(ts), F.col(received_at)) / F.lit(1_000_000.0)


def late_tick_counts(ticks: DataFrame, lateness_seconds: float = 300.0) -> DataFrame:
    """Per symbol and calendar day of ``ts``: prints, late prints and the worst delay."""
    prints = dedupe_ticks(ticks, ["tick_id", "symbol", "ts", "received_at"]).select(
        "symbol", F.to_date("ts").alias("trade_date"), delay_seconds().alias("delay")
    )
    return prints.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("prints"),
        F.count_if(F.col("delay") > F.lit(lateness_seconds)).alias("late_prints"),
        F.max("delay").alias("max_delay_seconds"),
    )


def approx_active_symbols(ticks: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols printing per calendar day (HyperLogLog++).

    Copies and NULL prices count, since they name the same symbol; a sketch
    per day merges partial sketches, so no day's symbol set is ever gathered.
    """
    return ticks.groupBy(F.to_date("ts").alias("trade_date")).agg(
        F.approx_count_distinct("symbol", relative_sd).alias("active_symbols")
    )


BAR_INPUT_COLUMNS = ["tick_id", "symbol", "ts", "price"]
