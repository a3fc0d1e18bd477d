"""Resampling prints and daily bars into daily, weekly or monthly bars.

Every bar is one aggregate keyed by ``(symbol, bar)``.  The closing value is
a max over ``struct(time, tie-break, value)``, which Spark folds map-side
before the shuffle, so a symbol printing a tenth of all rows costs no more
than its share of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import daily_bar_date, month_ending, week_ending, weekly_bar_date
from panelkit.functions.stats import simple_return
from panelkit.operators.scan import ordered_scan


def valid_prints(ticks: DataFrame) -> DataFrame:
    """Prints with a usable price (not NULL, not NaN).

    Copies of a print are identical, so this filter may run before the
    de-duplication as well as after it; running it first keeps unusable
    prints out of the de-duplication shuffle.
    """
    return ticks.where(F.col("price").isNotNull() & ~F.isnan("price"))


def resample_ticks_weekly(deduped: DataFrame, weekday: str = "FRI", cutoff: str = "15:30") -> DataFrame:
    """Weekly bars closing at ``weekday cutoff`` from de-duplicated prints.

    ``(symbol, bar_date, value, last_ts, prints)``: the price of the print
    with the latest ``ts`` (ties to the larger ``tick_id``), its time and
    the number of prints.  Prints after the cut-off join the next bar.
    """
    prints = valid_prints(deduped).withColumn("bar_date", weekly_bar_date(F.col("ts"), weekday, cutoff))
    last = F.max(F.struct("ts", "tick_id", "price")).alias("_last")
    return prints.groupBy("symbol", "bar_date").agg(last, F.count(F.lit(1)).alias("prints")).select(
        "symbol", "bar_date", F.col("_last.price").alias("value"), F.col("_last.ts").alias("last_ts"), "prints"
    )


def resample_ticks_daily(deduped: DataFrame, cutoff: str = "15:30") -> DataFrame:
    """Weekday bars closing at ``cutoff``: ``(symbol, bar_date, value, high, low, prints)``.

    Prints after the cut-off join the next weekday's bar (Friday's join Monday's).
    """
    prints = valid_prints(deduped).withColumn("bar_date", daily_bar_date(F.col("ts"), cutoff))
    last = F.max(F.struct("ts", "tick_id", "price")).alias("_last")
    return prints.groupBy("symbol", "bar_date").agg(
        last, F.max("price").alias("high"), F.min("price").alias("low"), F.count(F.lit(1)).alias("prints")
    ).select("symbol", "bar_date", F.col("_last.price").alias("value"), "high", "low", "prints")


def _resample_closes(current: DataFrame, bucket, bucket_name: str) -> DataFrame:
    bars = current.where(F.col("close").isNotNull()).withColumn(bucket_name, bucket)
    last = F.max(F.struct("bar_date", "close")).alias("_last")
    return bars.groupBy("symbol", bucket_name).agg(last, F.count(F.lit(1)).alias("days")).select(
        "symbol", bucket_name, F.col("_last.close").alias("close"), "days"
    )


def resample_quotes_weekly(current: DataFrame, weekday: str = "FRI") -> DataFrame:
    """Friday-ending weeks from current daily bars: ``(symbol, week_date, close, days)``."""
    return _resample_closes(current, week_ending(F.col("bar_date"), weekday), "week_date")


def resample_quotes_monthly(current: DataFrame) -> DataFrame:
    """Calendar months from current daily bars: ``(symbol, month_end, close, days)``."""
    return _resample_closes(current, month_ending(F.col("bar_date")), "month_end")


def bar_returns(bars: DataFrame, key: str = "symbol", date: str = "week_date", price: str = "close",
                out: str = "r_1w") -> DataFrame:
    """Per key in date order, ``price / previous price - 1`` (0 first, 0 for 0/0, NULL for x/0)."""
    prev = F.lag(price).over(Window.partitionBy(key).orderBy(date))
    first = F.row_number().over(Window.partitionBy(key).orderBy(date)) == 1
    return bars.withColumn(out, F.when(first, F.lit(0.0)).otherwise(simple_return(F.col(price), prev)))


def realized_volatility_daily(deduped: DataFrame, cutoff: str = "15:30") -> DataFrame:
    """Per symbol and weekday cut-off bar: prints, print-to-print returns and realized volatility.

    Returns are ``ln(p / previous p)`` between consecutive prints of the same
    bar in ``(ts, tick_id)`` order, over prints with a positive price;
    ``realized_vol`` is the square root of the sum of squared returns (NULL
    for a bar with a single print).  Each print's predecessor comes from the
    parallel ordered scan over ``(symbol, bar_date, ts, tick_id)``, so a
    symbol-day holding a large share of all prints is still split across
    tasks; the sums are then a partial-aggregating group-by.
    """
    prints = valid_prints(deduped).where(F.col("price") > 0).select(
        "symbol", daily_bar_date(F.col("ts"), cutoff).alias("bar_date"), "ts", "tick_id", "price"
    )
    marked = prints.withColumn("_mark", F.struct("symbol", "bar_date", "price"))
    scanned = ordered_scan(marked, ["symbol", "bar_date", "ts", "tick_id"], {"_prev": ("last", "_mark")},
                           inclusive=False)
    same_bar = (F.col("_prev.symbol") == F.col("symbol")) & (F.col("_prev.bar_date") == F.col("bar_date"))
    ret = F.when(same_bar, F.log(F.col("price") / F.col("_prev.price")))
    return scanned.withColumn("_r", ret).groupBy("symbol", "bar_date").agg(
        F.count(F.lit(1)).alias("prints"),
        F.count("_r").alias("returns"),
        F.when(F.count("_r") > 0, F.sqrt(F.sum(F.col("_r") * F.col("_r")))).alias("realized_vol"),
    )
