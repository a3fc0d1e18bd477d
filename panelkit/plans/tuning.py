"""Choosing the settings of the trading rule on earlier dates only."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.models import validation_split_by_time
from panelkit.operators.signal import ema, hysteresis_state, lagged_position, signal_band, turnover_and_net_return
from panelkit.plans.strategy import forecast_signals
from panelkit.session import ensure_checkpointing


def tune_strategy(raw_prices: DataFrame, raw_forecasts: DataFrame, spans: tuple[int, ...] = (4, 8, 16),
                  scales: tuple[float, ...] = (0.25, 0.5, 1.0)) -> DataFrame:
    """Growth of every pair of smoothing span and band scale on tuning and on held-out dates.

    The latest fifth of the dates is held out.  Returns ``(span, scale,
    tuning_value, holdout_value, chosen)``: the mean over series of the
    product of ``1 + strategy_return``, and the pair with the largest tuning
    value (ties to the smaller span, then the smaller scale).  The band is the
    expanding, leak-free one.
    """
    spark = raw_prices.sparkSession
    ensure_checkpointing(spark)
    signals = validation_split_by_time(forecast_signals(raw_prices, raw_forecasts).checkpoint(eager=True))
    for span in spans:
        signals = ema(signals, span=span, out=f"smooth_{span}")
    # Every pair becomes a variant of its series; variants stay in their series' partition.
    variants = F.array(*[F.struct(F.lit(span).alias("span"), F.lit(scale).alias("scale"), F.col(f"smooth_{span}").alias("signal_smooth"))
                         for span, scale in product(spans, scales)])
    rows = signals.select("series", "date", "r_1w", "is_validation", F.inline(variants))
    key = ["series", "span", "scale"]
    rows = signal_band(rows, scale=1.0, frame="expanding", series=key)
    rows = rows.withColumn("upper", F.col("scale") * F.col("upper")).withColumn("lower", -F.col("upper"))
    rows = turnover_and_net_return(lagged_position(hysteresis_state(rows, series=key), series=key), series=key)

    growth = rows.groupBy(*key).agg(_growth(~F.col("is_validation")).alias("tuning"), _growth(F.col("is_validation")).alias("holdout"))
    values = growth.groupBy("span", "scale").agg(F.avg("tuning").alias("tuning_value"), F.avg("holdout").alias("holdout_value"))
    pairs = spark.createDataFrame(list(product(spans, scales)), "span int, scale double")
    # One row per pair from here on, so a window over the whole table is small.
    table = Window.partitionBy()
    best = F.max("tuning_value").over(table)
    close = F.when(F.col("tuning_value") >= best - 1e-9 * F.abs(best), F.struct("span", "scale"))
    return pairs.join(values, ["span", "scale"], "left").withColumn("_close", close).select(
        "span", "scale", "tuning_value", "holdout_value",
        F.coalesce(F.col("_close") == F.min("_close").over(table), F.lit(False)).alias("chosen"))


def _growth(chosen: F.Column) -> F.Column:
    """Product of ``1 + strategy_return`` over chosen rows: NULL without such rows, 1 if none has a return."""
    return F.when(F.count_if(chosen) > 0, F.coalesce(F.product(F.when(chosen, 1 + F.col("strategy_return"))), F.lit(1.0)))
