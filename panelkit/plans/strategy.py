"""Backtests of stored forecasts and of a model-free momentum signal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.signal import DEFAULT_COST, backtest, detail_columns
from panelkit.operators.windows import rolling_mean
from panelkit.plans.panel import period_returns
from panelkit.sources.forecasts import kept_forecasts


def forecast_signals(raw_prices: DataFrame, raw_forecasts: DataFrame, model: str = "boosted_trees") -> DataFrame:
    """``(series, date, predicted_return, r_1w)`` for dates with a return and a kept forecast.

    The kept forecast is the latest issue; if that issue has no value the
    date is dropped.  A NULL return is kept for the strategy rules to handle.
    """
    returns = period_returns(raw_prices).select("series", "date", "r_1w", F.lit(True).alias("_has_return"))
    kept = kept_forecasts(raw_forecasts, model).where(F.col("predicted_return").isNotNull()).select(
        "series", "date", "predicted_return"
    )
    # An inner match on (series, date) written as union + aggregate on the
    # series partitioning, so the strategy windows that follow need no
    # further shuffle (a join would shuffle by (series, date) first).
    both = kept.unionByName(returns, allowMissingColumns=True).repartition("series")
    matched = both.groupBy("series", "date").agg(
        F.max("predicted_return").alias("predicted_return"), F.max("r_1w").alias("r_1w"),
        F.max("_has_return").alias("_has_return"),
    )
    return matched.where(F.col("predicted_return").isNotNull() & F.col("_has_return")).select(
        "series", "date", "predicted_return", "r_1w"
    )


def backtest_forecasts(raw_prices: DataFrame, raw_forecasts: DataFrame, cost: float = DEFAULT_COST,
                       band_frame: str = "whole", model: str = "boosted_trees") -> DataFrame:
    """Full backtest rows (all intermediate columns) of the stored forecasts."""
    return backtest(forecast_signals(raw_prices, raw_forecasts, model), cost=cost, band_frame=band_frame)


def momentum_signals(raw_prices: DataFrame) -> DataFrame:
    """``r_4w`` standing in for the forecast, on rows where it exists."""
    returns = rolling_mean(period_returns(raw_prices), "r_1w", 4, "r_4w")
    return returns.where(F.col("r_4w").isNotNull()).select(
        "series", "date", F.col("r_4w").alias("predicted_return"), "r_1w"
    )


def momentum_backtest(raw_prices: DataFrame, cost: float = DEFAULT_COST) -> DataFrame:
    """Per series: rows used, ending equity and buy-and-hold, total turnover."""
    detail = backtest(momentum_signals(raw_prices), cost=cost)
    last = F.max(F.struct("date", "equity", "buy_hold")).alias("_l")
    return detail.groupBy("series").agg(
        F.count(F.lit(1)).alias("rows"), last, F.sum("turnover").alias("total_turnover")
    ).select("series", "rows", F.col("_l.equity").alias("final_equity"),
             F.col("_l.buy_hold").alias("final_buy_hold"), "total_turnover")


def cost_sensitivity(raw_prices: DataFrame, raw_forecasts: DataFrame,
                     costs: tuple[float, ...] = (0.0, 0.001, 0.002)) -> DataFrame:
    """Final equity and total turnover per series under each transaction cost.

    Positions and turnover do not depend on cost, so the backtest runs once;
    each row is fanned out to the listed costs (a fixed, tiny list).  Final
    equity is then a plain aggregate: the product of ``1 + net return`` over
    the series' rows (NULL returns skipped), or 1.0 when the last row's
    return is NULL.
    """
    base = backtest(forecast_signals(raw_prices, raw_forecasts), cost=0.0).select(
        "series", "date", "position", "r_1w", "turnover"
    )
    fanned = base.withColumn("cost", F.explode(F.array(*[F.lit(float(c)) for c in costs])))
    net = fanned.withColumn("_net", F.col("position") * F.col("r_1w") - F.col("cost") * F.col("turnover"))
    last = F.max(F.struct("date", F.col("_net").isNull().alias("missing"))).alias("_l")
    return net.groupBy("series", "cost").agg(
        F.product(F.lit(1.0) + F.col("_net")).alias("_growth"), last, F.sum("turnover").alias("total_turnover")
    ).select(
        "series", "cost",
        F.when(F.col("_l.missing"), F.lit(1.0)).otherwise(F.col("_growth")).alias("final_equity"),
        "total_turnover",
    )
