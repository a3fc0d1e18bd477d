"""A portfolio that rotates into the series with the highest forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.asof import carry_latest_event
from panelkit.operators.rank import top_k_per_group
from panelkit.operators.scan import ordered_scan
from panelkit.plans.panel import period_returns
from panelkit.sources.forecasts import kept_forecasts


def rotation_backtest(raw_forecasts: DataFrame, raw_prices: DataFrame, k: int = 3, cost: float = 0.002,
                      model: str = "boosted_trees") -> DataFrame:
    """Hold the ``k`` highest forecasts in equal weights until the next forecast date.

    Returns ``(forecast_date, held_until, gross_return, turnover, net_return,
    equity, benchmark)``, one row per forecast date but the last.  A day's
    price is the latest positive one up to it; a series without one earns 0.
    ``turnover`` sums the changes of all weights since the previous forecast
    date; ``benchmark`` holds every series that had a forecast.
    """
    offered = kept_forecasts(raw_forecasts, model).where(F.col("predicted_return").isNotNull()).select(
        "series", "date", "predicted_return")
    # One row per forecast date, numbered, so the next date is the one numbered one higher.
    numbered = ordered_scan(offered.select("date").distinct(), ["date"], {"n": ("count", "date")}).checkpoint(eager=True)
    periods = numbered.join(numbered.select(F.col("date").alias("held_until"), (F.col("n") - 1).alias("n")), "n")

    picks = top_k_per_group(offered, "date", "predicted_return", "series", k).select("series", "date").withColumn("picked", F.lit(True))
    returns = _holding_returns(offered.select("series", "date").join(periods, "date"), raw_prices)
    by_date = returns.join(picks, ["series", "date"], "left").groupBy("n", "date", "held_until").agg(
        F.avg(F.when(F.col("picked"), F.col("ret"))).alias("gross_return"), F.avg("ret").alias("_all"))

    net = F.col("gross_return") - F.lit(cost) * F.col("turnover")
    table = by_date.join(_turnover(picks.join(numbered, "date")), "n").withColumn("net_return", net).select(
        "*", (1 + F.col("net_return")).alias("_net"), (1 + F.col("_all")).alias("_bench"))
    curves = ordered_scan(table, ["date"], {"equity": ("product", "_net"), "benchmark": ("product", "_bench")})
    return curves.select(F.col("date").alias("forecast_date"), "held_until", "gross_return", "turnover", "net_return", "equity", "benchmark")


def _holding_returns(held: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """``held`` with ``ret``, each series' return from ``date`` to ``held_until``."""
    prices = period_returns(raw_prices).where(F.col("price") > 0).select(
        "series", F.col("date").alias("_t"), F.struct("date", "price").alias("_payload"))
    ends = held.withColumn("day", F.explode(F.array("date", "held_until")))
    priced = carry_latest_event(ends, prices, "day", ["price"])
    first, last = (F.max(F.when(F.col("day") == F.col(c), F.col("price"))) for c in ("date", "held_until"))
    return priced.groupBy("series", *[c for c in held.columns if c != "series"]).agg(F.coalesce(last / first - 1, F.lit(0.0)).alias("ret"))


def _turnover(picks: DataFrame) -> DataFrame:
    """Per forecast date ``n``, the summed change of all weights; every pick enters at ``n`` and leaves at ``n + 1``."""
    weights = picks.join(picks.groupBy("n").agg((1 / F.count(F.lit(1))).alias("w")), "n")
    moves = weights.select("series", "n", "w").unionAll(weights.select("series", F.col("n") + 1, -F.col("w")))
    return moves.groupBy("series", "n").agg(F.sum("w").alias("change")).groupBy("n").agg(F.sum(F.abs("change")).alias("turnover"))
