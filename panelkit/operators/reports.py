"""Summaries of panels and backtests: portfolios, final values, counts, accuracy.

All of these are aggregations (partial, then final) or per-series windows;
none gathers a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.stats import guarded_corr
from panelkit.operators.scan import ordered_scan
from panelkit.operators.windows import series_window


def equal_weight_portfolio(detail: DataFrame) -> DataFrame:
    """Per date, the mean equity level of the series present, and its running maximum.

    Series enter and leave the average as their rows begin and end (no
    rebalancing).  The running maximum over dates uses a parallel ordered
    scan instead of a single-partition window.
    """
    per_date = detail.groupBy("date").agg(F.avg("equity").alias("equity_avg"))
    return ordered_scan(per_date, ["date"], {"high_watermark": ("max", "equity_avg")})


def portfolio_drawdown(portfolio: DataFrame) -> DataFrame:
    """Worst fall of the portfolio curve below its running high, with peak and trough dates.

    One row: ``max_drawdown`` (the smallest ``equity_avg / high_watermark - 1``),
    ``peak_date`` (the last date before the trough on which the curve stood at
    its high) and ``trough_date`` (the earliest date of the worst fall).  The
    date of the latest high is carried with the parallel ordered scan.
    """
    at_high = F.when(F.col("equity_avg") >= F.col("high_watermark"), F.col("date"))
    marked = ordered_scan(portfolio.withColumn("_high_date", at_high), ["date"], {"_peak": ("last", "_high_date")})
    worst = F.min(F.struct((F.col("equity_avg") / F.col("high_watermark") - 1).alias("dd"), F.col("date"),
                           F.col("_peak"))).alias("_w")
    return marked.agg(worst).select(
        F.col("_w.dd").alias("max_drawdown"), F.col("_w._peak").alias("peak_date"), F.col("_w.date").alias("trough_date")
    )


def final_equity(detail: DataFrame) -> DataFrame:
    """Each series' last date with its equity and buy-and-hold value there."""
    last = F.max(F.struct("date", "equity", "buy_hold")).alias("_l")
    return detail.groupBy("series").agg(last).select(
        "series",
        F.col("_l.date").alias("last_date"),
        F.col("_l.equity").alias("final_equity"),
        F.col("_l.buy_hold").alias("final_buy_hold"),
    )


def final_portfolio_value(portfolio: DataFrame) -> DataFrame:
    """Exactly one row: the portfolio's last date, average equity and high-watermark."""
    last = F.max(F.struct("date", "equity_avg", "high_watermark")).alias("_l")
    return portfolio.agg(last).select(
        F.col("_l.date").alias("last_date"),
        F.col("_l.equity_avg").alias("equity_avg"),
        F.col("_l.high_watermark").alias("high_watermark"),
    )


def drawdown_report(detail: DataFrame) -> DataFrame:
    """Worst ``equity / high_watermark - 1`` per series and the earliest date it occurs."""
    dd = detail.withColumn("_dd", F.col("equity") / F.col("high_watermark") - 1)
    worst = F.min(F.struct("_dd", "date")).alias("_w")
    return dd.groupBy("series").agg(worst).select(
        "series", F.col("_w._dd").alias("max_drawdown"), F.col("_w.date").alias("trough_date")
    )


def performance_summary(detail: DataFrame) -> DataFrame:
    """One line per series: span, rows, ending values, turnover, time long and short."""
    last = F.max(F.struct("date", "equity", "buy_hold")).alias("_l")
    return detail.groupBy("series").agg(
        F.min("date").alias("first_date"),
        last,
        F.count(F.lit(1)).alias("rows"),
        F.sum("turnover").alias("total_turnover"),
        F.count_if(F.col("position") == 1).alias("long_rows"),
        F.count_if(F.col("position") == -1).alias("short_rows"),
    ).select(
        "series", "first_date", F.col("_l.date").alias("last_date"), "rows",
        F.col("_l.equity").alias("final_equity"), F.col("_l.buy_hold").alias("final_buy_hold"),
        "total_turnover", "long_rows", "short_rows",
    )


def trade_list(detail: DataFrame, cost: float = 0.001) -> DataFrame:
    """Every position change: previous and new position and the cost charged."""
    prev = F.lag("position", 1, 0).over(series_window())
    return detail.withColumn("from_position", prev.cast("int")).where(F.col("turnover") > 0).select(
        "series", "date", "from_position", F.col("position").alias("to_position"),
        (F.lit(cost) * F.col("turnover")).alias("cost"),
    )


def panel_counts(features: DataFrame) -> DataFrame:
    """Rows and future rows per series, plus a total row whose series is NULL."""
    return features.rollup("series").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_future_prediction")).alias("future_rows"),
    )


def prediction_correlation(scored: DataFrame, target: str = "target", prediction: str = "predicted_return") -> DataFrame:
    """Pooled Pearson correlation of target and prediction, with the row count."""
    rows = scored.where(F.col(target).isNotNull() & F.col(prediction).isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("rows"), guarded_corr(F.col(target), F.col(prediction)).alias("correlation")
    )


def forecast_accuracy(pairs: DataFrame, group: str = "model", prediction: str = "predicted_return",
                      target: str = "target") -> DataFrame:
    """Per group: pairs, correlation, RMSE and the share of matching signs."""
    p, t = F.col(prediction), F.col(target)
    return pairs.groupBy(group).agg(
        F.count(F.lit(1)).alias("pairs"),
        guarded_corr(p, t).alias("correlation"),
        F.sqrt(F.avg((p - t) * (p - t))).alias("rmse"),
        F.avg(F.when(F.signum(p) == F.signum(t), F.lit(1.0)).otherwise(F.lit(0.0))).alias("hit_rate"),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities=(0.05, 0.5, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles per group (mergeable sketches).

    Quantile columns are named ``p05``, ``p50``, ``p95`` from the probabilities.
    Each returned value is an observed value; rank error is about
    ``n / accuracy``.
    """
    rows = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probabilities), accuracy).alias("_q")
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q).select(
        group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )

