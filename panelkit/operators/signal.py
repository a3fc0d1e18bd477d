"""From a per-series forecast to positions, costs and equity curves.

All steps are window expressions partitioned by series, so a whole backtest
is one shuffle by series followed by sorted, code-generated window passes.
The two recurrences of the strategy (the exponential moving average and the
hysteresis state machine) are rewritten as ordinary window aggregates; see
:func:`ema` and :func:`hysteresis_state`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.stats import finite_or
from panelkit.operators.windows import cumulative, series_window

DEFAULT_SPAN = 8
DEFAULT_BAND_SCALE = 0.5
DEFAULT_COST = 0.001
SIGMA_FLOOR = 1e-6


def ema_block_size(span: int) -> int:
    """Rows per block so that history older than one block weighs below e^-40."""
    alpha = 2.0 / (span + 1)
    decay = 1.0 - alpha
    if decay <= 0.0:
        return 1
    return max(1, math.ceil(-40.0 / math.log(decay)))


def ema(df: DataFrame, col: str = "predicted_return", span: int = DEFAULT_SPAN, out: str = "signal_smooth",
        series: str = "series", date: str = "date") -> DataFrame:
    """Exponential moving average without bias adjustment, in row order.

    ``y0 = x0``, ``yt = (1 - a) y(t-1) + a xt`` with ``a = 2 / (span + 1)``.
    Unrolled, ``yt = sum_k w_k x_k d^(t-k)`` with ``d = 1 - a``, ``w_0 = 1``
    and ``w_k = a`` otherwise.  Scaling each term by ``d^-j`` turns that into
    a running sum, but ``d^-j`` overflows on long series, so rows are cut into
    blocks of ``B`` rows where ``j`` restarts.  Within a block the running
    sum is exact; the previous block's last value is carried in with weight
    ``d^(j+1)``, and anything older weighs below ``d^B < e^-40`` (below double
    precision relative to the value).  Input must be non-NULL.
    """
    alpha = 2.0 / (span + 1)
    decay = 1.0 - alpha
    if decay <= 0.0:
        return df.withColumn(out, F.col(col))
    block = ema_block_size(span)
    idx = F.row_number().over(series_window(series, date)) - 1
    staged = df.withColumn("_i", idx).withColumn("_blk", F.floor(F.col("_i") / block)).withColumn(
        "_j", F.col("_i") % block
    )
    weight = F.when(F.col("_i") == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    scaled = weight * F.col(col) * F.pow(F.lit(decay), -F.col("_j"))
    # Blocks follow the date order, so ordering the series window by
    # (block, date) is the same order, and every window below shares one sort.
    in_block = Window.partitionBy(series, "_blk").orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_local", F.pow(F.lit(decay), F.col("_j")) * F.sum(scaled).over(in_block))
    # Carry: the previous block's last local value, read on the block's first row.
    prev_local = F.lag("_local").over(Window.partitionBy(series).orderBy("_blk", date))
    staged = staged.withColumn("_prev", F.when(F.col("_j") == 0, prev_local))
    whole_block = Window.partitionBy(series, "_blk").orderBy(date).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = F.coalesce(F.first("_prev", ignorenulls=True).over(whole_block), F.lit(0.0))
    value = F.col("_local") + F.pow(F.lit(decay), F.col("_j") + 1) * carry
    return staged.withColumn(out, value).drop("_i", "_blk", "_j", "_local", "_prev")


def signal_band(df: DataFrame, signal: str = "signal_smooth", scale: float = DEFAULT_BAND_SCALE,
                frame: str = "whole", series: str = "series", date: str = "date") -> DataFrame:
    """Symmetric no-trade band ``upper = scale * sigma``, ``lower = -upper``.

    ``sigma`` is the population standard deviation of the signal over the
    whole series (``frame="whole"``, which uses later rows) or over the rows
    up to the current one (``frame="expanding"``, leak-free).  A sigma that is
    0 or not finite counts as 1e-6 for the band.  Adds ``sigma``, ``upper``,
    ``lower``.
    """
    if frame == "whole":
        w = Window.partitionBy(series)
    elif frame == "expanding":
        w = cumulative(series, date)
    else:
        raise ValueError(f"unknown band frame: {frame}")
    sigma = F.stddev_pop(signal).over(w)
    return (
        df.withColumn("sigma", sigma)
        .withColumn("upper", F.lit(scale) * finite_or(F.col("sigma"), SIGMA_FLOOR))
        .withColumn("lower", -F.col("upper"))
    )


def hysteresis_state(df: DataFrame, signal: str = "signal_smooth", upper: str = "upper", lower: str = "lower",
                     out: str = "state", series: str = "series", date: str = "date") -> DataFrame:
    """Long/flat/short state with hysteresis, as window aggregates.

    The state starts at 0; from 0 a breach above ``upper`` goes long and one
    below ``lower`` goes short; from long a breach below goes flat, from
    short a breach above goes flat; otherwise it holds (comparisons strict).
    The state after a breach is either that breach's side or 0, so it is a
    saturating counter: a breach on the same side as the previous breach (or
    the first breach) fixes the state to its side ("anchor"); alternating
    breaches toggle between the anchor and 0.  Hence the state is the anchor
    when the latest breach is on the anchor's side, else 0.
    """
    breach = F.when(F.col(signal) > F.col(upper), F.lit(1)).when(F.col(signal) < F.col(lower), F.lit(-1))
    w = series_window(series, date)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn("_e", breach).withColumn("_prev_e", F.last("_e", ignorenulls=True).over(before))
    anchor_here = F.when(F.col("_prev_e").isNull() | (F.col("_prev_e") == F.col("_e")), F.col("_e"))
    staged = staged.withColumn("_anchor", F.last(anchor_here, ignorenulls=True).over(upto))
    latest = F.coalesce(F.col("_e"), F.col("_prev_e"))
    state = F.when(F.col("_anchor").isNotNull() & (latest == F.col("_anchor")), F.col("_anchor")).otherwise(F.lit(0))
    return staged.withColumn(out, state.cast("int")).drop("_e", "_prev_e", "_anchor")


def lagged_position(df: DataFrame, state: str = "state", out: str = "position",
                    series: str = "series", date: str = "date") -> DataFrame:
    """The position held is the previous row's state; 0 on the first row."""
    return df.withColumn(out, F.lag(state, 1, 0).over(series_window(series, date)).cast("int"))


def turnover_and_net_return(df: DataFrame, cost: float = DEFAULT_COST, position: str = "position",
                            ret: str = "r_1w", series: str = "series", date: str = "date") -> DataFrame:
    """``turnover = |position - previous position|`` (0 first) and the net return.

    ``strategy_return = position * r_1w - cost * turnover``; NULL when the
    period's return is NULL.
    """
    prev = F.lag(position).over(series_window(series, date))
    turnover = F.coalesce(F.abs(F.col(position) - prev), F.lit(0)).cast("double")
    return df.withColumn("turnover", turnover).withColumn(
        "strategy_return", F.col(position) * F.col(ret) - F.lit(cost) * F.col("turnover")
    )


def compound(df: DataFrame, ret: str, out: str, series: str = "series", date: str = "date") -> DataFrame:
    """Running product of ``1 + ret`` skipping NULLs; 1.0 on a NULL row.

    No floor: a short can take the curve below zero.
    """
    growth = F.product(F.lit(1.0) + F.col(ret)).over(cumulative(series, date))
    return df.withColumn(out, F.when(F.col(ret).isNull(), F.lit(1.0)).otherwise(growth))


def compound_equity(df: DataFrame, series: str = "series", date: str = "date") -> DataFrame:
    """Strategy ``equity``, ``buy_hold`` and the running ``high_watermark`` of equity."""
    df = compound(df, "strategy_return", "equity", series, date)
    df = compound(df, "r_1w", "buy_hold", series, date)
    return df.withColumn("high_watermark", F.max("equity").over(cumulative(series, date)))


def backtest(signals: DataFrame, cost: float = DEFAULT_COST, span: int = DEFAULT_SPAN,
             band_scale: float = DEFAULT_BAND_SCALE, band_frame: str = "whole",
             series: str = "series", date: str = "date") -> DataFrame:
    """Full per-series strategy from ``(series, date, predicted_return, r_1w)``.

    Adds ``signal_smooth, sigma, upper, lower, state, position, turnover,
    strategy_return, equity, buy_hold, high_watermark``.
    """
    df = ema(signals, "predicted_return", span, "signal_smooth", series, date)
    df = signal_band(df, "signal_smooth", band_scale, band_frame, series, date)
    df = hysteresis_state(df, series=series, date=date)
    df = lagged_position(df, series=series, date=date)
    df = turnover_and_net_return(df, cost, series=series, date=date)
    return compound_equity(df, series, date)


DETAIL_COLUMNS = ["date", "series", "predicted_return", "signal_smooth", "position", "turnover",
                  "strategy_return", "equity", "high_watermark", "buy_hold"]


def detail_columns(df: DataFrame) -> DataFrame:
    """The ten-column backtest detail projection."""
    return df.select(*DETAIL_COLUMNS)
