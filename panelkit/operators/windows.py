"""Per-series window operators over the long ``(series, date)`` panel.

Time is row position within a series, not elapsed days.  Every window here is
partitioned by series, so the panel is shuffled once by series and the
windows share that exchange.  After de-duplication a series has at most one
row per calendar date, so a window partition is bounded by the length of the
calendar rather than by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.stats import simple_return
from panelkit.operators.scan import ordered_scan
from panelkit.session import ensure_checkpointing


def series_window(series: str | list[str] = "series", date: str = "date"):
    """Rows of one series in date order; several key columns keep variants of a series apart."""
    return Window.partitionBy(series).orderBy(date)


def trailing(n: int, series: str = "series", date: str = "date"):
    """The current row and up to ``n - 1`` rows before it."""
    return series_window(series, date).rowsBetween(-(n - 1), 0)


def cumulative(series: str = "series", date: str = "date"):
    return series_window(series, date).rowsBetween(Window.unboundedPreceding, 0)


def period_return(df: DataFrame, price: str = "price", out: str = "r_1w",
                  series: str = "series", date: str = "date") -> DataFrame:
    """One-period simple return per series, carrying missing prices forward.

    ``q`` is the last non-NULL price up to the row; the return is
    ``q / q_prev - 1`` with 0 on the first row, when either is NULL or both
    are 0, and NULL when only ``q_prev`` is 0.
    """
    q = F.last(F.col(price), ignorenulls=True).over(cumulative(series, date))
    staged = df.withColumn("_q", q).withColumn("_q_prev", F.lag("_q").over(series_window(series, date)))
    return staged.withColumn(out, simple_return(F.col("_q"), F.col("_q_prev"))).drop("_q", "_q_prev")


def rolling_mean(df: DataFrame, col: str, n: int, out: str, series: str = "series", date: str = "date") -> DataFrame:
    """Mean of the last ``n`` values, NULLs skipped, partial windows allowed."""
    return df.withColumn(out, F.avg(col).over(trailing(n, series, date)))


def rolling_volatility(df: DataFrame, col: str = "r_1w", n: int = 4, out: str = "vol_4w",
                       series: str = "series", date: str = "date") -> DataFrame:
    """Sample standard deviation of the last ``n`` values; NULL with fewer than 2."""
    return df.withColumn(out, F.stddev_samp(col).over(trailing(n, series, date)))


def rolling_zscore(df: DataFrame, col: str = "flow", n: int = 12, eps: float = 1e-6, out: str = "flow_z",
                   series: str = "series", date: str = "date") -> DataFrame:
    """``(x - mean) / (sample std + eps)`` over the last ``n`` values, current included.

    NULL when ``x`` is NULL or fewer than two values are in the window.
    """
    w = trailing(n, series, date)
    z = (F.col(col) - F.avg(col).over(w)) / (F.stddev_samp(col).over(w) + F.lit(eps))
    return df.withColumn(out, z)


def forward_target(df: DataFrame, col: str = "r_1w", steps: int = 1, days: int = 7,
                   series: str = "series", date: str = "date") -> DataFrame:
    """Next row's value as ``target``, the future-row flag and the prediction date."""
    return (
        df.withColumn("target", F.lead(col, steps).over(series_window(series, date)))
        .withColumn("is_future_prediction", F.col("target").isNull())
        .withColumn("prediction_date", F.date_add(F.col(date), days))
    )


def add_feature_columns(panel: DataFrame, series: str = "series", date: str = "date") -> DataFrame:
    """Rolling returns, volatility, flow z-score, target, flag and prediction date.

    Expects ``(date, series, price, flow, r_1w)``.  All windows share the
    series partitioning and date order, so Spark evaluates them in one pass
    after one shuffle.
    """
    df = rolling_mean(panel, "r_1w", 4, "r_4w", series, date)
    df = rolling_mean(df, "r_1w", 12, "r_12w", series, date)
    df = rolling_volatility(df, "r_1w", 4, "vol_4w", series, date)
    df = rolling_zscore(df, "flow", 12, 1e-6, "flow_z", series, date)
    return forward_target(df, "r_1w", 1, 7, series, date)


def fill_within_series(df: DataFrame, cols: list[str], series: str = "series", date: str = "date") -> DataFrame:
    """Forward then backward fill inside each series; all-NULL columns stay NULL.

    The backward step only has leading NULLs left to fill, which take the
    series' first non-NULL value (a whole-partition frame, computed once per
    series, so the cost stays linear).
    """
    cum = cumulative(series, date)
    whole = Window.partitionBy(series).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = df
    for c in cols:
        out = out.withColumn(
            c,
            F.coalesce(F.last(c, ignorenulls=True).over(cum), F.first(c, ignorenulls=True).over(whole)),
        )
    return out


def fill_across_series(df: DataFrame, cols: list[str], series: str = "series", date: str = "date") -> DataFrame:
    """Forward then backward fill over the whole table in ``(series, date)`` order.

    Values cross series boundaries: a series' leading gaps take the last
    value of the nearest earlier series that has one.  Computed without a
    global window: (1) fill inside each series; (2) reduce each series to its
    last non-NULL values, one row per series; (3) carry those forward across
    series with a parallel ordered scan; (4) join the carry back.  Gaps left
    before the first value of the whole table take that first value.
    """
    ensure_checkpointing(df.sparkSession)
    cum = cumulative(series, date)
    filled = df
    for c in cols:
        filled = filled.withColumn(c, F.last(c, ignorenulls=True).over(cum))

    order = [F.col(date)]
    # One row per series; materialized once so the carry scan and the
    # table-wide first values do not each recompute the panel.
    summary = df.groupBy(series).agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("_v"))))["_v"].alias(f"_last_{c}")
          for c in cols],
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("_v"))))["_v"].alias(f"_first_{c}")
          for c in cols],
    ).checkpoint(eager=True)
    # Carry of series s: the last value among the series strictly before s.
    carries = ordered_scan(
        summary.select(series, *[F.col(f"_last_{c}") for c in cols]),
        [series],
        {f"_carry_{c}": ("last", f"_last_{c}") for c in cols},
        inclusive=False,
        input_is_stable=True,
    ).select(series, *[F.col(f"_carry_{c}") for c in cols])
    # Gaps before the table's first value take that first value: one row.
    first_values = summary.agg(
        *[F.min(F.when(F.col(f"_first_{c}").isNotNull(), F.struct(F.col(series), F.col(f"_first_{c}").alias("_v"))))["_v"]
          .alias(f"_global_first_{c}") for c in cols]
    ).collect()[0]

    out = filled.join(carries, series, "left")
    for c in cols:
        fallback = F.lit(first_values[f"_global_first_{c}"]).cast(df.schema[c].dataType)
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_carry_{c}"), fallback))
    return out.select(*df.columns)
