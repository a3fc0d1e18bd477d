"""Studies that question the strategy: its input, its timing, its costs and the effect it trades on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import daily_bar_date, week_ending
from panelkit.operators.asof import carry_published_flow
from panelkit.operators.models import FEATURES
from panelkit.operators.resample import valid_prints
from panelkit.operators.windows import rolling_zscore, series_window
from panelkit.plans.panel import period_returns
from panelkit.sources.flows import keyed_flows
from panelkit.sources.ticks import BAR_INPUT_COLUMNS, dedupe_ticks


def feature_drift(features: DataFrame, cols: list[str] = FEATURES, decimals: int = 5) -> DataFrame:
    """How far each feature's distribution in a year departs from all earlier years.

    ``drift`` is the largest difference between the two shares of values up to
    any number (the Kolmogorov-Smirnov distance), over all series pooled.
    Values are rounded to ``decimals`` places, so that a year has a bounded
    number of distinct ones however many series there are.  Returns ``(feature,
    year, rows, earlier_rows, drift)`` for years with values in both parts.
    """
    values = features.select(F.year("date").alias("year"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.round(c, decimals).alias("value")) for c in cols])).alias("f"))
    counts = values.where("f.value is not null").groupBy("f.feature", "year", "f.value").agg(F.count("*").alias("n"))
    # Each value counts for its own year and, as an earlier one, for every later year.
    years = counts.groupBy("feature").agg(F.collect_set("year").alias("years"))
    later = F.filter("years", lambda year: year >= F.col("own_year"))
    cells = counts.withColumnRenamed("year", "own_year").join(years, "feature").select(
        "feature", "own_year", "value", "n", F.explode(later).alias("year")).groupBy("feature", "year", "value").agg(
        F.sum(F.when(F.col("own_year") == F.col("year"), F.col("n")).otherwise(0)).alias("own"),
        F.sum(F.when(F.col("own_year") < F.col("year"), F.col("n")).otherwise(0)).alias("earlier"))
    whole = Window.partitionBy("feature", "year")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs(F.sum("own").over(upto) / F.sum("own").over(whole) - F.try_divide(F.sum("earlier").over(upto), F.sum("earlier").over(whole)))
    return cells.withColumn("gap", gap).groupBy("feature", "year").agg(
        F.sum("own").alias("rows"), F.sum("earlier").alias("earlier_rows"), F.max("gap").alias("drift")).where("earlier_rows > 0")


def flow_event_study(raw_prices: DataFrame, raw_flows: DataFrame, least_z: float = 2.0,
                     first: int = -4, last: int = 12) -> DataFrame:
    """Mean return over the market's around the day an exceptional flow became public.

    An event is a row where a newly published flow lies ``least_z`` or more
    from its trailing mean.  Returns ``(direction, offset, events, mean_excess,
    t_stat)`` for every offset in rows from the event.
    """
    panel = rolling_zscore(carry_published_flow(period_returns(raw_prices), keyed_flows(raw_flows), ["flow", "flow_date"]))
    ret = F.when(F.col("r_1w") != -1, F.col("r_1w"))
    is_new = ~F.col("flow_date").eqNullSafe(F.lag("flow_date").over(series_window()))
    direction = F.when(is_new & (F.col("flow_z") >= least_z), "inflow").when(is_new & (F.col("flow_z") <= -least_z), "outflow")
    rows = panel.select("series", "date", week_ending(F.col("date")).alias("week"), ret.alias("ret"), direction.alias("event"))
    near = F.array(*[F.struct(F.lit(k).alias("offset"), F.lag("event", k).over(series_window()).alias("direction"))
                     for k in range(first, last + 1)])
    around = rows.withColumn("near", near).where("ret is not null")
    market = rows.groupBy("week").agg(F.avg("ret").alias("market"))
    excess = around.join(market, "week").select((F.col("ret") - F.col("market")).alias("excess"), F.explode("near").alias("e"))
    stats = excess.where("e.direction is not null").groupBy("e.direction", "e.offset").agg(
        F.count("*").alias("events"), F.avg("excess").alias("mean_excess"), F.stddev_samp("excess").alias("spread"))
    return stats.select("direction", "offset", "events", "mean_excess", F.when(
        (F.col("events") >= 2) & (F.col("spread") >= 1e-9), F.col("mean_excess") / F.col("spread") * F.sqrt("events")).alias("t_stat"))


def timing_skill_test(detail: DataFrame) -> DataFrame:
    """Whether each series' positions earned more than the same positions held at other times.

    ``detail`` holds ``series``, ``date``, ``position`` and ``r_1w`` (null counts
    as 0).  The positions are moved along the returns in a circle; ``p_value`` is
    the share of all shifts that earn as much as none.  ``adjusted_p`` allows for
    the number of series tested (false discovery rate).  Returns ``(series,
    rows, timing_return, p_value, adjusted_p)``.
    """
    held = F.array_sort(F.collect_list(F.struct("date", F.col("position").cast("double").alias("p"), F.coalesce("r_1w", F.lit(0.0)).alias("r"))))
    series = detail.groupBy("series").agg(held.alias("held")).select("series", F.col("held.p").alias("p"), F.col("held.r").alias("r"))
    tested = series.mapInPandas(_against_all_shifts, "series string, rows bigint, timing_return double, p_value double")
    # A p-value is a fraction of a calendar's length, so there are few distinct ones however many series.
    order = Window.orderBy("p_value")
    whole = Window.partitionBy()
    upto = F.sum("k").over(order.rowsBetween(Window.unboundedPreceding, 0))
    raised = tested.groupBy("p_value").agg(F.count("*").alias("k")).withColumn("a", F.col("p_value") * F.sum("k").over(whole) / upto)
    adjusted = raised.select("p_value", F.min("a").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("adjusted_p"))
    return tested.join(adjusted, "p_value").select("series", "rows", "timing_return", "p_value", "adjusted_p")


def _against_all_shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per series, the total of positions ``p`` times returns ``r`` and the share of circular shifts that reach it."""
    for batch in batches:
        rows = []
        for name, p, r in zip(batch["series"], batch["p"], batch["r"]):
            totals = np.correlate(np.concatenate([r, r[:-1]]), p)
            rows.append((name, len(p), totals[0], np.mean(totals >= totals[0] - 1e-9)))
        yield pd.DataFrame(rows, columns=["series", "rows", "timing_return", "p_value"])


def execution_slippage(detail: DataFrame, trades: DataFrame, sources: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each trade's price at the decision against the mean price of the next session.

    ``detail`` is the backtest that the ``trades`` come from, ``sources`` names
    the ``symbol`` of each series.  A trade is decided on the series' previous
    row, at the cut-off of that day, and filled before the cut-off of the next
    weekday.  Returns ``(series, date, decision_date, symbol, side,
    decision_price, fill_price, slippage, cost)`` for trades with prints on both days.
    """
    decisions = detail.select("series", "date", F.lag("date").over(series_window()).alias("decision_date"))
    next_day = F.when(F.dayofweek("decision_date") == 6, 3).when(F.dayofweek("decision_date") == 7, 2).otherwise(1)
    wanted = trades.join(decisions, ["series", "date"]).join(sources.select("series", "symbol"), "series").select(
        "series", "date", "decision_date", "symbol", F.when(F.col("to_position") > F.col("from_position"), 1).otherwise(-1).alias("side"),
        F.date_add("decision_date", next_day).alias("fill_date"), "cost")
    prints = dedupe_ticks(valid_prints(ticks), BAR_INPUT_COLUMNS).join(sources.select("symbol").distinct(), "symbol", "left_semi")
    bars = prints.groupBy("symbol", daily_bar_date(F.col("ts")).alias("bar_date")).agg(
        F.max(F.struct("ts", "tick_id", "price"))["price"].alias("last_price"), F.avg("price").alias("mean_price"))
    decided = bars.select("symbol", F.col("bar_date").alias("decision_date"), F.col("last_price").alias("decision_price"))
    filled = bars.select("symbol", F.col("bar_date").alias("fill_date"), F.col("mean_price").alias("fill_price"))
    slippage = F.col("side") * (F.col("fill_price") / F.col("decision_price") - 1)
    return wanted.join(decided.where("decision_price > 0"), ["symbol", "decision_date"]).join(filled, ["symbol", "fill_date"]).select(
        "series", "date", "decision_date", "symbol", "side", "decision_price", "fill_price", slippage.alias("slippage"), "cost")
