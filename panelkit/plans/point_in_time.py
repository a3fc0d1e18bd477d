"""Features as they were known at each weekly decision.

Vendors restate bars and flows are published late, so the history that a
decision saw differs from today's.  Recomputing the whole history for every
decision would cost the square of its length.  Features reach back only a
fixed number of bars, though, so each weekly bar is handed to just those
decisions that can still see it among their latest bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import week_ending, weekly_bar_date
from panelkit.functions.parse import category_key
from panelkit.operators.asof import carry_latest_event
from panelkit.operators.resample import bar_returns
from panelkit.operators.windows import rolling_mean, rolling_volatility, rolling_zscore
from panelkit.sources.flows import keyed_flows
from panelkit.sources.quotes import DEFAULT_START, pick_price_source

# The longest feature spans 12 bars, and the return of the first needs the bar before it.
BARS_SEEN = 13


def point_in_time_features(quotes: DataFrame, preferences: DataFrame, raw_flows: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """One row per series and Friday with a known bar: its features from what was known at 15:30 that day.

    Returns ``(decision_date, series, close, flow, r_1w, r_4w, r_12w, vol_4w,
    flow_z)``.  Later restatements and publications never change a row.
    """
    chosen = pick_price_source(quotes, preferences, start).select("series", "symbol")
    since = quotes.where(F.col("bar_date") >= F.lit(dt.date.fromisoformat(start)))
    states = _weekly_states(since.join(chosen.select("symbol").distinct(), "symbol", "left_semi"))
    bars = _with_flows(chosen.join(_seen_until(states), "symbol").drop("symbol"), raw_flows)

    decisions = F.explode(F.sequence("week_date", "seen_until", F.expr("INTERVAL 7 DAYS")))
    seen = bars.withColumn("decision_date", decisions).select(
        "series", "decision_date", "week_date",
        F.try_element_at(_known("closes"), F.lit(-1))["close"].alias("close"),
        F.greatest("published", F.array_max(F.transform(_known("late"), lambda r: r["record"])))["flow"].alias("flow"),
    ).where(F.col("close").isNotNull())

    key = ["series", "decision_date"]
    rows = bar_returns(seen, key)
    rows = rolling_mean(rows, "r_1w", 4, "r_4w", key, "week_date")
    rows = rolling_mean(rows, "r_1w", 12, "r_12w", key, "week_date")
    rows = rolling_volatility(rows, series=key, date="week_date")
    rows = rolling_zscore(rows, series=key, date="week_date")
    return rows.where(F.col("week_date") == F.col("decision_date")).select(
        "decision_date", "series", "close", "flow", "r_1w", "r_4w", "r_12w", "vol_4w", "flow_z")


def _known(states: str) -> F.Column:
    """Elements of an array of states that were known at the decision; none if the news came later."""
    return F.filter(states, lambda s: s["known"] <= F.col("decision_date"))


def _weekly_states(quotes: DataFrame) -> DataFrame:
    """Per symbol and week, ``closes``: its close after each Friday that brought news, oldest first.

    A close is NULL while no day of the week has one in its current version.
    """
    week = week_ending(F.col("bar_date"), "FRI")
    news = quotes.select("symbol", week.alias("week_date"), F.datediff(week, "bar_date").alias("day"),
                         F.greatest(weekly_bar_date(F.col("as_of")), week).alias("known"), F.struct("as_of", "close").alias("version"))
    by_day = news.groupBy("symbol", "week_date", "known").agg(
        *[F.max(F.when(F.col("day") == d, F.col("version"))).alias(f"day_{d}") for d in range(7)])
    so_far = Window.partitionBy("symbol", "week_date").orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    # The latest version of each day counts; the last day with a close gives the week's.
    close = F.coalesce(*[F.max(f"day_{d}").over(so_far)["close"] for d in range(7)])
    states = by_day.select("symbol", "week_date", "known", close.alias("close"))
    return states.groupBy("symbol", "week_date").agg(F.array_sort(F.collect_list(F.struct("known", "close"))).alias("closes"))


def _seen_until(states: DataFrame) -> DataFrame:
    """Add ``seen_until``, the last Friday whose latest ``BARS_SEEN`` bars can include the bar.

    Bars that had a close from their own Friday on and never lost it are
    certain to count; once enough of them follow, a bar is out of sight.
    """
    lasting = (F.element_at("closes", 1)["known"] == F.col("week_date")) & F.forall("closes", lambda s: s["close"].isNotNull())
    last_week = F.max("week_date").over(Window.partitionBy("symbol"))
    marked = states.withColumn("lasting", lasting).withColumn("last_week", last_week)
    following = F.lead("week_date", BARS_SEEN).over(Window.partitionBy("symbol", "lasting").orderBy("week_date"))
    marked = marked.withColumn("_out", F.when(F.col("lasting"), F.coalesce(F.date_sub(following, 7), "last_week")))
    carried = F.last("_out", ignorenulls=True).over(Window.partitionBy("symbol").orderBy("week_date").rowsBetween(Window.unboundedPreceding, 0))
    return marked.select("symbol", "week_date", "closes", F.greatest(F.coalesce(carried, "last_week"), "week_date").alias("seen_until"))


def _with_flows(bars: DataFrame, raw_flows: DataFrame) -> DataFrame:
    """Add ``published``, the latest flow record known on the bar's own Friday, and ``late``, those that came later."""
    first_week = week_ending(F.col("flow_date"), "FRI")
    records = keyed_flows(raw_flows).groupBy(
        "category_key", "flow_date", F.greatest(weekly_bar_date(F.col("published_at")), first_week).alias("known")
    ).agg(F.max(F.struct("published_at", "flow_id", "flow")).alias("r")).select(
        "category_key", "known", first_week.alias("first_week"), F.struct("flow_date", "r.published_at", "r.flow_id", "r.flow").alias("record"))
    keys = bars.select("series").distinct().withColumn("category_key", category_key(F.col("series")))
    of_series = keys.join(records, "category_key")
    events = of_series.select("series", F.col("known").alias("_t"), F.struct("record").alias("_payload"))
    late = of_series.where(F.col("known") > F.col("first_week")).select(
        "series", F.explode(F.sequence("first_week", F.date_sub("known", 7), F.expr("INTERVAL 7 DAYS"))).alias("week_date"),
        F.struct("known", "record").alias("_late"))
    late = late.groupBy("series", "week_date").agg(F.collect_list("_late").alias("late"))
    with_known = carry_latest_event(bars, events, "week_date", ["record"]).withColumnRenamed("record", "published")
    return with_known.join(late, ["series", "week_date"], "left")
