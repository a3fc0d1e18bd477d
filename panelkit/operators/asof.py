"""As-of joins: attach to each panel row the latest event at or before it.

Spark has no as-of join operator, and a range join (``event_time <= t``)
would emit every earlier event per row.  Instead query rows and event rows
are unioned, ordered by time, and a running ``max`` over the union carries
the latest event forward to each query row.  Events are keyed per series, so
the union is partitioned by series and stays bounded by one series' calendar
plus its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.parse import category_key
from panelkit.operators.scan import ordered_scan


def carry_latest_event(rows: DataFrame, events: DataFrame, row_time, fields: list[str],
                       series: str = "series", events_first: bool = True) -> DataFrame:
    """Attach the latest event at or before each row, keeping every column of ``rows``.

    ``row_time`` is the rows' time (a column name or expression) and
    ``events`` carries ``series``, ``_t`` (event time) and a ``_payload``
    struct whose order picks the latest event.  Rows and events are unioned
    and one window per series carries the running max of the payload, so the
    rows are never joined back: the per-series partitioning made here is the
    one later per-series windows reuse.  ``events_first`` decides whether an
    event at exactly a row's time counts for it.
    """
    row_tag, event_tag = (1, 0) if events_first else (0, 1)
    time = F.col(row_time) if isinstance(row_time, str) else row_time
    queries = rows.withColumn("_t", time).withColumn("_tag", F.lit(row_tag))
    marked = events.select(series, "_t", F.lit(event_tag).alias("_tag"), "_payload")
    union = queries.unionByName(marked, allowMissingColumns=True)
    upto = Window.partitionBy(series).orderBy("_t", "_tag").rowsBetween(Window.unboundedPreceding, 0)
    carried = union.withColumn("_w", F.max("_payload").over(upto))
    return carried.where(F.col("_tag") == F.lit(row_tag)).select(
        *rows.columns, *[F.col(f"_w.{f}").alias(f) for f in fields]
    )


def flow_events(rows: DataFrame, clean_flows: DataFrame, series: str = "series") -> DataFrame:
    """Cleaned flows replicated to every series of ``rows`` whose key matches their category."""
    return _series_keys(rows, series).join(clean_flows, "category_key").select(
        series, F.col("flow_date").alias("_t"), F.struct("flow_date", "flow").alias("_payload")
    )


def _series_keys(pairs: DataFrame, series: str) -> DataFrame:
    return pairs.select(series).distinct().withColumn("category_key", category_key(F.col(series)))


def attach_flows_asof(pairs: DataFrame, clean_flows: DataFrame, series: str = "series") -> DataFrame:
    """Latest flow of the matching category with ``flow_date <= date``.

    ``pairs``: distinct ``(series, date)``.  ``clean_flows``: one row per
    ``(category_key, flow_date)``.  A category matches a series when its key
    equals the series trimmed and lower-cased.  Publication time is ignored.
    Returns ``(series, date, flow_date, flow)``; NULLs before the first flow.
    """
    return carry_latest_event(pairs.select(series, "date"), flow_events(pairs, clean_flows, series), "date",
                              ["flow_date", "flow"], series)


def attach_flows_as_published(pairs: DataFrame, keyed_flows: DataFrame, series: str = "series") -> DataFrame:
    """Latest flow that had been published by the end of each date.

    Candidates are flow records published before ``date + 1 day``.  The
    largest candidate ``flow_date`` wins, then the latest ``published_at``,
    then the larger ``flow_id``; that order only grows as publication time
    advances, so a running max over records in publication order gives the
    answer for every date at once.  Returns ``(series, date, flow_date,
    flow, published_at)``.
    """
    return carry_published_flow(pairs.select(series, "date"), keyed_flows, ["flow_date", "flow", "published_at"], series)


def carry_published_flow(rows: DataFrame, keyed_flows: DataFrame, fields: list[str], series: str = "series") -> DataFrame:
    """``rows`` (with ``date``) and the ``fields`` of the flow chosen by :func:`attach_flows_as_published`."""
    events = _series_keys(rows, series).join(keyed_flows, "category_key").select(
        series,
        F.col("published_at").alias("_t"),
        F.struct("flow_date", "published_at", "flow_id", "flow").alias("_payload"),
    )
    # Published exactly at the next midnight is not yet visible: rows sort first.
    end_of_day = F.date_add("date", 1).cast("timestamp_ntz")
    return carry_latest_event(rows, events, end_of_day, fields, series, events_first=False)


def attach_latest_bar(pairs: DataFrame, bars: DataFrame, bar_date: str = "bar_date", value: str = "value",
                      out_date: str = "vol_bar_date", out_value: str = "vol_index") -> DataFrame:
    """Attach a single instrument's latest bar with ``bar_date <= date`` to every pair.

    The bar table and the distinct dates are both bounded by the calendar,
    so the as-of step runs over dates only (a parallel ordered scan), and
    the resulting date-to-bar map is joined back to the pairs.
    """
    dates = pairs.select("date").distinct()
    union = dates.select(F.col("date").alias("_t"), F.lit(1).alias("_tag"), F.lit(None).cast(
        "struct<d:date,v:double>").alias("_payload")).unionByName(
        bars.select(
            F.col(bar_date).alias("_t"),
            F.lit(0).alias("_tag"),
            F.struct(F.col(bar_date).alias("d"), F.col(value).cast("double").alias("v")).alias("_payload"),
        )
    )
    scanned = ordered_scan(union, ["_t", "_tag"], {"_w": ("max", "_payload")})
    mapping = scanned.where(F.col("_tag") == 1).select(
        F.col("_t").alias("date"), F.col("_w.d").alias(out_date), F.col("_w.v").alias(out_value)
    )
    return pairs.join(mapping, "date", "left").select(*pairs.columns, out_date, out_value)


def distinct_pairs(df: DataFrame, series: str = "series", date: str = "date") -> DataFrame:
    """Distinct non-NULL-dated ``(series, date)`` pairs."""
    return df.where(F.col(date).isNotNull()).select(series, F.col(date).alias("date")).distinct()
