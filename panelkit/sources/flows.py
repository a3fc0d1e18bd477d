"""Published fund flows: one current revision per category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.parse import category_key


def keyed_flows(flows: DataFrame) -> DataFrame:
    """Flow records with a normalized ``category_key`` and without NULL flows."""
    return flows.where(F.col("flow").isNotNull()).select(
        category_key(F.col("category")).alias("category_key"),
        "flow_date",
        "flow",
        "published_at",
        "flow_id",
    )


def latest_flow_revisions(keyed: DataFrame) -> DataFrame:
    """Reduce keyed flow records to the winner per ``(category_key, flow_date)``.

    The winner has the latest ``published_at``; equal times keep the larger
    ``flow_id``.  A max over a struct: order-independent and idempotent, so
    copies, batches and replays all give the same result.
    """
    best = F.max(F.struct("published_at", "flow_id", "flow")).alias("w")
    return keyed.groupBy("category_key", "flow_date").agg(best).select(
        "category_key",
        "flow_date",
        F.col("w.flow").alias("flow"),
        F.col("w.published_at").alias("published_at"),
        F.col("w.flow_id").alias("flow_id"),
    )


def clean_fund_flows(flows: DataFrame) -> DataFrame:
    """``(category_key, flow_date, flow, published_at, flow_id)``, one row per key."""
    return latest_flow_revisions(keyed_flows(flows))


def flow_revision_report(flows: DataFrame) -> DataFrame:
    """How much published flows move after their first publication, per category.

    Per ``category_key``: ``months`` with a flow, ``revised_months`` published
    more than once (distinct record ids), ``mean_abs_revision`` (mean of
    ``|final - first published|`` over revised months, NULL when none) and
    ``mean_publication_lag_days`` (mean days from month end to first
    publication).  Copies share a record id and count once.
    """
    keyed = keyed_flows(flows)
    per_month = keyed.groupBy("category_key", "flow_date").agg(
        F.min(F.struct("published_at", "flow_id", "flow")).alias("first"),
        F.max(F.struct("published_at", "flow_id", "flow")).alias("last"),
        F.count_distinct("flow_id").alias("records"),
    )
    lag_days = F.timestamp_diff("SECOND", F.col("flow_date").cast("timestamp_ntz"), F.col("first.published_at")) / 86400.0
    return per_month.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("records") > 1).alias("revised_months"),
        F.avg(F.when(F.col("records") > 1, F.abs(F.col("last.flow") - F.col("first.flow")))).alias("mean_abs_revision"),
        F.avg(lag_days).alias("mean_publication_lag_days"),
    )
