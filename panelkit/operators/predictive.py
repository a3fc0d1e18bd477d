"""How well features rank the series by their next return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.models import FEATURES


def predictive_power(features: DataFrame, cols: list[str] = FEATURES, target: str = "target",
                     decimals: int = 5, least_series: int = 3) -> DataFrame:
    """Per feature, the mean over dates of its rank correlation with ``target`` across the series.

    Values are rounded to ``decimals`` places and equal ones share their
    average rank.  A date counts if at least ``least_series`` series have both
    values and neither value is the same for all.  Returns ``(feature, dates,
    mean_ic, std_ic, t_stat)``, one row per feature even without any date.

    A date has at most one row per series, so all ranks and sums of a feature
    and date are computed where its rows were moved to once.
    """
    rounded = features.where(F.col("date").isNotNull() & F.col(target).isNotNull()).select(
        "date", F.round(target, decimals).alias("y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(c, decimals).alias("x")) for c in cols])).alias("_f"))
    cells = rounded.select("date", "y", "_f.*").where("x IS NOT NULL")
    ranked = cells.select("date", "feature", _centred_rank("x").alias("rank_x"), _centred_rank("y").alias("rank_y"))
    sums = ranked.groupBy("date", "feature").agg(
        F.count(F.lit(1)).alias("series"), *[F.sum(F.col(a) * F.col(b)).alias(name)
                                             for a, b, name in (("rank_x", "rank_y", "xy"), ("rank_x", "rank_x", "xx"), ("rank_y", "rank_y", "yy"))])
    ics = sums.where((F.col("series") >= least_series) & (F.col("xx") > 0) & (F.col("yy") > 0)).select(
        "feature", (F.col("xy") / (F.sqrt("xx") * F.sqrt("yy"))).alias("ic"))
    stats = ics.groupBy("feature").agg(F.count("ic").alias("dates"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("std_ic"))
    every = features.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return every.join(stats, "feature", "left").select(
        "feature", F.coalesce("dates", F.lit(0)).alias("dates"), "mean_ic", "std_ic",
        F.when(F.col("std_ic") >= 1e-9, F.col("mean_ic") / F.col("std_ic") * F.sqrt("dates")).alias("t_stat"))


def _centred_rank(value: str) -> Column:
    """Average rank of ``value`` within its date and feature, less the mean rank."""
    group = Window.partitionBy("date", "feature")
    in_order = group.orderBy(value)
    # Equal values take the ranks from rank() to upto, and the mean rank is (total + 1) / 2.
    upto, total = F.count(F.lit(1)).over(in_order), F.count(F.lit(1)).over(group)
    return (F.rank().over(in_order) + upto - total - 1) / 2
