"""Running totals over large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A group is split in this many parts, whatever its size, so that totals do not depend on the cluster.
PARTS = 512


def running_total(df: DataFrame, group: str, order: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``group`` that come before.

    Rows are taken in an order that a hash of ``order`` shuffles; equal values
    of ``order`` follow each other in the order of ``amount``.  ``group`` must not be null.
    """
    part = F.pmod(F.xxhash64(order), F.lit(PARTS)).cast("int")
    df = df.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, "_part").agg(F.sum(amount).alias("_sum")).select(
        group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy(F.xxhash64(order), order, amount).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0))).join(starts, [group, "_part"]) \
        .withColumn(name, F.col("_start") + F.col("_within")).drop("_part", "_within", "_start")
