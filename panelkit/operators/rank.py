"""Top-k, head and tail selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: str, score: str, tiebreak: str, k: int = 3,
                    salt_buckets: int = 16, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``score`` per ``group``, ties by ``tiebreak`` ascending.

    Two rounds so that one huge group never sits in one task: rows are first
    ranked inside ``(group, salt)`` buckets, where the salt is a hash of the
    tie-break key, and only each bucket's best ``k`` go on to the final
    ranking per group (at most ``k * salt_buckets`` rows per group).
    """
    order = [F.col(score).desc(), F.col(tiebreak).asc()]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    candidates = first.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = candidates.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def head_rows(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ascending key order (a distributed top-n)."""
    return df.orderBy(*keys).limit(n)


def tail_rows(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """Last ``n`` rows in ascending key order, returned in ascending order."""
    return df.orderBy(*[F.col(k).desc() for k in keys]).limit(n).orderBy(*keys)


def latest_per_key(df: DataFrame, key: str, date: str, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """Each key's ``n`` rows with the largest dates; ``rank`` 1 is the latest."""
    w = Window.partitionBy(key).orderBy(F.col(date).desc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
