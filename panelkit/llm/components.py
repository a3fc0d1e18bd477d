"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked item the smallest item that it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type, not null.
    Returns ``id`` and ``root``, one row per item that is not its own root;
    an empty link table gives no rows.  Each pass points items at the smallest
    neighbour, in plain joins and map-side combined minima, so neither a
    component nor the link table is ever gathered in one place.
    """
    edges = stored(_downward(links), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _downward(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_downward(small.union(least)), "links")
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = after


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
