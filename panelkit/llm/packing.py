"""Length buckets with the least padding, and token-budget batches inside each.

The lengths of all documents are counted in a histogram of bounded size.
Dynamic programming over it finds the bucket boundaries for which padding every
document to its bucket's boundary wastes the fewest tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.numbering import running_total

# Lengths below this are counted one by one, longer ones in this many steps for each doubling.
STEPS = 64


def count_words(text: str = "text") -> F.Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def bucket_boundaries(docs: DataFrame, length: str, buckets: int = 16) -> list[int]:
    """At most ``buckets`` lengths to pad to, ascending; the last is the greatest length.

    Optimal among boundaries that are the greatest length of a histogram step.
    An empty table has none.
    """
    scale = F.floor(F.greatest(F.log2(F.greatest(F.col(length), F.lit(1)) / STEPS), F.lit(0.0)))
    step = F.struct(scale, F.floor(F.col(length) / F.pow(F.lit(2.0), scale)))
    rows = docs.groupBy(step.alias("step")).agg(F.max(length), F.count("*"), F.sum(length)).drop("step").collect()
    rows = sorted(tuple(row) for row in rows)
    if not rows:
        return []
    tops, counts, sums = (np.array(column, np.float64) for column in zip(*rows))
    counts, sums = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, sums))
    n = len(tops)
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    came_from = []
    for _ in range(min(buckets, n)):
        # padding[i, j]: the best so far up to i, and steps i to j padded to the greatest length of step j.
        padding = best[:-1, None] + tops * (counts[1:] - counts[:-1, None]) - (sums[1:] - sums[:-1, None])
        padding[np.tril_indices(n, -1)] = np.inf
        came_from.append(padding.argmin(0))
        best = np.concatenate([[np.inf], padding.min(0)])
    chosen, end = [], n
    for before in reversed(came_from):
        chosen.append(int(tops[end - 1]))
        end = int(before[end - 1])
    return chosen[::-1]


def pack(docs: DataFrame, length: str, order: str = "doc_id", token_budget: int = 16384, buckets: int = 16) -> DataFrame:
    """Put every row into a batch of documents of similar length.

    Adds ``padded_length`` (the row's bucket boundary), ``batch`` (number within
    the bucket) and ``padding`` (tokens wasted on the row); columns of these
    names are replaced.  A batch holds as many padded documents as the budget
    allows, and at least one, so that a longer document is a batch of its own.
    Only the last batch of a bucket may be smaller.  A null length counts as 0.
    """
    docs = docs.drop("padded_length", "batch", "padding")
    kept = F.struct(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c == length else c for c in docs.columns])
    docs = docs.select(kept.alias("_row"), F.col(order).alias("_order")).select("*", F.col("_row")[length].alias("_length"))
    boundaries = bucket_boundaries(docs, "_length", buckets)
    steps = F.array(*[F.lit(b).cast("long") for b in boundaries]).cast("array<long>")
    # Bound to a variable, the length is computed once and not again for each boundary.
    fitting = F.transform(F.array("_length"), lambda n: F.array_min(F.filter(steps, lambda b: b >= n)))
    docs = docs.withColumns({"padded_length": F.element_at(fitting, 1), "_one": F.lit(1)})
    room = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return running_total(docs, "padded_length", "_order", "_one", "_rank").select(
        "_row.*", "padded_length", F.floor(F.col("_rank") / room).cast("long").alias("batch"),
        (F.col("padded_length") - F.col("_length")).alias("padding"))
