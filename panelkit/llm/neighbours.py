"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of
its leaves.  A query walks the tree best bin first: a priority queue always
opens the most promising branch next, so leaves come out in order of promise.
How many leaves a query visits is widened until queries with known true
neighbours reach the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.tables import sorted_runs, stored

# A leaf with more vectors than this is searched in several parts.
PART_SIZE = 4096
_FOUND = "query_id long, vec_id long, leaf int, score double"


@dataclass
class KMeansTree:
    """Nodes in a list; ``children`` holds the numbers of a node's children, ``leaf`` its leaf number or -1."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray

    @property
    def n_leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf whose centres are nearest at every branching."""
        out, work = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while work:
            node, rows = work.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
                continue
            nearest = _nearest(vectors[rows], self.centres[self.children[node]])
            work += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node]) if (nearest == k).any()]
        return out

    def promising_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves, best bin first by inner product with the centres."""
        queue, found = [(0.0, 0)], []
        promise = self.centres @ query
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(int(self.leaf[node]))
            for child in self.children[node]:
                heapq.heappush(queue, (-promise[child], int(child)))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(1) / 2).argmax(1)


def fit_tree(sample: np.ndarray, leaf_size: int, branches: int = 8, rounds: int = 8, seed: int = 5) -> KMeansTree:
    """Split the sample by k-means, and each part again until it has at most ``leaf_size`` vectors."""
    rng = np.random.default_rng(seed)
    centres, children, leaf, leaves = [sample.mean(0)], [np.zeros(0, int)], [-1], 0
    work = [(0, sample)]
    while work:
        node, rows = work.pop()
        own = rows[rng.choice(len(rows), min(branches, len(rows)), replace=False)]
        own = np.unique(own, axis=0)
        if len(rows) <= leaf_size or len(own) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        for _ in range(rounds):
            nearest = _nearest(rows, own)
            own = np.array([rows[nearest == k].mean(0) if (nearest == k).any() else own[k] for k in range(len(own))])
        nearest = _nearest(rows, own)
        parts = [k for k in range(len(own)) if (nearest == k).any()]
        if len(parts) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        first = len(centres)
        children[node] = np.arange(first, first + len(parts))
        for k in parts:
            work.append((len(centres), rows[nearest == k]))
            centres.append(own[k])
            children.append(np.zeros(0, int))
            leaf.append(-1)
    return KMeansTree(np.array(centres), children, np.array(leaf))


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 20, recall: float = 0.97, sample_size: int = 20_000,
                       calibration_queries: int = 200, leaves: int = 256) -> DataFrame:
    """The ``k`` vectors of largest inner product for every row for which ``is_query`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding``; candidates are all rows but
    the query's own.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` in double precision, ties to the smaller id.

    The tree has about ``leaves`` leaves and is fitted on about ``sample_size``
    vectors; all vectors are filed and searched.  About ``calibration_queries``
    queries are also compared with every vector to find how many leaves must be
    visited for the wanted ``recall``.  Rows without an id, and vectors that are
    null, all zero or hold a null, infinite or NaN component take no part, nor
    do vectors of another length than the most frequent one.  Of rows that
    repeat an id the one with the smallest vector counts.
    """
    spark = vectors.sparkSession
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding")) \
        .withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    rows = stored(rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "is_query"), "vectors")
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == sizes["size"])

    def bounded(df: DataFrame, size: int) -> np.ndarray:
        """About ``size`` vectors, chosen by a hash of their id."""
        share = min(1.0, size / max(1, df.count()))
        chosen = df.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).select("vec_id", "embedding").toArrow()
        return chosen["vec_id"].to_numpy(), _matrix(chosen["embedding"])

    _, sample = bounded(rows, sample_size)
    tree = fit_tree(sample, max(1, len(sample) // leaves)) if len(sample) else fit_tree(np.zeros((1, sizes["size"])), 1)
    filed = stored(rows.mapInArrow(_filer(tree), "vec_id long, embedding array<double>, is_query boolean, leaf int"), "filed")

    known, queries = bounded(rows.where("is_query"), calibration_queries)
    visits = tree.n_leaves
    if len(queries):
        everywhere = filed.select("vec_id", "embedding", "leaf").mapInArrow(_searcher(known, queries, k), _FOUND)
        visits = _calibrated_visits(tree, known, queries, _best(everywhere, k).toArrow(), recall)

    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    parts = stored(filed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_SIZE).alias("parts")), "leaves")
    asked = filed.where("is_query").select("vec_id", "embedding").mapInArrow(_router(tree, visits), "vec_id long, embedding array<double>, leaf int")
    asked = asked.join(parts, "leaf").withColumn("part", F.explode(F.expr("sequence(0, cast(parts as int) - 1)")))
    held = filed.join(parts, "leaf").withColumn("part", part)
    both = held.select("leaf", "part", "vec_id", "embedding", F.lit(False).alias("asks")).union(
        asked.select("leaf", "part", "vec_id", "embedding", F.lit(True).alias("asks")))
    both = both.withColumn("place", F.xxhash64("leaf", "part")).repartition("place").sortWithinPartitions("place", "asks")
    return _best(both.mapInArrow(_leaf_searcher(k), _FOUND), k).select("query_id", "rank", "vec_id", "score")


def _matrix(column) -> np.ndarray:
    flat = pa.chunked_array(column).combine_chunks() if isinstance(column, list) else column
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1) if len(flat) else np.zeros((0, 0))


def _filer(tree: KMeansTree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.assign(_matrix(batch.column("embedding"))) if batch.num_rows else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

    return run


def _router(tree: KMeansTree, visits: int):
    """A copy of every query for each leaf that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                some = batch.slice(start, 64)
                leaves = [tree.promising_leaves(q, visits) for q in _matrix(some.column("embedding"))]
                copies = pa.array(np.repeat(np.arange(some.num_rows), [len(x) for x in leaves]))
                yield pa.RecordBatch.from_arrays([*[c.take(copies) for c in some.columns], pa.array(np.concatenate(leaves), pa.int32())],
                                                 ["vec_id", "embedding", "leaf"])

    return run


def _top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best of ``vectors`` for each query, in blocks of queries that bound the score matrix."""
    found = []
    for start in range(0, len(queries), 256):
        asked = queries[start: start + 256]
        scores = asked @ vectors.T
        scores[query_ids[start: start + 256, None] == ids] = -np.inf
        cut = np.partition(scores, -k, 1)[:, -k, None] if scores.shape[1] > k else np.full((len(asked), 1), -np.inf)
        # Equal vectors can differ in the last bit here, so near ties stay in until exact scores decide.
        q, v = np.nonzero((scores >= cut - 1e-9 * (1 + np.abs(cut)) if np.isfinite(cut).all() else scores >= np.where(np.isfinite(cut), cut, -np.inf))
                          & np.isfinite(scores))
        exact = np.einsum("ij,ij->i", asked[q], vectors[v])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < k
        found.append((query_ids[start + q[keep]], ids[v[keep]], leaves[v[keep]], exact[keep]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.float64()))],
                                      ["query_id", "vec_id", "leaf", "score"])


def _searcher(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _top(query_ids, queries, batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding")),
                           batch.column("leaf").to_numpy(), k)

    return run


def _leaf_searcher(k: int):
    """Search one part of a leaf after the other.

    A part's vectors come first and are held, about ``PART_SIZE`` of them; its
    queries then stream past, however many there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for found, rows in sorted_runs(batches, "place"):
            if found != place:
                place, held = found, []
            n_held = rows.num_rows - rows.column("asks").true_count
            if n_held:
                held.append(rows.slice(0, n_held))
            if n_held < rows.num_rows and held:
                queries, part = rows.slice(n_held), pa.Table.from_batches(held)
                yield _top(queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding")),
                           part["vec_id"].to_numpy(), _matrix(part["embedding"]), part["leaf"].to_numpy(), k)

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best finds of each query over all leaves; Spark drops lower ranks before it shuffles."""
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score", "leaf")


def _calibrated_visits(tree: KMeansTree, query_ids: np.ndarray, queries: np.ndarray, truth: pa.Table, recall: float) -> int:
    """Fewest leaf visits with which the queries find ``recall`` of their true neighbours."""
    turn = {}
    for query_id, query in zip(query_ids.tolist(), queries):
        turn[query_id] = {leaf: i + 1 for i, leaf in enumerate(tree.promising_leaves(query, tree.n_leaves))}
    needed = sorted(turn[q][leaf] for q, leaf in zip(truth["query_id"].to_pylist(), truth["leaf"].to_pylist()))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else tree.n_leaves
