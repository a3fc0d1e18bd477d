"""The tree of shared beginnings of conversations.

Conversations are sorted by their turns, so those that begin alike are
neighbours, and what neighbours share (their longest common prefix) joins them.
Each range of the order is a forest of its own: union-find takes the joins from
the deepest to the shallowest, and every merge makes a branching node.  Nodes
that reach beyond their range are contracted to one row per range, and those
rows are merged across the boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.packing import count_words
from panelkit.llm.tables import sorted_groups, sorted_runs, stored

DIGEST_BYTES = 16


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns as ``conv_id``, ``place`` in the conversation (from 1), ``digest`` and ``n_words``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns follow each other by ``turn`` (null first), then role and
    text.  A null role or text counts as empty.  Turns with equal role and text
    have equal digests.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("place"), digest.alias("digest"), count_words("text").alias("n_words"))


def conversation_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from numbered turns.

    ``turns`` is made by ``numbered_turns`` or has its columns; a row with a null
    ``digest`` names a conversation that may have no turn.  Rows without
    ``conv_id`` belong to no conversation and are left out.  A node is a distinct
    sequence of first turns; its members are the conversations that start with
    it.  The root is the empty sequence; an empty table has none.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (root:
    null), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the
    subtree, which includes the node), ``saved_tokens`` (words that storing every
    node's last turn once saves in the subtree) and ``ends_sha256``, the digest of
    the ascending, comma-joined ids of the conversations that end here.

    A conversation's digests (24 bytes a turn) must fit into one row.
    """
    classes = _distinct_conversations(turns)
    ranged = stored(classes.repartitionByRange("path").withColumn("range", F.spark_partition_id()), "conversations")
    # Each range also sees the nearest conversation on either side, marked by having no members.
    by_range = Window.orderBy("range")
    near = F.array(F.lag("last").over(by_range), F.lead("first").over(by_range))
    bounds = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")).select("range", near.alias("near")) \
        .select("range", F.explode("near").alias("path")).where("path is not null")
    rows = ranged.unionByName(bounds.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
    nodes = stored(rows.repartition("range").sortWithinPartitions("range", "path").mapInArrow(_grow, _NODE), "nodes")
    shared = stored(nodes.where("key is not null").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "shared")
    whole = nodes.where("key is null").drop("key").unionByName(shared.drop("key"), allowMissingColumns=True)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _distinct_conversations(turns: DataFrame) -> DataFrame:
    """Each distinct sequence of turns with its number of conversations, least id and digest of ids.

    The ids of a sequence are streamed in order, so that any number of equal conversations needs no memory.
    """
    listed = F.array_sort(F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("place", "digest", "n_words"))))
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(listed.alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.n_words").alias("words"))
    return rows.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _merge_equal, "path binary, words array<long>, n long, first_id long, ids_sha256 string")


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    for path, runs in groupby(sorted_runs(batches, "path"), key=lambda found: found[0]):
        n, first_id, words, digest = 0, None, None, hashlib.sha256()
        for _, run in runs:
            ids = run.column("conv_id").to_pylist()
            if n == 0:
                first_id, words = ids[0], run.column("words")[0].as_py()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
            n += len(ids)
        out.append((path, words, n, first_id, digest.hexdigest()))
        if len(out) == 10_000:
            yield _batch(out, _CLASS)
            out = []
    yield _batch(out, _CLASS)


_CLASS = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int64())), ("n", pa.int64()), ("first_id", pa.int64()), ("ids_sha256", pa.string())])
# A node that other ranges share too has a ``key``, and a node below one has its parent's key.
_NODE = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
_NODE_TYPES = pa.schema([("key", pa.binary()), ("parent_key", pa.binary())] + [(name, pa.int64()) for name in (
    "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [("ends_sha256", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in sorted_groups(batches, "range"):
        nodes = _Range(rows).nodes()
        for start in range(0, len(nodes), 10_000):
            yield _batch(nodes[start: start + 10_000], _NODE_TYPES)


def common_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two conversations share."""
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST_BYTES: middle * DIGEST_BYTES] == b[low * DIGEST_BYTES: middle * DIGEST_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class _Range:
    """The forest of one range of sorted, distinct conversations."""

    def __init__(self, rows: pa.Table):
        members = rows.column("n").to_pylist()
        paths = rows.column("path").to_pylist()
        shared = [-1] + [common_turns(a, b) for a, b in zip(paths[:-1], paths[1:])] + [-1]
        first = 0 if members[0] else 1
        last = len(members) if members[-1] else len(members) - 1
        rows = rows.slice(first, last - first)
        self.paths, self.n = paths[first:last], members[first:last]
        # shared[i] is what conversation i shares with the one before it, also across the boundaries.
        self.shared = shared[first: last + 1]
        self.ids, self.digests = rows.column("first_id").to_pylist(), rows.column("ids_sha256").to_pylist()
        self.depths = [len(path) // DIGEST_BYTES for path in self.paths]
        # words[i][d]: words in the first d turns of conversation i.
        self.words = [[0, *accumulate(words)] for words in rows.column("words").to_pylist()]
        new = [words[-1] - words[max(before, 0)] for words, before in zip(self.words, self.shared)]
        self.new_words = [0, *accumulate(new)]
        self.members = [0, *accumulate(self.n)]
        self.all_words = [0, *accumulate(n * words[-1] for n, words in zip(self.n, self.words))]
        self.leaves = [0, *accumulate(after < depth for after, depth in zip(self.shared[1:], self.depths))]
        self.keys = {}
        for i, reach in ((0, self.shared[0]), (-1, self.shared[-1])):
            digest = hashlib.md5()
            for depth in range(reach + 1):
                self.keys[i, depth] = digest.digest()
                digest.update(self.paths[i][depth * DIGEST_BYTES: (depth + 1) * DIGEST_BYTES])
        self.out: list[list] = []

    def nodes(self) -> list[list]:
        """All nodes, from joins taken in descending depth."""
        count = len(self.paths)
        root = list(range(count))
        # Per component, at its root: first and last conversation, least id, depth and children of its top
        # node, and the nodes below that still need the top node's id.
        part = [[i, i, self.ids[i], self.depths[i], 0, []] for i in range(count)]

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in sorted(range(1, count), key=self.shared.__getitem__, reverse=True):
            depth, left, right = self.shared[i], find(i - 1), find(i)
            a, b = self._lifted(part[left], depth), self._lifted(part[right], depth)
            below, more = (a[5], b[5]) if len(a[5]) >= len(b[5]) else (b[5], a[5])
            below += more
            # The root of the longer run stays the root, so that chains stay short.
            if a[1] - a[0] < b[1] - b[0]:
                left, right = right, left
            root[right] = left
            part[left] = [a[0], b[1], min(a[2], b[2]), depth, a[4] + b[4], below]
        self._lifted(part[find(0)], -1)
        return self.out

    def _lifted(self, part: list, depth: int) -> list:
        """The component as seen from ``depth``: nodes of its own top branch down to there are finished."""
        first, last, conv_id, top, children, below = part
        if top == depth:
            return part
        for d in range(top, depth, -1):
            node = self._node(first, last, conv_id, d, children)
            for child in below:
                child[1], child[4] = node[0], None if node[0] else conv_id
            self.out.append(node)
            children, below = 1, [node]
        return [first, last, conv_id, depth, children, below]

    def _node(self, first: int, last: int, conv_id: int, depth: int, children: int) -> list:
        before = self.words[first][depth - 1] if depth else 0
        new = self.new_words[last + 1] - self.new_words[first]
        begun = self.shared[first] if first == 0 else -1
        if depth > begun:
            new += self.words[first][max(self.shared[first], 0)] - before
        elif depth < begun:
            children -= 1  # counted by the range where that child begins
        n = self.members[last + 1] - self.members[first]
        key = self.keys.get((0, depth)) if first == 0 else None
        if key is None and last == len(self.paths) - 1:
            key = self.keys.get((-1, depth))
        return [key, None, depth, conv_id, None, n, children, self.leaves[last + 1] - self.leaves[first],
                self.all_words[last + 1] - self.all_words[first] - n * before - new,
                self.digests[first] if self.depths[first] == depth else None]
