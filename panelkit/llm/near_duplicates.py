"""Near-duplicate documents by a chosen-path set similarity join.

Every document is the set of its distinct word shingles.  Documents with equal
sets form one class, and the join works on classes.  Each of several
independent trees branches the classes by selected minwise tokens: classes
stay together in a node while they share the tokens chosen on its path.  A
small node is compared exhaustively on full sets; a larger one branches again
on tokens chosen by its own path.  A node that does not thin out when it
branches holds mostly near copies of one text; it is compared in small groups
that all contain its most central member, and whatever is not linked to that
member's component is then compared with the entire node, block by block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.hashing import mix64, shingle_sets, text_blocks
from panelkit.llm.tables import sorted_groups, stored

# Two documents of similarity s share a tree's root branch with probability s, so this many trees
# bring all but 1 - RECALL of those at LEAST_SIMILARITY together.
RECALL, LEAST_SIMILARITY = 0.99998, 0.8
TREES = math.ceil(math.log(1 - RECALL) / math.log(1 - LEAST_SIMILARITY))
# Minwise functions: the first TREES choose the root branches, the others form
# one pool of POOL per level, of which a path takes BRANCHES.
BRANCHES, POOL, LEVELS = 3, 12, 4
FUNCTIONS = TREES + POOL * LEVELS
# Largest node that is compared exhaustively, and the share of a node that
# agrees on a further token from which on the node counts as near copies.
NODE_SIZE, DENSE_SHARE = 256, 0.5
# Members of a dense node that are compared with as many others at a time.
CROSS_SIZE = 1024

_MULTIPLIERS = np.random.default_rng(719).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (distinct ``width``-word
    shingles of the lower-cased text), ``component_id`` (smallest ``doc_id``
    that links reach) and ``kept`` (whether that is the row's own id).

    A text of fewer than ``width`` words has its whole word sequence as its one
    shingle.  A null or blank text has an empty set and links with nothing.
    Rows with a null ``doc_id`` take part, but only name a component that has no
    other row.  Repeated rows are returned as often as they occur, with equal
    values.
    """
    return _components(docs, width, percent).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of every group of near duplicates, with all columns of ``docs``.

    The document with the smallest ``doc_id`` stays.  Documents without words
    are in no group and stay; of rows that repeat id and text one stays.
    """
    alone = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_hash"))
    rows = _components(docs, width, percent)
    first = rows.groupBy("group_id", alone.alias("alone")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("kept"))
    # Neither key is null: -1 stands for a missing id, whose texts still differ by hash.
    keys = first.select(F.coalesce("kept.doc_id", F.lit(-1)).alias("_id"), F.col("kept.text_hash").alias("_hash"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"), F.xxhash64("text").alias("_hash"), F.struct("*").alias("_row"))
    return keyed.join(stored(keys.distinct(), "kept"), ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("_row.*")


def _components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Every row's id, text hash and set size with ``group_id`` and ``component_id`` of its component; both null for an empty set."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    profiles = stored(docs.mapInArrow(_profiler(width), _PROFILE), "profiles")
    classes = stored(
        profiles.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.min("tokens").alias("tokens")), "classes")

    members, dense = _branch(spark, classes)
    links = _confirmed_links(docs, classes, _plausible(members, classes, percent), width, percent)
    roots = connected_components(links)
    if dense is not None:
        apart = _apart_from_centre(dense, roots)
        if not apart.isEmpty():
            more = _confirmed_links(docs, classes, _cross_blocks(dense, apart), width, percent)
            roots = connected_components(links.union(more))

    named = classes.select("set_id", "first_id").join(roots.withColumnRenamed("id", "set_id"), "set_id", "left") \
        .withColumn("group_id", F.coalesce("root", "set_id"))
    names = named.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    groups = stored(named.join(names, "group_id").select("set_id", "group_id", "component_id"), "groups")
    return profiles.where("n_shingles > 0").join(groups, "set_id").select(
        "doc_id", "text_hash", "n_shingles", "group_id", "component_id",
    ).union(profiles.where("n_shingles = 0").select(
        "doc_id", "text_hash", "n_shingles", F.lit(None).cast("binary"), F.lit(None).cast("long")))


_PROFILE = "doc_id long, text_hash long, n_shingles long, set_id binary, tokens binary"


def _profiler(width: int):
    """Per document: size and id of its shingle set, and its minimum under every minwise function."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, flat, offsets in text_blocks(batch.column("text")):
                sets, sizes = shingle_sets(flat, offsets, width)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[first:end].cast(pa.int64()), batch.column("text_hash")[first:end], pa.array(sizes, pa.int64()),
                    pa.array(set_ids(sets, sizes), pa.binary()), pa.array(_minima(sets, sizes), pa.binary()),
                ], ["doc_id", "text_hash", "n_shingles", "set_id", "tokens"])

    return run


def set_ids(sets: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A 16-byte id of every set; equal sets have equal ids."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    halves = []
    for salt in (0x51ED270B, 0x2545F491):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix64(sets ^ np.uint64(salt)), dtype=np.uint64)])
        halves.append(mix64(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)))
    packed = np.stack(halves, 1).tobytes()
    return [packed[i: i + 16] for i in range(0, len(packed), 16)]


def _minima(sets: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    out = np.zeros((len(sizes), FUNCTIONS), np.uint32)
    filled = np.flatnonzero(sizes)
    if len(filled):
        starts = (np.cumsum(sizes) - sizes)[filled]
        for k, multiplier in enumerate(_MULTIPLIERS):
            # The high half of an odd multiple orders the (already uniform) hashes anew.
            out[filled, k] = np.minimum.reduceat(sets * multiplier, starts) >> np.uint64(32)
    return [row.tobytes() for row in out]


def _token(position) -> F.Column:
    return F.expr(f"substring(tokens, 4 * ({position}) + 1, 4)")


def _branch(spark: SparkSession, classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Grow the trees; returns the members of nodes to compare, and those of dense nodes or None."""
    rows = classes.select("set_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "set_id", F.xxhash64("tree", _token("tree")).alias("node"))
    small, dense = [], []
    for level in range(LEVELS + 1):
        rows = stored(rows, "nodes")
        sizes = stored(rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "sizes")
        # Most classes are alone in most nodes; whatever follows reads only the others.
        shared = stored(rows.join(sizes, "node").select("node", "set_id", "n"), "shared")
        small.append(shared.where(F.col("n") <= NODE_SIZE).select("node", "set_id"))
        if sizes.where(F.col("n") > NODE_SIZE).isEmpty():
            break
        large_rows = shared.where(F.col("n") > NODE_SIZE)
        if level == LEVELS:
            dense.append(large_rows)
            break
        # A level needs its own pool of every class's tokens, not all of them.
        first = TREES + POOL * level
        pool = classes.select("set_id", F.substring("tokens", 4 * first + 1, 4 * POOL).alias("tokens"))
        pick = F.expr(f"{first} + {POOL // BRANCHES} * branch + pmod(node, {POOL // BRANCHES})")
        children = stored(large_rows.join(pool, "set_id").select(
            "set_id", "node", "n", "tokens", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch"),
        ).withColumn("pick", pick.cast("int")).select(
            "set_id", "n", F.col("node").alias("parent"), "branch",
            F.xxhash64("node", "pick", _token(f"(pick - {first})")).alias("node")), "children")
        shares = children.groupBy("parent", "n", "branch", "node").agg(F.count("*").alias("same")) \
            .groupBy("parent", "n").agg((F.max("same") / F.col("n")).alias("share"))
        close = stored(shares.where(F.col("share") >= DENSE_SHARE).select(F.col("parent").alias("node"), "n"), "dense")
        if not close.isEmpty():
            dense.append(large_rows.join(close.select("node"), "node", "left_semi"))
            children = children.join(close.select(F.col("node").alias("parent")), "parent", "left_anti")
        rows = children.select("set_id", "node")
    members = small[0]
    for part in small[1:]:
        members = members.union(part)
    if not dense:
        return members, None
    together = dense[0]
    for part in dense[1:]:
        together = together.union(part)
    # Stored first, their small size is known and the tokens of all classes can stay where they are.
    together = _with_centre(stored(together.select("node", "set_id", "n"), "dense"), classes)
    groups = F.expr(f"cast(ceil(n / {NODE_SIZE - 1}) as int)")
    spread = together.select(F.xxhash64("node", F.pmod(F.xxhash64("set_id", "node"), groups)).alias("node"), "set_id")
    centres = together.where("set_id = centre").select("node", "set_id", F.explode(F.sequence(F.lit(0), groups - 1)).alias("g")) \
        .select(F.xxhash64("node", F.col("g").cast("long")).alias("node"), "set_id")
    return members.union(spread).union(centres), together


def _with_centre(dense: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each dense node's ``centre``: the member that has most of the node's most frequent tokens."""
    tokens = dense.join(classes.select("set_id", "tokens"), "set_id").select(
        "node", "set_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(FUNCTIONS - 1)), lambda k: F.substring(
            "tokens", 4 * k + 1, F.lit(4)))).alias("k", "token"))
    tokens = stored(tokens, "tokens")
    common = tokens.groupBy("node", "k", "token").count() \
        .groupBy("node", "k").agg(F.max_by("token", F.struct("count", "token")).alias("token"))
    agreeing = tokens.join(common, ["node", "k", "token"]).groupBy("node", "set_id").count()
    centres = agreeing.groupBy("node").agg(F.max_by("set_id", F.struct("count", "set_id")).alias("centre"))
    return stored(dense.join(centres, "node"), "dense")


def _apart_from_centre(dense: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of dense nodes that are not in the component of the node's centre."""
    centres = dense.select("node", "centre").distinct().join(roots, F.col("centre") == F.col("id"), "left") \
        .select("node", F.coalesce("root", "centre").alias("main"))
    own = dense.join(roots, F.col("set_id") == F.col("id"), "left") \
        .select("node", "set_id", "n", F.coalesce("root", "set_id").alias("root"))
    return stored(own.join(centres, "node").where("root != main").select("node", "set_id", "n"), "apart")


def _cross_blocks(dense: DataFrame, apart: DataFrame) -> DataFrame:
    """Nodes that together hold every pair of a member apart from the centre and any other member."""
    counts = apart.groupBy("node").agg(F.count("*").alias("n_apart"))
    block = F.pmod(F.xxhash64("set_id", "node"), F.expr(f"cast(ceil(n / {CROSS_SIZE}) as int)"))
    apart_block = F.pmod(F.xxhash64("node", "set_id"), F.expr(f"cast(ceil(n_apart / {CROSS_SIZE}) as int)"))
    left = apart.join(counts, "node").select(
        "node", "set_id", apart_block.alias("i"), F.explode(F.expr(f"sequence(0, cast(ceil(n / {CROSS_SIZE}) as int) - 1)")).alias("j"))
    right = dense.join(counts, "node").select(
        "node", "set_id", F.explode(F.expr(f"sequence(0, cast(ceil(n_apart / {CROSS_SIZE}) as int) - 1)")).alias("i"), block.alias("j"))
    key = F.xxhash64("node", F.col("i").cast("long"), F.col("j").cast("long")).alias("node")
    return left.select(key, "set_id").union(right.select(key, "set_id")).distinct()


def _plausible(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Groups of members that agree on nearly as many tokens as similar ones would.

    The full sets of all others, which share a common passage and little else,
    then need not be moved.  The margin is 4.5 standard deviations.  A group is
    named by its members, so one that several trees find is compared once.
    """
    share = percent / 100
    least = FUNCTIONS * share - 4.5 * (FUNCTIONS * share * (1 - share)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, ids = [], []
        for group in sorted_groups(batches, "node"):
            if group.num_rows < 2:
                continue
            tokens = np.frombuffer(b"".join(group["tokens"].to_pylist()), np.uint32).reshape(-1, FUNCTIONS)
            same = np.zeros((len(tokens), len(tokens)), np.uint8)
            for column in np.ascontiguousarray(tokens.T):
                same += column[:, None] == column
            together: dict[int, list[int]] = {}
            first = list(range(len(tokens)))
            for i, j in _forest(same >= least):
                first[j] = first[i]
                together.setdefault(first[i], [first[i]]).append(j)
            names = group["set_id"].to_pylist()
            for found in together.values():
                found_ids = sorted({names[i] for i in found})
                name = hashlib.blake2b(b"".join(found_ids), digest_size=8).digest()
                nodes += [int.from_bytes(name, "little", signed=True)] * len(found_ids)
                ids += found_ids
            if len(ids) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(ids, pa.binary())], ["node", "set_id"])
                nodes, ids = [], []
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(ids, pa.binary())], ["node", "set_id"])

    rows = members.join(classes.select("set_id", "tokens"), "set_id").repartition("node").sortWithinPartitions("node")
    return rows.mapInArrow(run, "node long, set_id binary").distinct()


def _confirmed_links(docs: DataFrame, classes: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare each node's members on full sets; returns links ``a``, ``b`` that connect what is similar."""
    members = stored(members, "members")
    needed = stored(classes.select("set_id", F.col("first_id").alias("doc_id"))
                    .join(members.select("set_id"), "set_id", "left_semi").select("doc_id").distinct(), "needed")
    # A null id must match too: a class can have only documents without one.
    found = docs.join(needed, docs.doc_id.eqNullSafe(needed.doc_id), "left_semi")
    sets = found.mapInArrow(_set_maker(width), "set_id binary, shingles binary").dropDuplicates(["set_id"])
    nodes = members.join(sets, "set_id").repartition("node").sortWithinPartitions("node")
    return stored(nodes.mapInArrow(_comparer(percent), "a binary, b binary").distinct(), "confirmed")


def _set_maker(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, flat, offsets in text_blocks(batch.column("text")):
                sets, sizes = shingle_sets(flat, offsets, width)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(set_ids(sets, sizes), pa.binary()),
                    pa.array([sets[e - s: e].tobytes() for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary()),
                ], ["set_id", "shingles"])

    return run


def _comparer(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[bytes, bytes]] = []
        for group in sorted_groups(batches, "node"):
            ids = group.column("set_id").to_pylist()
            sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
            found += [(ids[i], ids[j]) for i, j in spanning_links(sets, percent)]
            if len(found) >= 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return run


def _pairs(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([a for a, _ in found], pa.binary()), pa.array([b for _, b in found], pa.binary())], ["a", "b"])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs that connect whatever similar pairs connect, one fewer than each component has sets."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) < 2:
        return []
    if len(sets) == 2:
        if 100 * sizes.min() < percent * sizes.max():
            return []
        same = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * same >= percent * (sizes.sum() - same) else []
    same = _intersections(sets, sizes)
    return _forest(100 * same >= percent * (sizes[:, None] + sizes[None, :] - same))


def _forest(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links that span every component of a symmetric matrix; the first of a link is reached before the second."""
    links, left = [], np.ones(len(similar), bool)
    for start in range(len(similar)):
        if not left[start]:
            continue
        left[start], frontier = False, [start]
        while frontier:
            i = frontier.pop()
            near = np.flatnonzero(similar[i] & left)
            left[near] = False
            links += [(i, j) for j in near.tolist()]
            frontier += near.tolist()
    return links


def _intersections(sets: list[np.ndarray], sizes: np.ndarray, columns: int = 8192) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of slices of the membership matrix."""
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        lo, hi = np.searchsorted(column, [first, first + columns])
        held = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - first)), np.float32)
        held[owner[lo:hi], column[lo:hi] - first] = 1
        total += (held @ held.T).astype(np.int64)
    return total
