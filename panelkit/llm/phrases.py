"""Collocations, the phrases whose words keep together, from a weighted de Bruijn graph.

Runs of three words are the edges of the graph: each leads from the node of its
first two words to the node of its last two, and weighs as much as it occurs.
Only edges are counted.  A pair occurs as often as edges leave its node, plus
the pieces that end with it; single words and the total follow in the same way.
Nodes without a branch are compacted into passages: a phrase inside one is
fixed wording, not a choice of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.hashing import mix64, span_hashes, text_bytes
from panelkit.llm.tables import stored

# Texts are counted in blocks of about this many bytes, cut where a piece ends.
COUNTED_BYTES = 1 << 22

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[np.frombuffer(b" \t", np.uint8)] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def collocations(docs: DataFrame, least: int = 10, keep: int = 2000) -> DataFrame:
    """The ``keep`` phrases of two or three words per language that keep together most.

    ``docs`` needs ``text`` and ``lang`` (null counts as ``und``); other columns
    are ignored.  Texts are lower-cased (A-Z), cut into pieces at punctuation and
    line ends, and those into words at spaces and tabs.  A phrase must occur
    ``least`` times within pieces.  It is cut in two where its score,
    ``floor(1000000 * a * a / (l * r))``, is least: ``a``, ``l`` and ``r`` count
    the phrase and its two parts, and the first such cut counts.  A pair is
    dropped if one phrase of three words that occurs ``least`` times covers
    half of its occurrences.

    Returns ``lang``, ``rank`` (from 1: by score, then ``a``, then the phrase's
    bytes), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in the language),
    ``score`` and ``passage_words``, the length of the unbranched wording around
    the phrase.  Null and blank texts have no words; an empty table gives no
    rows; repeated rows count as often as they occur.
    """
    graph = _graph(docs, least)
    words = graph.where("order = 1").select("lang", F.col("node").alias("word"), F.col("flow").alias("f"))
    triples = stored(_triples(graph, words, least), "triples")
    pairs = _pairs(graph, triples, words, least)
    scored = pairs.unionByName(triples.join(_passages(triples), ["lang", "phrase"], "left").select(
        "lang", "phrase", "a", "cut", F.coalesce("passage_words", F.lit(3)).cast("long").alias("passage_words")))
    total = graph.where("order = 0").select("lang", F.col("flow").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return best.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "passage_words")


def _graph(docs: DataFrame, least: int) -> DataFrame:
    """Nodes and edges that occur ``least`` times: ``lang``, ``node``, ``last`` (null: no edge), ``a``, ``flow``, ``top`` and ``order``.

    ``flow`` counts the node, ``a`` the edge to the word ``last``, and ``order``
    is the node's number of words.  One row per node, that of its most frequent
    edge, has ``top``.
    """
    counted = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_count_edges, "node string, last string, n long")
    edges = counted.repartition("node").groupBy("node", "last").agg(F.sum("n").alias("a"))
    node = Window.partitionBy("node")
    place = F.row_number().over(node.orderBy(F.col("last").isNull(), F.desc("a"), "last"))
    # A node's words follow its language on a line of their own.
    words = F.substring_index("node", "\n", -1)
    found = edges.withColumn("place", place).withColumn("flow", F.sum("a").over(node)).withColumn("words", words).where(
        ((F.col("flow") >= least) & (F.col("place") == 1)) | ((F.col("a") >= least) & F.col("last").isNotNull()) | (F.col("words") == ""))
    return stored(found.select(
        F.expr("left(node, char_length(node) - char_length(words) - 1)").alias("lang"), F.col("words").alias("node"), "last", "a", "flow",
        (F.col("place") == 1).alias("top"),
        F.when(F.col("words") == "", 0).when(F.contains("words", F.lit(" ")), 2).otherwise(1).alias("order")), "graph")


def _cut(first: str, rest: str, k: int) -> F.Column:
    """Score of the phrase that occurs ``a`` times, cut after ``k`` words; exact beyond 64 bits."""
    score = F.expr(f"(1000000 * cast(a as decimal(38,0)) * a) div (cast({first} as decimal(38,0)) * {rest})")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(first).alias("l"), F.col(rest).alias("r"))


def _triples(graph: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of three words, cut where they score least; ``rest`` is the node that the edge leads to.

    ``follows`` is the edge after it if the node between them has no branch:
    everything that enters the node comes over the one and leaves over the other.
    """
    edges = graph.where(f"order = 2 and last is not null and a >= {least}").select(
        "lang", "node", "last", "a", "flow", F.substring_index("node", " ", 1).alias("first"),
        F.concat_ws(" ", F.substring_index("node", " ", -1), "last").alias("rest"))
    after = graph.where("order = 2 and top").select(
        "lang", F.col("node").alias("rest"), F.col("flow").alias("rest_f"), F.col("a").alias("next_a"), F.col("last").alias("next_last"))
    unbranched = (F.col("a") == F.col("rest_f")) & (F.col("next_a") == F.col("rest_f")) & F.col("next_last").isNotNull()
    return edges.join(after, ["lang", "rest"]) \
        .join(words.select("lang", F.col("word").alias("first"), F.col("f").alias("first_f")), ["lang", "first"]) \
        .join(words.select("lang", F.col("word").alias("last"), F.col("f").alias("last_f")), ["lang", "last"]).select(
            "lang", F.concat_ws(" ", "node", "last").alias("phrase"), "a", "rest",
            F.when(unbranched, F.concat_ws(" ", "rest", F.col("next_last"))).alias("follows"),
            F.array_min(F.array(_cut("first_f", "rest_f", 1), _cut("flow", "last_f", 2))).alias("cut"))


def _pairs(graph: DataFrame, triples: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of two words that no phrase of three covers half of."""
    nodes = graph.where(f"order = 2 and top and flow >= {least}").select(
        "lang", F.col("node").alias("phrase"), F.col("flow").alias("a"),
        F.when(F.col("last").isNotNull() & (F.col("a") >= least), F.col("a")).otherwise(0).alias("out"))
    into = triples.groupBy("lang", F.col("rest").alias("phrase")).agg(F.max("a").alias("into"))
    free = nodes.join(into, ["lang", "phrase"], "left").where(
        100 * F.greatest("out", F.coalesce("into", F.lit(0))) < 50 * F.col("a")) \
        .withColumns({"first": F.substring_index("phrase", " ", 1), "last": F.substring_index("phrase", " ", -1)})
    return free.join(words.select("lang", F.col("word").alias("first"), F.col("f").alias("first_f")), ["lang", "first"]) \
        .join(words.select("lang", F.col("word").alias("last"), F.col("f").alias("last_f")), ["lang", "last"]) \
        .select("lang", "phrase", "a", _cut("first_f", "last_f", 1).alias("cut"), F.lit(2).cast("long").alias("passage_words"))


def _passages(triples: DataFrame) -> DataFrame:
    """Edges that unbranched nodes join to passages: ``lang``, ``phrase`` and ``passage_words``."""

    def edge(phrase: str) -> F.Column:
        return F.unhex(F.md5(F.concat_ws("\t", phrase, "lang").cast("binary")))

    links = triples.where("follows is not null").select(edge("phrase").alias("a"), edge("follows").alias("b"))
    paths = stored(connected_components(links), "paths")
    sizes = paths.groupBy("root").agg((F.count("*") + 3).alias("passage_words"))
    edges = paths.union(sizes.select("root", "root")).join(sizes, "root").select("id", "passage_words")
    return triples.select("lang", "phrase", edge("phrase").alias("id")).join(edges, "id").drop("id")


def _count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges of each block of texts, and what flows through its single words and its root."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        flat, offsets = text_bytes(batch.column("text"))
        start = 0
        while start < len(flat):
            end = _piece_end(flat, offsets, start + COUNTED_BYTES)
            first = int(np.searchsorted(offsets, start, side="right")) - 1
            last = int(np.searchsorted(offsets, end, side="left"))
            yield _block_graph(_FOLDED[flat[start:end]], np.maximum(offsets[first:last] - start, 0),
                               langs.indices.to_numpy()[first:last], langs.dictionary)
            start = end


def _piece_end(flat: np.ndarray, offsets: np.ndarray, after: int) -> int:
    """First place from ``after`` on where a piece or a text ends."""
    if after >= len(flat):
        return len(flat)
    text_end = int(offsets[np.searchsorted(offsets, after)])
    ends = _ENDS_PIECE[flat[after:text_end]]
    return after + int(ends.argmax()) if ends.any() else text_end


def _block_graph(flat: np.ndarray, text_starts: np.ndarray, langs: np.ndarray, names: pa.Array) -> pa.RecordBatch:
    inside = ~_ENDS_WORD[flat]
    breaks = np.zeros(len(flat) + 1, bool)
    breaks[text_starts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    begins = np.flatnonzero(begins)
    sizes = np.flatnonzero(ends) + 1 - begins
    piece = np.cumsum(_ENDS_PIECE[flat] | breaks[:-1])[begins]
    lang = langs[np.searchsorted(text_starts, begins, side="right") - 1]

    # The words in a row, each followed by one space, so that every phrase is one slice.
    fin = np.cumsum(sizes + 1) - 1
    at = fin - sizes
    words = np.full(int(fin[-1]) + 9 if len(fin) else 9, 32, np.uint8)
    letters = np.ones(len(words), bool)
    letters[fin] = False
    letters[int(fin[-1]) if len(fin) else 0:] = False
    words[letters] = flat[inside]

    n = len(at)
    paired, tripled = np.zeros(n, bool), np.zeros(n, bool)
    paired[:-1] = piece[1:] == piece[:-1]
    tripled[:-2] = piece[2:] == piece[:-2]
    salt = mix64(lang.astype(np.uint64) + np.uint64(1))
    start = np.flatnonzero(paired)
    whole = span_hashes(words, at[start], fin[start + 1 + tripled[start]]) ^ salt[start]
    kept, counts = _summed(whole, np.ones(len(start), np.int64))
    start = start[kept]
    # What flows through a word: the edges from nodes that start with it, and the pieces that end with it.
    closing = np.flatnonzero(~paired)
    single = np.concatenate([start, closing])
    kept, flows = _summed(span_hashes(words, at[single], fin[single]) ^ salt[single],
                          np.concatenate([counts, np.ones(len(closing), np.int64)]))
    single = single[kept]
    # Neighbouring rows that begin alike take less room in the shuffle.
    order = np.argsort(np.ndarray(len(words) - 8, ">u8", words, strides=(1,))[at[start]], kind="stable")
    start, counts = start[order], counts[order]

    present, totals = np.unique(lang, return_inverse=True)
    totals = np.bincount(totals, minlength=len(present))
    nodes = _slices(words, np.concatenate([at[start], at[single], np.zeros(len(present), np.int64)]),
                    np.concatenate([fin[start + 1], fin[single], np.zeros(len(present), np.int64)]))
    third = np.minimum(start + 2, n - 1)
    led = tripled[start]
    lasts = _slices(words, np.where(led, at[third], 0), np.where(led, fin[third], 0), led)
    nodes = pc.binary_join_element_wise(names.take(pa.array(np.concatenate([lang[start], lang[single], present]))), nodes, "\n")
    return pa.RecordBatch.from_arrays([
        nodes,
        pa.concat_arrays([lasts, pa.nulls(len(single) + len(present), pa.string())]),
        pa.array(np.concatenate([counts, flows, totals]), pa.int64())], ["node", "last", "n"])


def _summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index of every distinct key, and the key's total amount."""
    if len(keys) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return order[first], np.add.reduceat(amounts[order], first)


def _slices(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, valid: np.ndarray | None = None) -> pa.Array:
    """Byte ranges as an Arrow string array; null where not ``valid``."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = flat[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    mask = None if valid is None else pa.py_buffer(np.packbits(valid, bitorder="little").tobytes())
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes()), mask)
