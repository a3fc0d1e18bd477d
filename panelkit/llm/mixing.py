"""Mix documents of several sources to target weights.

Each source is a stream of words, packed into blocks of one length.  The mix
fills output shards with slots: how many slots of a shard a source gets is a
multinomial draw, given the source's total.  A source's slots run through its
blocks in a pseudorandom permutation, anew for every pass, and slots and blocks
meet by block number.  All of it is joins, windows and aggregates over columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.numbering import running_total
from panelkit.llm.packing import count_words
from panelkit.llm.tables import stored

BLOCK_WORDS = 2048
SHARD_BLOCKS = 1024
MOST_REPEATS = 3
# Up to this many slots, about 50 MB, are sent to every executor; more are joined by shuffling.
BROADCAST_SLOTS = 500_000
WEIGHTS = (5, 2, 1)
_ROUNDS = 24
_CHUNK = 4096
_WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def source_targets(sized: DataFrame) -> DataFrame:
    """Words that the mix takes from each source, from rows with ``source`` and ``size``.

    Sources in ascending order (null last) weigh 5, 2, 1 and so on, and share
    the words of all by weight.  A source gives at most three times its words;
    what is left over is shared among the others by weight.  Returns ``source``,
    ``source_size`` and ``target``; one row per source, so one task can hold them.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), F.pmod(rank - 1, F.lit(len(WEIGHTS))) + 1)
    most = F.col("source_size") * float(MOST_REPEATS)
    # Sources that are full first come first.  The words left, shared by the weights left, rise until
    # the first source that is not filled by its share and then fall: the greatest is the final share.
    later = Window.orderBy(most / F.col("weight"), "source").rowsBetween(0, Window.unboundedFollowing)
    earlier = Window.orderBy(most / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))
    return sizes.withColumn("weight", weight).withColumn("share", left / F.sum("weight").over(later)) \
        .select("source", "source_size", F.least(most, F.col("weight") * F.max("share").over(everything)).alias("target"))


def _permuted(slot, n, *keys) -> F.Column:
    """Where a swap-or-not shuffle of ``n`` items, chosen by ``keys``, puts ``slot``."""

    def swap(x, turn):
        partner = F.pmod(F.xxhash64(turn, *keys) - x, n)
        return F.when(F.pmod(F.xxhash64(turn, F.greatest(x, partner), *keys), F.lit(2)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), slot, swap)


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 7) -> DataFrame:
    """The slots of the mix: ``source_key``, ``slot``, ``shard``, ``block`` and ``take``, the words used of the block.

    Each pass over a source uses every block once: the full ones in permuted
    order, then the shorter last one.  The last slot of a source is cut so that
    the words taken are the target without its fraction.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.floor(F.col("target") - passes * F.col("source_size"))
    counted = targets.where("source_size > 0").select(
        "source_key", "source_size", F.col("source_size").alias("n_words"), blocks.alias("n_blocks"), rest.alias("rest"),
        passes.alias("passes"), (passes * blocks + F.ceil(rest / block_words)).alias("n_slots"))
    shards = F.greatest(F.ceil(F.sum("n_slots").over(Window.partitionBy()) / shard_blocks), F.lit(1))
    chunks = counted.withColumn("n_shards", shards).where("n_slots > 0").withColumn(
        "chunk", F.explode(F.expr(f"sequence(0L, (n_slots - 1) div {_CHUNK})")))
    rows = chunks.repartition("source_key", "chunk").withColumn("slot", F.explode(F.expr(
        f"sequence(chunk * {_CHUNK}, least(n_slots, (chunk + 1) * {_CHUNK}) - 1)")))
    turn, place = F.floor(F.col("slot") / F.col("n_blocks")), F.pmod("slot", "n_blocks")
    full = F.floor(F.col("n_words") / block_words)
    last = (F.col("slot") == F.col("n_slots") - 1) & (F.col("rest") > 0)
    return rows.withColumns({"turn": turn, "place": place, "full": full}).select(
        "source_key", "slot", F.pmod(F.xxhash64(F.lit(seed), "source_key", "slot"), "n_shards").alias("shard"),
        F.when(F.col("place") < F.col("full"), _permuted(F.col("place"), F.col("full"), F.lit(seed), F.col("source_key"), F.col("turn")))
        .otherwise(F.col("place")).alias("block"),
        F.when(last, F.col("rest") - place * block_words).otherwise(F.lit(block_words)).cast("long").alias("take"))


def _placed(docs: DataFrame, text: str) -> DataFrame:
    """Documents with their ``size`` in words, ``source_key`` and ``start`` in the stream of their source."""
    key = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("null"))
    sized = docs.withColumns({"size": count_words(text), "source_key": key})
    return running_total(sized, "source_key", "doc_id", "size", "start")


def _targets(placed: DataFrame) -> DataFrame:
    key = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("null"))
    return stored(source_targets(placed).withColumn("source_key", key), "targets")


def _blocks(start, size, block_words: int) -> F.Column:
    """Numbers of the blocks that a document has words in; none for an empty one."""
    return F.when(size > 0, F.sequence(F.floor(start / block_words), F.floor((start + size - 1) / block_words))) \
        .otherwise(F.array().cast("array<long>"))


def _used_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Block and words taken of every slot; sent to all tasks only while there are few."""
    used = stored(slots(targets, block_words).select("source_key", "block", "take"), "slots")
    return F.broadcast(used) if used.count() <= BROADCAST_SLOTS else used.hint("merge")


def words_taken(docs: DataFrame, text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns one row per
    input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and ``taken``.  A document without words gives none.  Equal rows may give
    different amounts, since the last slot of a source can end between them.
    """
    placed = stored(_placed(docs.select("doc_id", "source", text), text).drop(text)
                    .withColumn("row", F.monotonically_increasing_id()), "placed")
    targets = _targets(placed)
    start, size = F.col("start"), F.col("size")
    pieces = placed.select("row", "source_key", "start", "size", F.explode(_blocks(start, size, block_words)).alias("block"))
    first = F.greatest(start - F.col("block") * block_words, F.lit(0))
    end = F.least(start + size - F.col("block") * block_words, F.col("take"))
    taken = pieces.join(_used_blocks(targets, block_words), ["source_key", "block"]).groupBy("row").agg(
        F.sum(F.greatest(end - first, F.lit(0))).alias("taken"))
    return placed.join(taken, "row", "left").join(targets.drop("source"), "source_key").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents: the columns of ``docs``, with each row's text cut where a block ends.

    A document in several blocks gives several rows, and one that the mix takes
    repeatedly gives a row each time; untaken and empty documents are left out.
    """
    columns = [F.col(text) if name == text else F.col("_row")[name].alias(name) for name in docs.columns]
    docs = docs.select(F.struct(*[name for name in docs.columns if name != text]).alias("_row"), "doc_id", "source",
                       F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "").alias(text))
    placed = _placed(docs, text)
    targets = _targets(docs.select("source", count_words(text).alias("size")))
    start, size = F.col("start"), F.col("size")

    def piece(block) -> F.Column:
        """The document's words in a block, and how many words of other documents come before them there."""
        before = F.greatest(start - block * block_words, F.lit(0)).cast("int")
        skipped = F.greatest(block * block_words - start, F.lit(0)).cast("int")
        words = F.slice("_words", skipped + 1, F.lit(block_words) - before)
        return F.struct(block.alias("block"), before.alias("_before"), F.array_join(words, "").alias("_piece"))

    pieces = placed.withColumn("_words", F.split(text, _WORD_START)) \
        .withColumn("_cut", F.explode(F.transform(_blocks(start, size, block_words), piece))).drop("_words", text).select("*", "_cut.*")
    used = _used_blocks(targets, block_words)
    room = F.greatest(F.col("take") - F.col("_before"), F.lit(0)).cast("int")
    cut_off = F.array_join(F.slice(F.split("_piece", _WORD_START), F.lit(1), room), "")
    return pieces.join(used, ["source_key", "block"]).where("take > _before").withColumn(
        text, F.when(F.col("take") < block_words, cut_off).otherwise(F.col("_piece"))).select(*columns)
