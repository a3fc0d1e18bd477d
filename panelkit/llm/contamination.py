"""Benchmark passages in documents, found by winnowing.

Both sides are cut into words and their k-grams hashed.  Of every few
consecutive k-grams the least hash is kept as a fingerprint, so two texts that
share a span as long as one window have a fingerprint in common, wherever the
span lies.  Fingerprints of documents and benchmark items are joined, and each
hit is extended to the windows around it, which must occur whole in an item.
All steps are columns, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.tables import stored

# Everything that is not a digit, an ASCII letter or beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Up to this many 8-byte hashes are sent to every executor; a larger table is joined by shuffling.
BROADCAST_HASHES = 4_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def mark_contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Words of each document that lie in a passage shared with a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  A window is ``span`` consecutive words
    of an item, or all words of an item that has fewer.  Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of any window), ``items`` (ascending distinct ids, as text, of the items
    with a window in the document) and ``contaminated``.

    Null and wordless texts have no words and no hits, and an empty table on
    either side gives none.  Equal texts share one search, so repeated rows get
    equal values.  An item without an id marks words but is not listed.
    Windows are compared by 64-bit hashes of all their words.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), _codes("text").alias("codes"))
                   .where("size(codes) > 0").withColumn("length", F.least(F.size("codes"), F.lit(span))), "items")
    lengths = sorted(row.length for row in items.select("length").distinct().collect())  # at most ``span`` numbers
    profiles = stored(_profiles(docs, lengths), "profiles")
    hits = _fingerprint_hits(profiles, items, lengths)
    windows = _item_windows(items)
    found = _extended(docs, hits, windows)
    return profiles.select("doc_id", "text_key", "n_words").join(_per_text(found, windows), "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def _codes(text: str) -> F.Column:
    """Hash of every word of a text, A-Z folded to a-z; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    folded = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.transform(F.array_remove(F.split(folded, SEPARATORS), ""), lambda word: F.xxhash64(word))


def _text_key(text: str) -> F.Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def _gram_words(length: int) -> int:
    """Words of a k-gram for windows of ``length`` words: half of them, so a window has about as many k-grams."""
    return max(length // 2, 1)


def _with_fingerprints(df: DataFrame, length: int) -> DataFrame:
    """Add ``prints_<length>``: the k-grams of ``codes`` that are the least of some window, with their positions.

    Equal k-grams of one window are all kept, so the choice depends on the window's words alone.
    """
    k = _gram_words(length)
    per_window = length - k + 1
    grams = F.when(F.size("codes") >= length, F.transform(
        F.sequence(F.lit(0), F.size("codes") - k),
        lambda i: F.xxhash64(F.lit(length), *[F.get("codes", i + j) for j in range(k)])))
    least = F.transform(F.sequence(F.lit(0), F.size("_grams") - per_window),
                        lambda i: F.least(F.get("_grams", i), *[F.get("_grams", i + j) for j in range(per_window)]))
    # A k-gram is the least of a window around it only if it equals the greatest of those windows' minima.
    chosen = F.filter(F.sequence(F.lit(0), F.size("_grams") - 1), lambda i: F.get("_grams", i) == F.greatest(
        F.get("_least", i), *[F.get("_least", i - j) for j in range(per_window)]))
    return df.withColumn("_grams", grams).withColumn("_least", least).withColumn(f"prints_{length}", F.transform(
        chosen, lambda i: F.struct(F.get("_grams", i).alias("gram"), i.alias("at")))).drop("_grams", "_least")


def _profiles(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Id, text key, number of words and fingerprints of every document."""
    rows = docs.select("doc_id", _text_key("text").alias("text_key"), _codes("text").alias("codes"))
    rows = reduce(_with_fingerprints, lengths, rows)
    return rows.select("doc_id", "text_key", F.size("codes").cast("long").alias("n_words"), *[f"prints_{n}" for n in lengths])


def _exploded(rows: DataFrame, length: int, *keep: str) -> DataFrame:
    # An outer explode, since Spark would otherwise compute the fingerprints once more to leave out rows without any.
    return rows.select(*keep, F.explode_outer(f"prints_{length}").alias("p")).select(*keep, F.lit(length).alias("length"), "p.gram", "p.at")


def _fingerprint_hits(profiles: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """``text_key``, ``length`` and the positions ``at`` of fingerprints that an item has too."""
    if not lengths:
        return profiles.select("text_key", F.lit(0).alias("length"), F.array(F.lit(0)).alias("at")).where(F.lit(False))
    grams = stored(reduce(DataFrame.union, [
        _exploded(_with_fingerprints(items.where(F.col("length") == n), n), n).select("gram") for n in lengths]).distinct(), "grams")
    if grams.count() <= BROADCAST_HASHES:
        grams = F.broadcast(grams)
    rows = reduce(DataFrame.union, [_exploded(profiles, n, "text_key") for n in lengths])
    return stored(rows.join(grams, "gram", "left_semi").groupBy("text_key", "length").agg(F.collect_set("at").alias("at")), "hits")


def _window(start, length) -> F.Column:
    return F.xxhash64(length, F.slice("codes", start + 1, length))


def _item_windows(items: DataFrame) -> DataFrame:
    """Every distinct ``window`` with the ascending ids of its ``items`` and a key of that list, ``owners``."""
    starts = F.explode(F.sequence(F.lit(0), F.size("codes") - F.col("length")))
    return stored(items.select("*", starts.alias("start")).select("item_id", _window(F.col("start"), F.col("length")).alias("window"))
                  .groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
                  .withColumn("owners", F.xxhash64("items")), "windows")


def _extended(docs: DataFrame, hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows around the hits that occur in an item: ``text_key``, ``start``, ``end`` and ``owners``."""
    length = F.col("length")
    reach = length - F.greatest(F.floor(length / 2), F.lit(1))
    # A fingerprint belongs to the windows that start up to ``reach`` words before it.
    starts = F.array_distinct(F.flatten(F.transform("at", lambda at: F.sequence(
        F.greatest(at - F.col("reach"), F.lit(0)), F.least(at, F.size("codes") - length)))))
    near = docs.select(_text_key("text").alias("text_key"), "text").join(hits, "text_key") \
        .select("text_key", "length", "at", reach.cast("int").alias("reach"), _codes("text").alias("codes")) \
        .select("text_key", "length", F.explode_outer(F.transform(starts, lambda start: F.struct(
            start.alias("start"), _window(start, length).alias("window")))).alias("near"))
    return stored(near.select("text_key", "length", "near.*").join(windows.select("window", "owners"), "window").select(
        "text_key", "start", (F.col("start") + length).alias("end"), "owners").distinct(), "passages")


def _per_text(found: DataFrame, windows: DataFrame) -> DataFrame:
    """``n_hit`` and ``items`` of every text with a passage.

    Texts with the same passages share one list of items, so a passage that
    many documents and many items hold is not paired out.
    """
    before = F.max("end").over(Window.partitionBy("text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    texts = stored(found.withColumn("new", new).groupBy("text_key").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("owners")).alias("passages"))
        .withColumn("passages_key", F.md5(F.array_join(F.transform("passages", lambda x: x.cast("string")), ","))), "texts")
    lists = texts.groupBy("passages_key").agg(F.first("passages").alias("passages")).select(
        "passages_key", F.explode("passages").alias("owners")).join(windows.select("owners", "items").dropDuplicates(["owners"]), "owners")
    lists = lists.select("passages_key", F.explode_outer("items").alias("item_id")).groupBy("passages_key").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    return texts.join(lists, "passages_key").select("text_key", "n_hit", "items")
