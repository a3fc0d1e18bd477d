"""Benchmark passages in documents, against a plain search of every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import SparkSession

from panelkit.llm.contamination import mark_contamination

DOCS = "source string, doc_id long, text string, item_id int"
ITEMS = "item_id string, text string, doc_id int"


def _words(text: str | None) -> list[str]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def _searched(docs: list[tuple], items: list[tuple], span: int) -> list[tuple]:
    """Every window of every item, looked up at every position of every document."""
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, passage in items:
            item = _words(passage)
            size = min(span, len(item))
            windows = {tuple(item[i: i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i: i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item_id)
        out.append((doc_id, len(words), len(hit), sorted(x for x in found if x is not None), bool(hit)))
    return sorted(out, key=repr)


def _marked(spark: SparkSession, docs: list[tuple], items: list[tuple], span: int) -> list[tuple]:
    rows = mark_contamination(
        spark.createDataFrame([("web", doc_id, text, 1) for doc_id, text in docs], DOCS),
        spark.createDataFrame([(item_id, text, 1) for item_id, text in items], ITEMS), span).collect()
    return sorted([(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows], key=repr)


def test_equals_a_search_of_every_window(spark):
    """Few distinct words, so that windows repeat, overlap and nearly match."""
    rng = random.Random(5)

    def text(n: int) -> str:
        return "".join(rng.choice(["Ab", "ab", "É", "é", "x1", "x"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(str(i), text(n)) for i, n in enumerate([12, 10, 9, 7, 4, 3, 30, 11, 10])]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(120)]
    docs += [(200 + i, text(5) + items[i % len(items)][1].upper() + text(5)) for i in range(40)]
    docs += [(300, "ab " * 3000), (301, items[6][1][:-1])]
    assert _marked(spark, docs, items, 10) == _searched(docs, items, 10)


def test_odd_rows(spark):
    """Null, empty and repeated rows on both sides, an item without an id and items of one word."""
    passage = "one two three four five six seven eight nine ten eleven"
    items = [(None, passage), ("b", None), ("c", " ."), ("d", passage), ("d", passage), ("e", "lone"), ("f", "the " * 14)]
    docs = [(1, passage), (1, passage), (2, None), (3, ""), (None, "x " + passage), (4, "a lone word"), (5, "the " * 40), (6, "clean")]
    found = _marked(spark, docs, items, 10)
    assert found == _searched(docs, items, 10)
    assert (1, 11, 11, ["d"], True) in found and (2, 0, 0, [], False) in found


def test_empty_tables(spark):
    assert _marked(spark, [], [("a", "one two")], 10) == []
    assert _marked(spark, [(1, "one two")], [], 10) == [(1, 2, 0, [], False)]
