"""Collocations, against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from panelkit.llm import phrases
from panelkit.llm.phrases import collocations

SCHEMA = "phrase string, text string, lang string, a int"


def _counted(rows: list[tuple], least: int, keep: int) -> list[tuple]:
    """Counts of all phrases up to three words, and the rules applied to them one by one."""
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            seen.update(tuple(words[i: i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        scored = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(other) > len(phrase) and b >= least and 100 * b >= 50 * a and phrase in (other[:2], other[1:])
                   for other, b in f.items()):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, n, -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:keep])]
    return sorted(out)


def _found(spark: SparkSession, rows: list[tuple], least: int, keep: int) -> list[tuple]:
    docs = spark.createDataFrame([("x", text, lang, 1) for text, lang in rows], SCHEMA)
    return sorted(tuple(r)[:8] for r in collocations(docs, least, keep).collect())


def _texts(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["the", "The", "cat", "sat", "on", "É", "é", "a\x00", "a", "incomprehensibly", "x y"]
    weights = [9, 3, 5, 5, 4, 1, 2, 1, 3, 2, 1]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", ":"]
    rows = []
    for _ in range(n):
        text = "".join(rng.choices(words, weights)[0] + rng.choice(ends) for _ in range(rng.randrange(0, 40)))
        if rng.random() < 0.2:
            text += " all rights reserved by the owner of this work"
        rows.append((text, rng.choice(["en", "en", "en", "fr", None])))
    return rows


def test_equals_a_count_of_every_phrase(spark):
    rows = _texts(3, 400)
    assert _found(spark, rows, 4, 60) == _counted(rows, 4, 60)


def test_blocks_join_up(spark, monkeypatch):
    """Counts do not depend on where texts are cut into blocks."""
    monkeypatch.setattr(phrases, "COUNTED_BYTES", 50)
    batches = spark.createDataFrame(_texts(4, 60), "text string, lang string").fillna("und").toArrow().select(["lang", "text"]).to_batches()

    def total() -> Counter:
        seen = Counter()
        for batch in phrases._count_edges(iter(batches)):
            for row in batch.to_pylist():
                seen[row["node"], row["last"]] += row["n"]
        return seen

    small = total()
    monkeypatch.setattr(phrases, "COUNTED_BYTES", 1 << 22)
    assert small == total()


def test_fixed_wording_is_one_passage(spark):
    line = "one two three four five six seven"
    rows = [(line, "en")] * 12 + [("six seven eight", "en")] * 12
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = {r.phrase: r.passage_words for r in collocations(docs).collect()}
    assert found["one two three"] == found["four five six"] == 7
    assert found["six seven eight"] == 3


@pytest.mark.parametrize("rows", [[], [(None, "en"), ("", None), (" .\n", "en")], [("a b c", "en")] * 3])
def test_without_phrases(spark, rows):
    assert _found(spark, rows, 10, 5) == []
