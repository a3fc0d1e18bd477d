"""Rejected languages, archive headers, mixes of many slots and digests against plain versions."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import random
from collections import Counter, defaultdict

import pytest

from panelkit.llm import mixing
from panelkit.llm.language import learn_languages, predict_languages
from panelkit.llm.mixing import words_taken
from panelkit.llm.warc import read_archives, resolve_revisits, write_archives

# Syllables of five made-up languages, of which two share some.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "re", "sa"], "bb": ["sch", "ung", "keit", "ver", "ei", "ge"], "cc": ["ción", "ez", "ar", "la", "ñu", "os"],
    "dd": ["при", "вет", "ско", "ого", "ми"], "ee": ["ka", "zz", "lo", "qu", "yt", "wf"]}


def _texts(rng, lang, count, words=None):
    return [(" ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words or rng.choice([1, 3, 20, 200]))), lang) for _ in range(count)]


@pytest.mark.parametrize("stranger", ["aa", "bb", "cc", "dd", "ee"])
def test_languages_that_were_not_learned_are_rejected(spark, stranger):
    rng = random.Random(13)
    learned = [lang for lang in SYLLABLES if lang != stranger]
    schema = "text string, lang string"
    model = learn_languages(spark.createDataFrame([row for lang in learned for row in _texts(rng, lang, 250)], schema))
    own = predict_languages(spark.createDataFrame([row for lang in learned for row in _texts(rng, lang, 250)], schema), model)
    assert own.where("lang_accepted").count() >= 990
    others = predict_languages(spark.createDataFrame(_texts(rng, stranger, 200, 40), schema), model)
    assert others.where("lang_accepted").count() <= 20


def test_archive_headers(spark, scratch):
    """UTC dates whatever the session's zone, and one id per record that revisits refer to."""
    html = "x" * 2000
    rows = [(1, html), (2, html), (2, "small"), (3, "small"), (None, "small"), (None, "small")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_archives(resolve_revisits(spark.createDataFrame(rows, "page_id long, html string")), f"{scratch}/warc")
        found = read_archives(spark, f"{scratch}/warc").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len({r.record_id for r in found}) == len(rows)
    for row in found:
        written = dt.datetime.strptime(row.recorded_at, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
        assert abs((dt.datetime.now(dt.timezone.utc) - written).total_seconds()) < 600
    original = next(r for r in found if r.page_id == 2 and r.payload_bytes == 2000)
    files = [gzip.decompress(f.content) for f in spark.read.format("binaryFile").load(f"{scratch}/warc").collect()]
    assert f"WARC-Refers-To: {original.record_id}".encode() in b"".join(files)


def test_archives_of_no_pages(spark, scratch):
    write_archives(resolve_revisits(spark.createDataFrame([], "page_id long, html string")), f"{scratch}/warc")
    assert read_archives(spark, f"{scratch}/warc").count() == 0


def test_revisits_equal_a_plain_grouping(spark, scratch):
    rng = random.Random(3)
    payloads = [str(i) * rng.choice([5, 600, 1000]) for i in range(12)] + ["é" * 500]
    rows = [(i, rng.choice(payloads)) for i in range(300)]
    write_archives(resolve_revisits(spark.createDataFrame(rows, "page_id long, html string")), f"{scratch}/warc")
    largest = defaultdict(int)
    for page_id, html in rows:
        largest[html] = max(largest[html], page_id)
    expected = {(i, len(html.encode()), hashlib.sha1(html.encode()).hexdigest(),
                 largest[html] if len(html.encode()) >= 1000 and largest[html] != i else None) for i, html in rows}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in read_archives(spark, f"{scratch}/warc").collect()} == expected


def test_the_mix_is_the_same_with_many_slots(spark, monkeypatch):
    """Few slots are sent to every task, many are joined by shuffling."""
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, " ".join("w" * rng.randrange(1, 90)), rng.choice("abc")) for i in range(200)], "doc_id long, text string, source string")
    few = words_taken(docs, block_words=16)
    monkeypatch.setattr(mixing, "BROADCAST_SLOTS", 0)
    many = words_taken(docs, block_words=16)
    assert Counter(map(tuple, few.collect())) == Counter(map(tuple, many.collect()))
