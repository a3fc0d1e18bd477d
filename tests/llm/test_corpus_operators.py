"""Corpus operators on small made-up rows: against brute force, exact round trips and odd rows."""

import base64
import bz2
import gzip
import lzma
import random
import zlib
from collections import Counter
from itertools import combinations
from urllib.parse import quote_from_bytes

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import secrets
from panelkit.llm.fingerprints import add_fingerprints, likeness
from panelkit.llm.language import learn_languages, predict_languages
from panelkit.llm.mixing import mixed_documents, source_targets, words_taken
from panelkit.llm.near_duplicates import drop_near_duplicates, near_duplicates
from panelkit.llm.neighbours import nearest_neighbours
from panelkit.llm.packing import bucket_boundaries, pack
from panelkit.llm.personal_data import find_personal_data, mark_personal_data
from panelkit.llm.secrets import find_secrets, redact_secrets
from panelkit.llm.spans import replaced
from panelkit.llm.token_counts import document_token_counts
from panelkit.llm.warc import read_archives, resolve_revisits, write_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, start int"


def documents(spark, rows):
    """Rows (doc_id, text, lang, source) with two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t), "x", 1) for i, t, lang, source in rows], DOCS)


def odd_documents(spark):
    """Nulls in every column, blank, short, repeated and long texts, all made up for the test."""
    long = " ".join(f"w{i}" for i in range(30_000))
    return documents(spark, [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t", "en", None), (4, "one", None, "a"), (5, "same words here", "en", "b"),
        (5, "same words here", "en", "b"), (None, "no id at all but some words", "de", "b"), (7, long, "en", "a"), (8, long + " end", "en", "c"),
        (9, "  leading white space kept apart", "fr", "c"), (5, "another text under a used id", "en", "b")])


def shingles(text, width=5):
    # Only A-Z are folded; the made-up words hold no other capitals.
    words = (text or "").lower().split()
    return {tuple(words[i: i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def brute_components(texts, percent):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sorted(texts), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for group in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(rng.choice([1, 2, 9])):
            texts[len(texts)] = edited(rng, words, rng.randrange(5))
    # One large family around a common text: more members than a node may have.
    words = [f"h{rng.randrange(5000)}" for _ in range(150)]
    for _ in range(330):
        texts[len(texts)] = edited(rng, words, rng.randrange(1, 5))
    found = near_duplicates(documents(spark, [(i, t, "en", "a") for i, t in texts.items()]), percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(texts, 85)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts.items()}


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found[(5, 1, 5, True)] == 2 and found[(8, 29_997, 7, False)] == 1
    assert found[(1, 0, 1, True)] == found[(2, 0, 2, True)] == found[(4, 1, 4, True)] == found[(None, 3, None, True)] == 1
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in left.collect()) == [
        (0, "no id"), (1, ""), (2, ""), (3, " \n\t"), (4, "one"), (5, "anoth"), (5, "same "), (7, "w0 w1"), (9, "  lea")]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_language_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "keit", "ver", "ei"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    rows = [(i, text(lang := "ab"[i % 2] * 2, 40), lang, "s") for i in range(300)]
    model = learn_languages(documents(spark, rows[:200]))
    unseen = predict_languages(documents(spark, rows[200:]), model).collect()
    assert sum(r.lang == r.lang_pred and r.lang_accepted for r in unseen) >= 98
    odd = {(r.doc_id, (r.text or "")[:3]): r for r in predict_languages(odd_documents(spark), model).collect()}
    assert odd[(1, "")].lang_pred == odd[(2, "")].lang_pred == "und" and not odd[(1, "")].lang_accepted
    assert all(0 <= r.lang_score <= 1 for r in odd.values())
    # One text repeated 3,000 times counts once, so it does not crowd out the others.
    crowded = learn_languages(documents(spark, rows[:200] + [(i, rows[0][1], "aa", "s") for i in range(3000)]), per_language=100)
    assert sum(r.lang == r.lang_pred for r in predict_languages(documents(spark, rows[200:]), crowded).collect()) >= 98
    nothing = learn_languages(odd_documents(spark).limit(0))
    assert {r.lang_accepted for r in predict_languages(odd_documents(spark), nothing).collect()} == {False}


def test_fingerprints(spark):
    rng = random.Random(7)
    words = [f"w{rng.randrange(999)}" for _ in range(400)]
    rows = [(1, " ".join(words), None, None), (2, edited(rng, words, 20), None, None), (3, " ".join(f"{rng.random():.4f}" for _ in range(300)), None, None),
            (4, " ".join(words), None, None), (5, None, None, None), (6, "", None, None), (7, "ab", None, None)]
    prints = {r.doc_id: r.print for r in add_fingerprints(documents(spark, rows), print="text").collect()}
    assert prints[1] == prints[4] and prints[5] == prints[6] and len({len(p) for p in prints.values()}) == 1
    pairs = spark.createDataFrame([(prints[1], prints[b]) for b in (4, 2, 3)] + [(None, prints[1])], "a string, b string")
    same, near, far, unknown = [r.x for r in pairs.coalesce(1).select(likeness("a", "b").alias("x")).collect()]
    assert same == 1 and 1 > near > far >= 0 and unknown is None


def test_archives_round_trip(spark, scratch):
    html = "<p>é</p>\r\n\r\nWARC/1.1" + "x" * 1000
    rows = [(1, "http://a b", html), (2, None, html), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", html), (2, None, html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns(
        {name: F.lit("other") for name in ("original", "payload_digest", "refers_to")})
    write_archives(resolve_revisits(pages), f"{scratch}/warc")
    found = read_archives(spark, f"{scratch}/warc").collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found) == Counter({
        (1, "revisit", 2, len(html.encode())): 1, (None, "revisit", 2, len(html.encode())): 1, (2, "response", None, len(html.encode())): 2,
        (3, "response", None, 5): 1, (4, "response", None, 5): 1, (5, "response", None, 0): 1})
    assert {bytes(r.payload).decode() for r in found if r.page_id == 2} == {html}
    assert {r.url for r in found if r.page_id == 1} == {"http://a%20b"}


def test_bucket_boundaries_are_optimal(spark):
    rng = random.Random(11)
    lengths = [rng.choice([3, 4, 9, 10, 30, 31, 33, 60]) for _ in range(200)]
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, n long")

    def padding(tops):
        return sum(min(t for t in tops if t >= n) - n for n in lengths)

    found = bucket_boundaries(docs, "n", 3)
    assert padding(found) == min(padding((*c, 60)) for c in combinations(sorted(set(lengths) - {60}), 2))
    packed = pack(docs, "n", token_budget=120, buckets=3).collect()
    sizes = Counter((r.padded_length, r.batch) for r in packed)
    assert len(packed) == 200 and all(top * n <= 120 for (top, _), n in sizes.items())
    assert sum(n < 120 // top for (top, _), n in sizes.items()) <= 3
    assert pack(docs.limit(0), "n").count() == 0
    odd = spark.createDataFrame([(None, None, "x"), (1, 0, "y"), (1, 10**6, "z")], "doc_id long, n long, _part string")
    assert {(r.n, r.padding, r._part) for r in pack(odd, "n").collect()} == {(0, 0, "x"), (0, 0, "y"), (10**6, 0, "z")}


def test_neighbours_recall_and_odd_rows(spark):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] + [1.0] * 15), (3060, [None] + [1.0] * 15), (None, [1.0] * 16), (0, rows[0][1])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, leaves=32).collect()
    wide = vectors.astype(np.float64)
    hits = 0
    for r in found:
        assert abs(wide[r.query_id] @ wide[r.vec_id] - r.score) < 1e-12 and r.query_id != r.vec_id
        scores = wide @ wide[r.query_id]
        scores[r.query_id] = -np.inf
        hits += r.score >= np.sort(scores)[-5] - 1e-12
    assert len(found) == 75 * 5 and hits >= 0.9 * len(found)
    copies = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(40)], "vec_id long, embedding array<float>")
    ranked = sorted((r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(copies, F.col("vec_id") == 3, k=4).collect())
    assert ranked == [(3, 1, 0), (3, 2, 1), (3, 3, 2), (3, 4, 4)]
    assert nearest_neighbours(copies.limit(0), F.lit(True)).count() == 0


def test_neighbours_when_one_leaf_holds_most(spark):
    # 9,000 vectors in one direction: one leaf in several parts, with queries in many Arrow batches.
    table = spark.range(9000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(0.0), (F.col("id") % 2).cast("double")).alias("embedding"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    try:
        found = nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=3).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    odd = {r["rank"]: r.vec_id for r in found if r.query_id == 5}
    assert len(found) == 3 * 1800 and odd == {1: 1, 2: 3, 3: 7}
    assert {r["rank"]: r.vec_id for r in found if r.query_id == 10} == {1: 0, 2: 1, 3: 2}


@pytest.mark.parametrize("text, kind, marked", [
    # Made-up addresses and numbers.
    ("write to jane [at] example [dot] org today", "email", "jane [at] example [dot] org"),
    ("doe at mail dot example dot com", "email", "doe at mail dot example dot com"),
    ("ask jane@example dot com or", "email", "jane@example dot com"),
    ("host 192 dot 168 dot 1 dot 1 is up", "ip", "192 dot 168 dot 1 dot 1"),
    ("call plus 49 30 12345678 now", "phone", "plus 49 30 12345678"),
    ("pаypal@exаmple.com", "email", "pаypal@exаmple.com"),
    ("host １９２.168.1.1 is up", "ip", "１９２.168.1.1"),
    ("call plus four one five five five five one two three four", "phone", "plus four one five five five five one two three four"),
])
def test_disguised_personal_data(text, kind, marked):
    assert [(s.kind, text[s.start: s.end], s.plain) for s in find_personal_data(text)] == [(kind, marked, False)]


def test_plain_personal_data_and_odd_rows(spark):
    # Made-up data; 4111... is the well-known test number of card processors.
    text = "a@b.co, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999, one meet at noon"
    assert [text[s.start: s.end] for s in find_personal_data(text)] == ["a@b.co", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert {len(r.spans) for r in mark_personal_data(odd_documents(spark)).collect()} == {0}
    assert mark_personal_data(odd_documents(spark).limit(0)).count() == 0


def test_secrets_in_nested_layers(spark):
    secret = "password = made-up-for-this-test-1"
    inner = base64.b64encode(secret.encode()).decode()
    zipped = base64.b64encode(gzip.compress(inner.encode())).decode()
    for wrapped in ("".join(f"%{ord(c):02x}" for c in secret), "".join(f"\\u{ord(c):04x}" for c in secret), inner, zipped):
        text = f"før {wrapped} after"
        spans = find_secrets(text)
        assert [(s.kind, s.plain) for s in spans] == [("assign", False)]
        assert 4 <= spans[0].start < spans[0].end <= 4 + len(wrapped)
    # Wrapped as in mail: the secret starts on the first line of the base64 and ends on the second.
    longer = secret + "23"
    text = "see\n" + base64.encodebytes((48 * "x" + longer + " and more").encode()).decode()
    (wrapped,) = find_secrets(text)
    marked = text[wrapped.start: wrapped.end]
    assert wrapped.kind == "assign" and "\n" in marked and base64.b64decode(marked).decode() == longer
    assert find_secrets("%25" * 5000 + "41") == [] and find_secrets("") == []
    docs = documents(spark, [(1, f"x {secret} y", None, None), (2, None, None, None), (3, "clean", None, None)])
    assert [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()] == ["x [assign] y", None, "clean"]
    assert sorted(str(r.text) for r in redact_secrets(odd_documents(spark)).collect()) == sorted(str(r.text) for r in odd_documents(spark).collect())


def test_every_copy_of_an_encoded_secret_is_found():
    # Made up for the test.
    secret = "password = made-up-for-this-test-1"
    inner = base64.b64encode(secret.encode()).decode()
    zipped = base64.b64encode(gzip.compress(inner.encode())).decode()
    for wrapped in ("".join(f"%{ord(c):02x}" for c in secret), inner, zipped):
        text = f"{wrapped} and again {wrapped}\n> {wrapped}"
        assert len(find_secrets(text)) == 3 and wrapped[:20] not in replaced(text, find_secrets(text))


def test_partly_encoded_secrets_and_addresses_are_found_whole():
    # Made up for the test.
    text = "see token=abcdefghijkl%2Bmnopqrstuv there"
    assert [(text[s.start: s.end], s.plain) for s in find_secrets(text)] == [
        ("token=abcdefghijkl", True), ("token=abcdefghijkl%2Bmnopqrstuv", False)]
    assert replaced(text, find_secrets(text)) == "see [assign] there"
    text = "to jane@mail.example [dot] org now"
    assert replaced(text, find_personal_data(text)) == "to [email] now"


def test_secrets_in_base64_that_follows_other_signs():
    # Made up for the test.
    secret = "password = made-up-for-this-test-1"
    inner = base64.b64encode(secret.encode() + b" \x00\xff").decode()
    for before in ("", "a", "ab", "abc", "line\\n", "line\\r\\n", "example.org/d/", "example.org\\/dd\\/", "key_id-"):
        text = f"see {before}{inner} there"
        hidden = replaced(text, find_secrets(text))
        assert hidden.startswith(f"see {before}[assign]") and hidden.endswith(" there") and len(hidden) < len(before) + 30
    text = '{\\"token\\": \\"abcdefghijkl\\/mnopqrstuv\\"}'
    assert replaced(text, find_secrets(text)) == '{\\"[assign]\\"}'


def test_secrets_in_compressed_layers_of_any_order():
    # Made up for the test.
    secret = b"password = made-up-for-this-test-1"
    twice = gzip.compress(zlib.compress(lzma.compress(bz2.compress(gzip.compress(secret)))))
    members = gzip.compress(b"first") + gzip.compress(b" and " + secret[:9]) + gzip.compress(secret[9:])
    for data in (gzip.compress(secret), zlib.compress(secret), twice, members, b"\xff\x00 binary " + twice):
        for wrapped in (base64.b64encode(data).decode(), quote_from_bytes(data), repr(data)[2:-1], "".join(f"\\x{b:02x}" for b in data)):
            text = f"see {wrapped} there"
            spans = find_secrets(text)
            assert [s.kind for s in spans] == ["assign"] and 4 <= spans[0].start < spans[0].end <= 4 + len(wrapped)
    assert find_secrets("x^2 + x^3 BZh9 and x^") == []


def test_secrets_in_data_that_unfolds_to_very_much(monkeypatch):
    # Made up for the test.
    secret = b" password = made-up-for-this-test-1 "
    far = gzip.compress(b" " * (1 << 26) + secret)
    assert [s.kind for s in find_secrets(base64.b64encode(far).decode())] == ["assign"]
    monkeypatch.setattr(secrets, "AT_ONCE", 400)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    for before in range(350, 450):
        text = base64.b64encode(gzip.compress(b"." * before + secret + b"." * 900)).decode()
        assert [s.kind for s in find_secrets(text)] == ["assign"]


def test_mix_meets_targets(spark):
    rng = random.Random(17)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), None, rng.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(400)]
    docs = documents(spark, rows)
    taken = words_taken(docs, block_words=64).collect()
    assert len(taken) == 400 and all(r.taken <= 3 * r.size for r in taken)
    for source in ("a", "b", "c", None):
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 1 and sum(r.size for r in own) == own[0].source_size
    assert sorted(map(str, taken)) == sorted(map(str, words_taken(docs, block_words=64).collect()))
    mixed = mixed_documents(docs, block_words=64)
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert mixed.columns == docs.columns and words == Counter({r.doc_id: r.taken for r in taken if r.taken})


def test_targets_stop_at_three_times_the_source(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 20), ("d", 0), (None, 70)], "source string, size long")
    targets = {r.source: r.target for r in source_targets(sized).collect()}
    assert targets == pytest.approx({"a": 30, "b": 800, "c": 60, "d": 0, None: 210})


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert words_taken(docs).count() == docs.count() and mixed_documents(docs).columns == docs.columns
    assert {r.text.split()[0] for r in mixed_documents(docs.where("doc_id = 9")).collect()} == {"leading"}
    assert words_taken(docs.limit(0)).count() == mixed_documents(docs.limit(0)).count() == 0


def test_token_counts_across_blocks(spark):
    rng = random.Random(19)
    files, rows, expected = {"f": [0, 5, 0, 130, 3, 1, 0], "g": [7], "h": []}, [], []
    for file, sizes in files.items():
        tokens = [t for n in sizes for t in [*(rng.randrange(1, 99) for _ in range(n)), 0]] + ([4, 4] if file == "g" else [])
        starts = np.cumsum([0, *(n + 1 for n in sizes)]).tolist()
        expected += [(file, i, starts[i], n, True) for i, n in enumerate(sizes)] + ([("g", 1, 8, 2, False)] if file == "g" else [])
        rows += [(file, b, bytearray(np.array(tokens[b * 9: b * 9 + 9], "<u2").tobytes())) for b in range(len(tokens) // 9 + 1)]
    blocks = spark.createDataFrame([*rows, ("h", 1, None)], "file string, block long, data binary")
    assert sorted(tuple(r) for r in document_token_counts(blocks, 0).collect()) == sorted(expected)
    assert document_token_counts(blocks.limit(0), 0).count() == 0


def test_numbers_with_thousands_of_leading_zeros():
    # Made up for the test.
    text = "0" * 6000 + "1.2.3.4 and " + "9" * 6000 + ".2.3.4"
    assert [(s.kind, s.start, s.end) for s in find_personal_data(text)] == [("ip", 0, 6007)]
