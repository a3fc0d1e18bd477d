"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords (runs of three and
four bytes, hashed into buckets); a linear softmax turns that average into a
probability per language.  Embeddings and softmax are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled texts.
Part of that sample is held back to calibrate the probabilities, the score
below which a prediction is rejected, and how familiar a text's subwords must
be: a text in a language that was never learned also gets some probabilities,
but is made of subwords that the learned languages rarely use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.hashing import text_blocks
from panelkit.llm.tables import stored

UNDETERMINED = "und"
BUCKET_BITS = 16
_LENGTHS = (3, 4)

# Letters in lower case; white space, digits and ASCII punctuation count as one separator.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] = _FOLDED[97:123]
_FOLDED[:65] = 1
_FOLDED[91:97] = 1
_FOLDED[123:128] = 1


@dataclass(frozen=True)
class LanguageModel:
    """``logits[k][bucket]`` is what a subword adds to language ``k`` before averaging.

    ``familiarity[bucket]`` is the log share of a subword in the language that
    uses it most.  A text of ``m`` subwords is familiar if their average is at
    least ``least_familiar - leeway / sqrt(m)``.
    """

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float
    familiarity: np.ndarray
    least_familiar: float = -np.inf
    leeway: float = 0.0

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        scores = self.sharpness * (averages + self.bias)
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def is_familiar(self, averages: np.ndarray, subwords: np.ndarray) -> np.ndarray:
        return averages >= self.least_familiar - self.leeway / np.sqrt(np.maximum(subwords, 1))


def _buckets(flat: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the subword of ``length`` bytes that starts at each byte (where one fits)."""
    codes = _FOLDED[flat]
    packed = codes[: len(codes) - length + 1].copy()
    for k in range(1, length):
        packed |= codes[k: len(codes) - length + 1 + k] << np.uint32(8 * k)
    packed = (packed ^ (packed >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * length)
    return packed >> np.uint32(32 - BUCKET_BITS)


def _averages(flat: np.ndarray, offsets: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean table row over the subwords of each text, zero for a text shorter than any subword, and their number."""
    sums, counts = np.zeros((len(offsets) - 1, len(tables))), np.zeros(len(offsets) - 1)
    for length in _LENGTHS:
        fits = np.flatnonzero(np.diff(offsets) >= length)
        if not len(fits):
            continue
        buckets = np.append(_buckets(flat, length), np.uint32(0))
        # Even segments are the texts, odd ones the subwords that would cross into the next text.
        cuts = np.stack([offsets[fits], offsets[fits + 1] - length + 1], 1).ravel()
        for k, table in enumerate(tables):
            sums[fits, k] += np.add.reduceat(table[buckets], cuts, dtype=np.float64)[::2]
        counts[fits] += np.diff(offsets)[fits] - length + 1
    return sums / np.maximum(counts, 1)[:, None], counts


def learn_languages(labelled: DataFrame, per_language: int = 1000, dimensions: int = 16, passes: int = 4,
                    seed: int = 17, most_languages: int = 200) -> LanguageModel:
    """Fit on about ``per_language`` distinct texts of each language, chosen by a hash of the text.

    ``labelled`` needs ``text`` and ``lang``; rows where either is null are not
    used, and a text counts once however often it occurs.  The ``most_languages``
    labels with the most texts are learned, so a column full of odd labels does
    no harm.  Only hashed subword counts of the sampled texts reach the driver.
    Without any labelled text the model has no language and rejects everything.
    """
    labelled = labelled.select("text", "lang").dropna()
    # Stored, the table of shares has a known size, and the texts need not be shuffled by language to join it.
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).orderBy(F.desc("n"), "lang").limit(most_languages)
    share = stored(sizes.select("lang", (F.lit(per_language) / F.col("n")).alias("share")), "shares")
    chance = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(share, "lang").where(chance < F.col("share")).select("text", "lang").distinct()
    rows = sample.mapInArrow(_count_subwords, "lang string, buckets binary, weights binary, subwords long").toArrow()
    rows = sorted(zip(*[rows[name].to_pylist() for name in ("lang", "buckets", "weights", "subwords")]))
    languages = sorted({row[0] for row in rows})
    examples = [(languages.index(lang), np.frombuffer(b, np.uint16), np.frombuffer(w, np.float32), m) for lang, b, w, m in rows]
    return _train(languages, examples, dimensions, passes, np.random.default_rng(seed))


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its subword buckets and the share of each."""
    for batch in batches:
        buckets, weights, subwords = [], [], []
        for first, end, flat, offsets in text_blocks(batch.column("text"), block_bytes=1):
            found = np.concatenate([_buckets(flat, n) for n in _LENGTHS if len(flat) >= n] or [np.zeros(0, np.uint32)])
            counts = np.bincount(found, minlength=1 << BUCKET_BITS)
            own = np.flatnonzero(counts)
            for _ in range(end - first):
                buckets.append(own.astype(np.uint16).tobytes())
                weights.append((counts[own] / max(1, len(found))).astype(np.float32).tobytes())
                subwords.append(len(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").cast(pa.string()), pa.array(buckets, pa.binary()), pa.array(weights, pa.binary()), pa.array(subwords, pa.int64())],
            ["lang", "buckets", "weights", "subwords"])


def _train(languages: list[str], examples: list, dimensions: int, passes: int, rng: np.random.Generator) -> LanguageModel:
    # Smoothed labels keep the scores of clear texts short of certainty.
    n, smoothing = len(languages), np.float32(0.02)
    order = rng.permutation(len(examples))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    embeddings = rng.normal(0, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    softmax, bias = np.zeros((dimensions, n), np.float32), np.zeros(n, np.float32)
    seen, steps = np.zeros(1 << BUCKET_BITS, bool), max(1, passes * len(used))
    for step in range(passes * len(used)):
        if step % len(used) == 0:
            rng.shuffle(used)
        label, buckets, weights, _ = examples[used[step % len(used)]]
        seen[buckets] = True
        rate = np.float32(0.5 * (1 - step / steps))
        average = weights @ embeddings[buckets]
        error = _softmax(average @ softmax + bias) - smoothing / n
        error[label] -= 1 - smoothing
        into = softmax @ error
        softmax -= rate * np.outer(average, error)
        bias -= rate * np.float32(0.1) * error
        # The step is scaled so that the text's average moves by the same length however many subwords share it.
        embeddings[buckets] -= (rate / (weights @ weights)) * weights[:, None] * into
    embeddings[~seen] = 0
    logits = np.ascontiguousarray((embeddings @ softmax).T)
    shares = np.zeros((n, 1 << BUCKET_BITS))
    for label, buckets, weights, _ in (examples[i] for i in used):
        shares[label, buckets] += weights
    shares /= np.maximum(shares.sum(1, keepdims=True), 1)
    model = LanguageModel(languages, logits, bias, 1.0, 1.0, _familiarity(shares))
    held_back = [examples[i] for i in (held if len(held) else order)]
    return _know_strangers(_calibrated(model, held_back), shares, held_back)


def _familiarity(shares: np.ndarray) -> np.ndarray:
    return np.log(shares.max(0, initial=0) + 1e-6)


def _know_strangers(model: LanguageModel, shares: np.ndarray, examples: list) -> LanguageModel:
    """Set how familiar a text must be, from texts whose language is left out of ``shares`` in turn.

    Long texts must be nearer to the learned languages than to strangers; short
    ones vary more and get as much leeway as any held-back text strays from the
    median, for its length.
    """
    if not examples:
        return model
    known = np.array([model.familiarity[b] @ w for _, b, w, _ in examples])
    sizes = np.sqrt([max(1, m) for *_, m in examples])
    least = float(np.quantile(known, 0.001))
    if len(model.languages) > 1:
        without = [_familiarity(np.delete(shares, k, 0)) for k in range(len(model.languages))]
        least = (np.median(known) + np.median([without[k][b] @ w for k, b, w, _ in examples])) / 2
    leeway = max(0.0, float(((np.median(known) - known) * sizes).max()))
    return replace(model, least_familiar=float(least), leeway=leeway)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max())
    return scores / scores.sum()


def _calibrated(model: LanguageModel, examples: list) -> LanguageModel:
    """Choose the sharpness of least log loss, and the rejection threshold.

    The threshold is half the score that all but 1 in 1,000 right predictions
    of the held-back texts exceed, and never below an even guess.
    """
    if not examples:
        return model
    averages = np.array([model.logits[:, b] @ w for _, b, w, _ in examples])
    labels = np.array([label for label, *_ in examples])

    def scored(sharpness: float) -> np.ndarray:
        return replace(model, sharpness=sharpness).probabilities(averages)

    choices = 2.0 ** np.arange(-3, 3)
    losses = [-np.log(np.maximum(scored(s)[np.arange(len(labels)), labels], 1e-9)).mean() for s in choices]
    sharpness = float(choices[int(np.argmin(losses))])
    found = scored(sharpness)
    right = found.max(1)[found.argmax(1) == labels]
    low = float(np.quantile(right, 0.001)) / 2 if len(right) else 1.0
    even = 1 / len(model.languages)
    return replace(model, sharpness=sharpness, threshold=max(low, min(1.0, 1.2 * even)))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` to every row of ``docs``.

    Columns of these names are replaced.  A null text or one without a letter
    is ``und`` with score 0.  It is not accepted, nor is a prediction below the
    model's calibrated threshold or a text whose subwords are too unfamiliar.
    """
    added = ("lang_pred", "lang_score", "lang_accepted")
    docs = docs.drop(*added)
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
                           T.StructField("lang_accepted", T.BooleanType())])
    tables = np.vstack([model.logits, model.familiarity[None]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, accepted = [], [], []
            for first, end, flat, offsets in text_blocks(batch.column(text)):
                if not model.languages:
                    names += [UNDETERMINED] * (end - first)
                    scores += [0.0] * (end - first)
                    accepted += [False] * (end - first)
                    continue
                averages, subwords = _averages(flat, offsets, tables)
                found = model.probabilities(averages[:, :-1])
                accepted += ((found.max(1) >= model.threshold) & model.is_familiar(averages[:, -1], subwords)).tolist()
                names += [model.languages[k] for k in found.argmax(1)]
                scores += found.max(1).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                [*batch.schema.names, *added])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
        "lang_score": F.when(lettered, F.col("lang_score")).otherwise(0.0),
        "lang_accepted": lettered & F.col("lang_accepted"),
    })
