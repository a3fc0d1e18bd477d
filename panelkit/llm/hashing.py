"""Vectorised hashing of words and word shingles over Arrow text batches.

A block of texts is hashed at once with numpy: no Python loop runs over
characters or words, so the cost per text byte is a few array passes and the
memory is a small multiple of the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20011).integers(1, 2**63, 256, dtype=np.uint64)

# Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and their n + 1 offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if len(offsets) == 0:
        return flat[:0], np.zeros(1, np.int64)
    return flat[offsets[0]: offsets[-1]], offsets - offsets[0]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split texts into blocks: (first, end, bytes, offsets) with about ``block_bytes`` each."""
    flat, offsets = text_bytes(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, flat[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


class _Powers:
    """Powers of the odd multiplier and of its inverse modulo 2^64, grown on demand."""

    forward = np.ones(1, np.uint64)
    backward = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forward) < n:
            size = max(n, BLOCK_BYTES + 1)
            out = []
            for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
                powers = np.full(size, np.uint64(base))
                powers[0] = 1
                out.append(np.cumprod(powers, dtype=np.uint64))
            if n > 4 * BLOCK_BYTES:
                return out[0], out[1]
            cls.forward, cls.backward = out
        return cls.forward[:n], cls.backward[:n]


def word_spans(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words, runs without space, tab, LF, VT, FF or CR, within each text."""
    n = len(flat)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = (flat != 32) & ((flat < 9) | (flat > 13))
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:n]
    ends[:-1] &= ~inside[1:] | breaks[1:n]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span of bytes (A-Z folded to a-z); spans may overlap."""
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    # Prefix sums of code * m^position give every span's hash as a difference,
    # brought back to position 0 by the inverse power (arithmetic modulo 2^64).
    forward, backward = _Powers.upto(len(flat))
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(codes[flat] * forward, out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * backward[starts])


def word_hashes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word (A-Z folded to a-z) and the number of words in each text."""
    starts, ends = word_spans(flat, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    return span_hashes(flat, starts, ends), np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and how many each text has.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle; a text without words has none.
    """
    starts = np.cumsum(counts) - counts
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + padded[k: len(words) + k]
    rolled = mix64(rolled)
    n_shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_starts = np.cumsum(n_shingles) - n_shingles
    out = rolled[np.arange(int(n_shingles.sum())) + np.repeat(starts - out_starts, n_shingles)]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        value = counts[short].astype(np.uint64)
        for k in range(width - 1):
            word = np.where(k < counts[short], padded[starts[short] + k], np.uint64(0))
            value = mix64(value * _STEP + word)
        out[out_starts[short]] = value
    return out, n_shingles


def shingle_sets(flat: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, all in a row, and the set sizes."""
    hashes, counts = shingle_hashes(*word_hashes(flat, offsets), width)
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        hashes[start:end].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[(ends - counts)[counts > 0]] = True
    sizes = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], sizes[ends] - sizes[ends - counts]
