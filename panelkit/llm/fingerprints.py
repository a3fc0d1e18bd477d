"""Document fingerprints that stay alike when a text is edited: quartile bucket digests.

Hashed byte triplets of a text are counted in buckets.  The digest holds each
bucket's quartile among all bucket counts (two bits) and the logarithm of the
text's length, so it has one size for every text, and two digests compare in
constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.hashing import text_blocks

BUCKETS = 256
# Which bytes after the first make a triplet with it.
_TRIPLETS = ((1, 2), (1, 3), (2, 4))
# Greatest weight of a length difference, in steps of a quarter of a doubling.
_LENGTH_BOUND = 16


def digests(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Digest of each text as a row of ``1 + BUCKETS / 4`` bytes: length code, then four buckets a byte."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n, dtype=np.int32) * BUCKETS, np.diff(offsets))
    counts = np.zeros(n * BUCKETS, np.int64)
    codes = flat.astype(np.uint32)
    for a, b in _TRIPLETS:
        size = max(len(flat) - b, 0)
        packed = codes[:size] | codes[a: a + size] << np.uint32(8) | codes[b: b + size] << np.uint32(16)
        packed = (packed ^ packed >> np.uint32(11)) * np.uint32(0x9E3779B1 + 2 * b) >> np.uint32(24)
        whole = owner[:size] == owner[b: b + size]
        counts += np.bincount((owner[:size] + packed.astype(np.int32))[whole], minlength=n * BUCKETS)
    counts = counts.reshape(n, BUCKETS)
    ranked = np.sort(counts, 1)
    quartile = sum((counts > ranked[:, k * BUCKETS // 4 - 1, None]).astype(np.uint8) for k in (1, 2, 3))
    shifts = np.array([0, 2, 4, 6], np.uint8)
    packed = np.bitwise_or.reduce(quartile.reshape(n, BUCKETS // 4, 4) << shifts, 2)
    length = np.minimum(np.round(4 * np.log2(np.diff(offsets) + 1.0)), 255).astype(np.uint8)
    return np.concatenate([length[:, None], packed.astype(np.uint8)], 1)


def add_fingerprints(docs: DataFrame, **columns: str) -> DataFrame:
    """Add a fingerprint column per keyword: ``add_fingerprints(docs, fingerprint="text")``.

    Fingerprints are lower-case hexadecimal strings of one length; equal texts
    have equal ones.  A null text counts as empty.  Columns of the new names are replaced.
    """
    docs = docs.drop(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for source in columns.values():
                found: list[str] = []
                for _, _, flat, offsets in text_blocks(batch.column(source)):
                    found += [row.tobytes().hex() for row in digests(flat, offsets)]
                added.append(pa.array(found, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *columns])

    return docs.mapInArrow(run, T.StructType([*docs.schema, *[T.StructField(name, T.StringType()) for name in columns]]))


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1 for equal ones; null if either is null.

    Each bucket differs by 0 to 3 quartiles and the lengths by a bounded
    amount; the likeness is what is left of the largest possible difference.
    """
    out = pd.Series(pd.NA, index=left.index, dtype="Float64")
    known = left.notna() & right.notna()
    if known.any():
        a, b = (_unpacked(side[known]) for side in (left, right))
        difference = np.abs(a[:, 1:] - b[:, 1:]).sum(1) + np.minimum(np.abs(a[:, 0] - b[:, 0]), _LENGTH_BOUND)
        out[known] = 1 - difference / (3 * BUCKETS + _LENGTH_BOUND)
    return out


def _unpacked(fingerprints: pd.Series) -> np.ndarray:
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(len(fingerprints), -1)
    quartiles = (raw[:, 1:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3
    return np.concatenate([raw[:, :1], quartiles.reshape(len(raw), -1)], 1).astype(np.int32)
