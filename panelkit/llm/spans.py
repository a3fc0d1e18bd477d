"""Marked stretches of text: the column that scanners add, and replacing what they mark."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive); ``plain`` if they are readable as they stand."""

    kind: str
    start: int
    end: int
    plain: bool


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("plain", T.BooleanType()),
]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

Scanner = Callable[[str], list[Span]]


def with_spans(docs: DataFrame, scan: Scanner, text: str = "text") -> DataFrame:
    """Add ``spans`` (replacing a column of that name): what ``scan`` finds in each text; null counts as empty."""
    docs = docs.drop("spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in scan(x.as_py() or "")] for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _ARROW)], [*batch.schema.names, "spans"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("spans", SPANS)]))


def with_spans_replaced(docs: DataFrame, scan: Scanner, text: str = "text") -> DataFrame:
    """Replace whatever ``scan`` finds in each text by its kind in brackets, such as ``[email]``; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else replaced(x, scan(x)) for x in (x.as_py() for x in batch.column(text))]
            columns = [pa.array(texts, pa.string()) if name == text else column
                       for name, column in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def replaced(text: str, spans: list[Span]) -> str:
    """``text`` with every marked stretch replaced; overlapping ones are replaced together, named by the first."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at: span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def added(found: list[Span], more: list[Span]) -> list[Span]:
    """``found`` and those of ``more`` that reach beyond every other span of their kind."""
    out, reach = [], {}
    for span in sorted([*found, *more], key=lambda s: (s.start, -s.end, not s.plain)):
        if span.plain or span.end > reach.get(span.kind, 0):
            out.append(span)
            reach[span.kind] = max(span.end, reach.get(span.kind, 0))
    return out


def joined(spans: str, only_plain: bool) -> F.Column:
    """``kind:start:end`` of the spans, joined by commas in their order."""
    column = F.filter(spans, lambda s: s["plain"]) if only_plain else F.col(spans)
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_plain(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["plain"] & (s["kind"] == kind))).cast("long")


class Layer:
    """Text rewritten piece by piece, which maps its own positions back to the source.

    Each piece is ``(start, end, new)``: the source characters it stands for
    and what they read as.  Text between pieces is taken over as it is.
    """

    def __init__(self, source: str, pieces: list[tuple[int, int, str]]):
        parts, self._at, self._from, self._whole, length, last = [], [], [], [], 0, 0
        for start, end, new in [*pieces, (len(source), len(source), "")]:
            for own, first, stop, text in ((False, last, start, source[last:start]), (True, start, end, new)):
                if text:
                    self._at.append(length)
                    self._from.append((first, stop))
                    self._whole.append(own)
                    parts.append(text)
                    length += len(text)
            last = end
        self.text = "".join(parts)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Source characters that ``start`` to ``end`` of the new text come from; whole pieces where it cuts into one."""
        first, last = bisect_right(self._at, start) - 1, bisect_right(self._at, end - 1) - 1
        begin = self._from[first][0] + (0 if self._whole[first] else start - self._at[first])
        stop = self._from[last][1] if self._whole[last] else self._from[last][0] + end - self._at[last]
        return begin, stop

    def rewrites(self, start: int, end: int) -> bool:
        """Whether ``start`` to ``end`` of the new text holds a rewritten piece."""
        first, last = bisect_right(self._at, start) - 1, bisect_right(self._at, end - 1) - 1
        return any(self._whole[first: last + 1])


def digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
