"""Credentials in texts, also inside encoded and compressed passages.

Every text is the first of its layers.  Each layer is scanned, and each
encoded passage in it (URL and Unicode escapes, base64, compressed data) is
decoded into a further layer, until nothing new decodes.  Each content is
searched once, and what it holds is marked in every place where it occurs, on
the characters of the original text it came from.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame

from panelkit.llm.spans import Layer, Span, added, digest, with_spans, with_spans_replaced

KINDS = ("assign", "access", "hex")

_NAMES = ("pass", "secret", "token", "api")
_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Encoded passages: percent escapes, backslash and character escapes, and base64 of 12 bytes or more.
# Other signs can stand right before base64 and look like a part of it, so it is read from each of four places.
_PERCENT = re.compile(r"%[0-9A-Fa-f]{2}")
_ESCAPE = re.compile(r"\\u\{[0-9A-Fa-f]{1,6}\}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\[nrt/\\\"']|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
# Escapes of the sign that starts an escape, any number deep; all levels but the last go at once.
_NESTED = re.compile(r"%(?:25)+(?=25)|\\(?:u005[cC])+(?=u005[cC])|\\(?:x5[cC])+(?=x5[cC])|&(?:#38;)+(?=#38;)")
_SHORT_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# How gzip, zlib, bzip2 and xz data start.  Decoded bytes are read as Latin-1, so that any layer can hold them.
_COMPRESSED = re.compile("\x1f\x8b\x08|x[\x01^\x9c\xda]|BZh[1-9]|\xfd7zXZ\0")
_TOOLS = {"\x1f": lambda: zlib.decompressobj(31), "x": zlib.decompressobj, "B": bz2.BZ2Decompressor, "\xfd": lzma.LZMADecompressor}
# Decoded bytes are worth a search if some of them are readable or may be compressed.
_WORTHWHILE = re.compile(r"[\t\n\r\x20-~]{12}|" + _COMPRESSED.pattern)
# Base64 is often wrapped, in lines of any length that may be indented or quoted.
_NEXT_LINE = re.compile(r"\n[\x20\t>]*+(?=[A-Za-z0-9+/_-])")
_BASE64_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")

# Bytes of unfolded data that are searched at once, and how many of them are searched again with those that follow.
AT_ONCE = 1 << 26
OVERLAP = 1 << 24


def find_secrets(text: str) -> list[Span]:
    """Assigned credentials, access key ids and long hexadecimal strings, by position and then kind.

    ``plain`` spans follow the plain patterns on the text as it stands; the
    others come from decoded layers and may overlap a plain span that they reach beyond.
    A passage that was compressed is marked as a whole.
    """
    found, more = _credentials(text), _decoded_credentials(text)
    found = added(found, [Span(*place, False) for place in more]) if more else found
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def mark_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` to every row of ``docs``; see :func:`find_secrets`.

    A null or empty text has no spans.  Other columns are kept, but for one named ``spans``.
    """
    return with_spans(docs, find_secrets, text)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; null texts stay null."""
    return with_spans_replaced(docs, find_secrets, text)


def _decoded_credentials(text: str) -> set[tuple[str, int, int]]:
    """Kind and place in ``text`` of every credential that decoding brings out, however deep it lies."""
    # What each layer holds, by its content; None while the layer is still being searched.
    known: dict[bytes, set | None] = {digest(text): None}
    # The layers from the text down to the one being searched: content, further layers, finds, own credentials, way back.
    chain = [(digest(text), _unwrapped(text), set(), [], None)]
    while True:
        key, layers, decoded, own, back = chain[-1]
        layer = next(layers, None)
        if layer is not None:
            unwrapped, way = layer
            inner = digest(unwrapped)
            if inner not in known:
                known[inner] = None
                chain.append((inner, _unwrapped(unwrapped), set(), _credentials(unwrapped), way))
            elif known[inner]:
                decoded.update(_mapped(known[inner], way))
            continue
        chain.pop()
        if not chain:
            return decoded
        known[key] = {(kind, start, end, False) for kind, start, end, _ in own} | {(*place, True) for place in decoded}
        chain[-1][2].update(_mapped(known[key], back))


def _mapped(finds: set, back) -> Iterator[tuple[str, int, int]]:
    """Where the finds of a layer lie in the layer around it, without those that stand there as they are."""
    for kind, start, end, decoded in finds:
        start, end, rewritten = back(start, end)
        if decoded or rewritten:
            yield kind, start, end


def _credentials(text: str) -> list[Span]:
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [Span("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [Span("access", *m.span(), True) for m in _ACCESS.finditer(text)]
    return found + [Span("hex", *m.span(), True) for m in _HEX.finditer(text)]


def _unwrapped(text: str):
    """Each further layer of ``text``, with the way back: span in it -> (start, end, whether it was decoded)."""
    yield from _decompressed(text)
    nested = [(*m.span(), m[0][0]) for m in _NESTED.finditer(text)]
    if nested:
        yield _rewritten(text, nested)
        return
    if "%" in text:
        pieces = [(*m.span(), chr(int(m[0][1:], 16))) for m in _PERCENT.finditer(text)]
        if pieces:
            yield _rewritten(text, pieces)
    if "\\" in text or "&#" in text:
        pieces = [(*m.span(), char) for m in _ESCAPE.finditer(text) if (char := _escaped_char(m[0])) is not None]
        if pieces:
            yield _rewritten(text, pieces)
    for _, unwrapped, way in _base64_passages(text):
        yield unwrapped, way
    wraps = _wraps(text)
    if wraps:
        joined = Layer(text, wraps)
        for (start, end), unwrapped, way in _base64_passages(joined.text):
            first, last = joined.source_span(start, end)
            if last - first > end - start:
                yield unwrapped, lambda start, end, way=way: (*joined.source_span(*way(start, end)[:2]), True)


def _base64_passages(text: str):
    """Place of every passage that may be base64, what it reads as, and the way back."""
    for m in _BASE64.finditer(text):
        for first in range(m.start(), m.start() + 4):
            raw = _from_base64(text[first: m.end()])
            inner = raw.decode("latin-1")
            if _WORTHWHILE.search(inner):
                yield m.span(), inner, _into_base64(first, m.end(), len(raw))


def _wraps(text: str) -> list[tuple[int, int, str]]:
    """Line breaks, with the next line's indent, between two characters of base64."""
    wraps = []
    for m in _NEXT_LINE.finditer(text):
        start = m.start() - text.endswith("\r", 0, m.start())
        if start and text[start - 1] in _BASE64_SIGNS:
            wraps.append((start, m.end(), ""))
    return wraps


def _rewritten(text: str, pieces: list[tuple[int, int, str]]):
    layer = Layer(text, pieces)
    return layer.text, lambda start, end: (*layer.source_span(start, end), layer.rewrites(start, end))


def _into_base64(first: int, last: int, size: int):
    def back(start: int, end: int) -> tuple[int, int, bool]:
        # Three bytes are four characters; a cut group counts whole, and the last one with its padding.
        return first + start * 4 // 3, last if end == size else first - (-end * 4 // 3), True

    return back


def _into_whole(first: int, last: int):
    return lambda start, end: (first, last, True)


def _escaped_char(escape: str) -> str | None:
    if escape[0] == "&":
        return html.unescape(escape) or None
    if len(escape) == 2:
        return _SHORT_ESCAPES.get(escape[1], escape[1])
    code = int(escape[2:].strip("{}"), 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _from_base64(text: str) -> bytes:
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        body = body[:-1]
    return binascii.a2b_base64(body + "=" * (-len(body) % 4))


def _decompressed(text: str):
    """What each compressed passage of ``text`` unfolds to, with the way back.

    Data of more than ``AT_ONCE`` bytes comes in parts that overlap, so that memory stays bounded.
    """
    raw, done = None, 0
    for m in _COMPRESSED.finditer(text):
        first = m.start()
        if first < done:
            continue
        raw = memoryview(text.encode("latin-1", "replace")) if raw is None else raw
        used = 0
        for _, used in _unfolded(raw[first:], text[first]):
            pass
        if not used:
            continue
        done = first + used
        part, back = bytearray(), _into_whole(first, done)
        for out, _ in _unfolded(raw[first:done], text[first]):
            part += out
            if len(part) >= AT_ONCE:
                yield part.decode("latin-1"), back
                del part[:-OVERLAP]
        yield part.decode("latin-1"), back


def _unfolded(raw: memoryview, sign: str) -> Iterator[tuple[bytes, int]]:
    """Unfold the compressed data at the start of ``raw``, and any that follows it directly, piece by piece.

    With each piece comes how much of ``raw`` is known to be compressed data.
    Two bytes of any text can look like the start of zlib data, so that counts
    only once its checksum is right; the others count even if they are cut off.
    """
    used, rest = 0, raw
    while rest[:1] == sign.encode("latin-1"):
        tool, data = _TOOLS[sign](), rest
        while not tool.eof:
            try:
                out = tool.decompress(data, OVERLAP)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return
            data = getattr(tool, "unconsumed_tail", b"")
            if tool.eof:
                rest = tool.unused_data
                used = len(raw) - len(rest)
            elif not out and not data:
                return
            elif sign != "x":
                used = len(raw)
            yield out, used
