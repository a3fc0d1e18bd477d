"""Personal data in texts, also where it is disguised.

Identifiers are looked for in the text as it stands and once more after
rewriting disguises: look-alike letters and digits become plain ones,
spelled-out digits become figures, and "at" and "dot" become the signs they
stand for.  Every rewrite remembers where it came from, so that whatever is
found is marked in the original text.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame

from panelkit.llm.spans import Layer, Span, added, with_spans

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Numbers lie in stretches of digits, signs and spaces; the first character of each is a digit or a plus.
_FIGURES = re.compile(r"[0-9+][\x20().+0-9-]+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and characters that do not show.
_LOOKALIKES = dict(zip("АВЕКМНОРСТУХасеорхуіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν", "ABEKMHOPCTYXaceopxyijsdgABEZHIKMNOPTYXoav"))
_HIDDEN = "­​‌‍⁠﻿"
# Full-width forms, superscript, circled, mathematical and non-Latin digits are read by their compatibility form.
_UNUSUAL = re.compile(f"[{''.join(_LOOKALIKES)}{_HIDDEN}²³¹٠-٩۰-۹०-९"
                      "⁰-₉①-⑨‐-―․！-～\U0001d400-\U0001d7ff]")
_DASHES = dict.fromkeys("‐‑‒–—―", "-")

# Digits as words, in English, German, French and Spanish.
_SPELLED = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_DIGIT_WORD = re.compile(rf"[\x20\n\t(,:+-](?:{'|'.join(sorted(_SPELLED, key=len, reverse=True))})\b")
_PLUS = re.compile(r"\bplus[\x20-]+(?=[0-9])", re.IGNORECASE)

_SIGN = re.compile(r"[\[({<]\x20?(at|dot|ät|punkt|arroba|punto|arobase|point)\x20?[\])}>]", re.IGNORECASE)
_DOTS = {"dot", "punkt", "punto", "point"}
# Bare words count as signs only together, name at host dot end, but for a dot that follows a written @ or parts figures.
_SPOKEN = re.compile(r"(?:(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(\x20at\x20)|@)[A-Za-z0-9-]{1,63}(?:(?:\x20dot\x20|\.)[A-Za-z0-9-]{1,63})*"
                     r"\x20dot\x20[A-Za-z]{2,24}(?![A-Za-z0-9])", re.IGNORECASE)
_SPOKEN_DOT = re.compile(r"\x20dot\x20", re.IGNORECASE)
_DOT_IN_FIGURES = re.compile(r"(?<=[0-9])\x20dot\x20(?=[0-9])", re.IGNORECASE)


def find_personal_data(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers in ``text``, by kind and then position.

    ``plain`` spans follow the plain patterns on the text as it stands; the
    others appear once disguises are undone and may overlap a plain span that they reach beyond.
    """
    found = _identifiers(text)
    layers = _undisguised(text)
    if layers:
        more = []
        for kind, start, end, _ in _identifiers(layers[-1].text):
            rewritten = False
            for layer in reversed(layers):
                rewritten |= layer.rewrites(start, end)
                start, end = layer.source_span(start, end)
            if rewritten:
                more.append(Span(kind, start, end, False))
        found = added(found, more)
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start, s.end))


def mark_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` to every row of ``docs``; see :func:`find_personal_data`.

    A null or empty text has no spans.  Other columns are kept, but for one named ``spans``.
    """
    return with_spans(docs, find_personal_data, text)


def _identifiers(text: str) -> list[Span]:
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(Span("email", start, done, True))
        at = text.find("@", max(at + 1, done))
    for figures in _FIGURES.finditer(text):
        first, last = figures.span()
        if last - first < 7:
            continue
        for m in _IP.finditer(text, first, last):
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
                found.append(Span("ip", *m.span(), True))
        for m in _CARD.finditer(text, first, last):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span("card", *m.span(), True))
        for m in _PHONE.finditer(text, first, last):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(Span("phone", *m.span(), True))
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _undisguised(text: str) -> list[Layer]:
    """The rewrites that apply, each on top of the one before."""
    layers: list[Layer] = []

    def rewrite(pieces: list[tuple[int, int, str]]) -> str:
        if pieces:
            layers.append(Layer(current, pieces))
            return layers[-1].text
        return current

    current = text
    if not text.isascii():
        current = rewrite([(m.start(), m.end(), _plain(m[0])) for m in _UNUSUAL.finditer(text)])
    current = rewrite(_spelled_numbers(current))
    current = rewrite([(m.start(), m.end(), "+") for m in _PLUS.finditer(current)])
    # A space on either side of a bracketed sign belongs to the disguise.
    current = rewrite([(m.start() - (current[m.start() - 1: m.start()] == " "), m.end() + (current[m.end(): m.end() + 1] == " "),
                        "." if m[1].lower() in _DOTS else "@") for m in _SIGN.finditer(current)])
    if " dot " in current or " DOT " in current or " Dot " in current:
        pieces = {(*d.span(), ".") for d in _DOT_IN_FIGURES.finditer(current)}
        for m in _SPOKEN.finditer(current):
            if m[1]:
                pieces.add((*m.span(1), "@"))
            pieces |= {(*d.span(), ".") for d in _SPOKEN_DOT.finditer(current, max(m.start(), m.end(1)), m.end())}
        rewrite(sorted(pieces))
    return layers


def _spelled_numbers(text: str) -> list[tuple[int, int, str]]:
    """Pieces for every run of three or more digit words that only a space, comma or hyphen or two part."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    pieces: list[tuple[int, int, str]] = []
    run: list[tuple[int, int, str]] = []
    for m in _DIGIT_WORD.finditer(" " + lowered):
        start, end = m.start(), m.end() - 1
        if run and (start - run[-1][1] > 2 or text[run[-1][1]: start].strip(" ,-")):
            pieces += run if len(run) > 2 else []
            run = []
        run.append((start, end, _SPELLED[lowered[start:end]]))
    return pieces + (run if len(run) > 2 else [])


def _plain(char: str) -> str:
    if char in _HIDDEN:
        return ""
    if char in _LOOKALIKES or char in _DASHES:
        return _LOOKALIKES.get(char) or _DASHES[char]
    digit = unicodedata.digit(char, None)
    return unicodedata.normalize("NFKC", char) if digit is None else str(digit)
