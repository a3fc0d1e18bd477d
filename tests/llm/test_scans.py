"""Secret and personal-data scans against their plain patterns on random texts, and disguises of any length."""

from __future__ import annotations

import base64
import random
import re

import pytest

from panelkit.llm.personal_data import find_personal_data
from panelkit.llm.secrets import find_secrets
from panelkit.llm.spans import replaced


def _luhn(digits: str) -> bool:
    total = sum(int(d) * (1 + i % 2) - 9 * (i % 2 and int(d) > 4) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def _plain(text: str, patterns: dict) -> list[tuple]:
    return sorted((kind, *m.span()) for kind, (pattern, holds) in patterns.items() for m in re.finditer(pattern, text) if holds(m))


@pytest.mark.parametrize("find, patterns, parts", [
    (find_personal_data, PERSONAL, ["@", "@", ".", ".", "1", "25", "255", "300", "4111", "1111", "+", "+4", "-", " ", "(", ")", "a", "Bc", "é", "%", ",", "0"]),
    (find_secrets, SECRET, ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", "'", '"', "abcdef12", "0123456789", "AKIA", "ABCDEFGH12", "/", ".", "é", "x"]),
])
def test_plain_spans_equal_the_plain_patterns(find, patterns, parts):
    rng = random.Random(11)
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randrange(0, 30)))
        assert sorted((s.kind, s.start, s.end) for s in find(text) if s.plain) == _plain(text, patterns), text


@pytest.mark.parametrize("width", [5, 16, 20, 48, 56, 60, 64, 76])
@pytest.mark.parametrize("newline", ["\n", "\r\n", "\n    ", "\n> "])
def test_secrets_in_base64_of_any_width(width, newline):
    # Made up for the test.
    encoded = base64.b64encode(b"user = somebody, password = made-up-for-this-test-1, and so on, and on").decode()
    text = f"Key:{newline}" + newline.join(encoded[i: i + width] for i in range(0, len(encoded), width)) + "\nEnd."
    hidden = replaced(text, find_secrets(text))
    assert "[assign]" in hidden and len(hidden) < len(text) - 20


def test_lines_of_prose_are_not_joined():
    assert find_secrets("the password: is\nnotwrittenhere\nat all") == []


@pytest.mark.parametrize("dots", [1, 8, 9, 40])
def test_spoken_addresses_with_any_number_of_dots(dots):
    # Made up for the test.
    text = "write to jane at mail" + " dot sub" * dots + " dot example today"
    assert replaced(text, find_personal_data(text)) == "write to [email] today"
