"""Finding personal data in one text by its form."""

from __future__ import annotations

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Stretches that can hold an address, card or phone number; most text has none.
_NUMERIC = re.compile(r"\+?[0-9][ ().0-9+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with what stands around it; no other character is looked at twice."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _accepts(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in found.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = "".join(_DIGITS.findall(found))
    return 16 <= len(digits) <= 19 and _passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by kind and then by place.

    Within a kind, matches are taken from left to right without overlap; one
    that fails its test (parts of an address over 255, number of digits, check
    digit) is left out and not tried again in another form.
    """
    spans = [("email", *span) for span in _emails(text)]
    stretches = [m.span() for m in _NUMERIC.finditer(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for start, end in stretches:
            for m in pattern.finditer(text, start, end):
                if _accepts(kind, m[0]):
                    spans.append((kind, *m.span()))
    return spans
