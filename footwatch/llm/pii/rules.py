"""Base rules for PII in standard formats. Matches are redacted regardless of the model's score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

# Patterns for the base kinds. The lookbehinds only skip start positions that are certain to fail
# again, which keeps the search linear on long runs of letters or digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text range in code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start.

    Matches of the same kind do not overlap. An invalid match is dropped without checking its
    substrings.
    """
    matches = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (match for match in _IP.finditer(text) if is_ipv4(match[0])),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(extract_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in BASE_KINDS for match in matches[kind]]


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_ipv4(value: str) -> bool:
    """Return whether the value is four dot-separated integers from 0 to 255."""
    octets = [octet.lstrip("0") or octet[:1] for octet in value.split(".")]
    return len(octets) == 4 and all(
        o.isdecimal() and len(o) < 4 and int(o) < 256 for o in octets
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(value: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_card_number(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()
