"""High-recall PII candidate generation, and feature extraction for the classifier."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator

from footwatch.llm.pii.rules import KINDS, Span, iban_remainder, is_ipv4, luhn_remainder

# Texts that do not match this pattern produce no rule matches or candidates and can be skipped.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({<]at[\])}>]| dot "

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number or token.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail reach write",
    "ip": "address client host ip ipv6 server",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell dial fax mobile phone tel telefon telephone teléfono téléphone",
    "ssn": "security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto",
    "secret": "api apikey auth bearer credential key passwd password secret token",
}
NON_PII_KEYWORDS = (
    "build checksum code commit date doi hash id invoice isbn item md5 model order page part "
    "population price ref revision serial sha sha256 sku ticket timestamp total tracking version"
)
CONTEXT_CHARS = 32

_MAX_DIGIT_GROUPS = 7
_NUMBERS = re.compile(r"[0-9]+(?:[ ().\-/]{1,2}[0-9]+)*")
_DIGITS = re.compile("[0-9]+")
_AT = r"(?:@| @ | ?[\[({<]at[\])}>] ?| at )"
_DOT = r"(?:\.| ?[\[({<]dot[\])}>] ?| dot )"
_LOOSE_AT = re.compile(r"@|[\[({<]at[\])}>]| dot ", re.IGNORECASE)
_PATTERNS = {
    "email": rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{2,63}}){{1,5}}",
    "ip": r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    "secret": r"(?<![\w+-])(?=[A-Za-z_+-]*[0-9])[A-Za-z0-9_+-]{20,}={0,2}",
}
_CANDIDATE_REGEXES = {kind: re.compile(pattern) for kind, pattern in _PATTERNS.items()}
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}")
_YEAR = r"(?:19|20)\d\d"
_DATE = re.compile(
    rf"{_YEAR}[./-](?:\d\d?[./-]\d\d?|{_YEAR})\b|\d\d?[./-]\d\d?[./-]\d{{4}}"
)
_NORTH_AMERICAN_PHONE = re.compile(
    r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_SECRET_KEY_PREFIX = re.compile(r"AKIA|AIza|gh[pousr]_|[ps]k[_-]|xox[abp]-")
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and most are false positives."""
    for kind, regex in _CANDIDATE_REGEXES.items():
        if kind != "email" or _LOOSE_AT.search(text):
            yield from (Span(kind, *match.span()) for match in regex.finditer(text))
    for number_match in _NUMBERS.finditer(text):
        digit_groups = [
            match.span() for match in _DIGITS.finditer(text, *number_match.span())
        ]
        for index, (start, _) in enumerate(digit_groups):
            num_digits = 0
            for group_start, end in digit_groups[index : index + _MAX_DIGIT_GROUPS]:
                num_digits += end - group_start
                yield from _numeric_candidates(text, start, end, num_digits)


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: one-hot kind, format features and context features."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(span.kind, value),
        *_context_features(span.kind, before, after),
    ]


def _numeric_candidates(
    text: str, start: int, end: int, num_digits: int
) -> Iterator[Span]:
    if 7 <= num_digits <= 15:
        yield Span("phone", start - (start > 0 and text[start - 1] in "+("), end)
    if 13 <= num_digits <= 19:
        yield Span("card", start, end)
    if num_digits == 9:
        yield Span("ssn", start, end)
    if 4 <= num_digits <= 12 and is_ipv4(text[start:end]):
        yield Span("ip", start, end)


def _format_features(kind: str, value: str) -> list[float]:
    digit_groups = _DIGITS.findall(value) or [""]
    group_lengths = [len(group) for group in digit_groups]
    char_counts = Counter(value)
    return [
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digit_groups[0][:1] or -1),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        *(char_counts[char] for char in " .-/:+@"),
        sum(map(char_counts.__contains__, "[({<")),
        char_counts["("] == char_counts[")"],
        -sum(n / len(value) * math.log2(n / len(value)) for n in char_counts.values()),
        _DATE.search(value) is not None,
        _is_well_formed(kind, value, "".join(digit_groups)),
    ]


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    """Return whether a value passes the checksum or format check for its kind."""
    if kind == "card":
        format_match = re.fullmatch(
            r"[3-6]\d{3}([ -]?)\d{4,6}(?:\1\d{3,5}){1,3}", value
        )
        return format_match is not None and luhn_remainder(digits) == 0
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ip":
        try:
            return ipaddress.ip_address(value) is not None
        except ValueError:
            return False
    if kind == "email":
        return " at " not in value.lower() or " dot " in value.lower()
    if kind == "secret":
        return _SECRET_KEY_PREFIX.match(value) is not None
    return (_SSN if kind == "ssn" else _NORTH_AMERICAN_PHONE).fullmatch(
        value
    ) is not None


def _context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = re.findall(r"[^\W_]+", before.lower())[::-1]

    def keyword_proximity(keywords: frozenset[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in keywords
            ),
            0,
        )

    def boundary_features(context: str) -> list[bool]:
        first, second = context[:1], context[1:2]
        return [
            first.isalnum(),
            second.isdigit() and first == " ",
            second.isalnum() and first in "./-",
            first in ("'", '"'),
            first in ("+", "(", ")") or second in ("(", ")"),
        ]

    return [
        keyword_proximity(_CONTEXT_KEYWORD_SETS[kind]),
        keyword_proximity(_NON_PII_KEYWORD_SET),
        before.rstrip(" '\"").endswith(("=", ":")),
        before.rstrip().endswith(("$", "€", "£", "#")),
        *boundary_features(before[::-1]),
        *boundary_features(after),
    ]
