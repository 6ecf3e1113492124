"""Regex-based detection of PII in standard formats. Every scan runs in linear time."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret", "name", "address", "national_id")

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_RE = re.compile(_EMAIL_PATTERN)
# A match can only start where a run of local-part characters begins. The lookbehind avoids rescanning long runs.
_EMAIL_AT_BOUNDARY_RE = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN)
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Each digit's contribution to the Luhn sum when in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``kind`` is an index into ``KINDS`` and breaks ties when sorting."""

    start: int
    kind: int
    end: int


def luhn_sum(digits: str) -> int:
    return sum(map(int, digits[::-2])) + sum(
        LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2]
    )


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    matches_by_kind = (
        _find_emails(text),
        (
            match
            for match in _IP_RE.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (match for match in _CARD_RE.finditer(text) if _is_card_number(_digits(match))),
        (
            match
            for match in _PHONE_RE.finditer(text)
            if 10 <= len(_digits(match)) <= 15
        ),
    )
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    end, last_at = 0, text.rfind("@")
    while end < last_at and (
        match := _EMAIL_RE.match(text, end) or _EMAIL_AT_BOUNDARY_RE.search(text, end)
    ):
        yield match
        end = match.end()


def _digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card_number(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
