"""Detect PII in standard formats using regex patterns and validators."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A labelled range of code points in a text, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if "0" <= character <= "9"]


def luhn_remainder(digits: list[int]) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10


def is_dotted_quad(found: str) -> bool:
    octets = re.findall("[0-9]+", found)
    return len(octets) == 4 and all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets
    )


def is_card(found: str) -> bool:
    digits = extract_digits(found)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


# Group 1 captures the candidate. The second alternative consumes a run that failed to match: every later
# start position in it would also fail, and trying them all would take quadratic time.
_PATTERNS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+"), is_dotted_quad),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])+)"), is_card),
    "phone": (
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}

# A text must contain at least one of these characters for any pattern to match.
_PREFILTER_CHARS = "@0123456789"


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, ordered by kind and then by start.

    A match that fails validation is discarded entirely; its substrings are not retried.
    """
    if not any(character in text for character in _PREFILTER_CHARS):
        return []
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]
