"""Detect personal data in standard formats using regex patterns and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, grouped by kind."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _KINDS.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _is_email(match: str) -> bool:
    return "@" in match


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


# Maps each kind to (required character, regex, validator). The email and ip suffixes are optional so that a long
# run without one is consumed in a single match, instead of being rescanned from every character.
_KINDS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (".", re.compile(r"[0-9][0-9]*(?:(?:\.[0-9]+){3})?"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_KINDS)
