"""Rule-based detection of PII in standard formats, using regexes and check digits."""

import re
from collections.abc import Callable
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "birthdate", "address", "name")

# Each digit's contribution to the Luhn sum in a doubled position (every second from the right).
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def luhn_sum(digits: str) -> int:
    undoubled, doubled = digits[::-2], digits[-2::-2]
    return sum(map(int, undoubled)) + sum(LUHN_DOUBLED[int(digit)] for digit in doubled)


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return (
        13 <= len(digits := _extract_digits(match)) <= 19 and luhn_sum(digits) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


_NUMERIC_PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_RE = re.compile(r"[A-Za-z0-9._%+-]+")


def _find_email_spans(text: str) -> list[Span]:
    """Find emails by scanning backwards from each domain, in linear time even on very long words."""
    spans = []
    last_end = 0
    reversed_text = text[::-1] if "@" in text else ""
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        if local_part := _EMAIL_LOCAL_PART_RE.match(
            reversed_text, len(text) - domain.start(), len(text) - last_end
        ):
            last_end = domain.end()
            spans.append(Span("email", len(text) - local_part.end(), last_end))
    return spans


def find_pattern_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, in that order.

    Each kind is matched independently, left to right and without overlap. A match that fails
    validation is dropped, not retried: IP octets must be at most 255, cards need 13 to 19 digits
    and a valid Luhn checksum, and phone numbers need 9 to 15 digits.
    """
    return _find_email_spans(text) + [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _NUMERIC_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
