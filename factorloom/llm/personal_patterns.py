"""Detect personal data (PII) with regular expressions and validation checks, without a model.

Matches are leftmost and do not overlap within a PII type. A match that fails validation is
discarded without retrying a shorter one. Every search runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

Span = tuple[int, int]

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Never start a match inside a digit run: retrying every position of a long run would be quadratic.
_IP_ADDRESS_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching ``@`` and a dotted domain, then scanning for the local part."""
    last_end = 0
    for domain_match in _DOMAIN_PATTERN.finditer(text):
        at_index = domain_match.start()
        lower_bound = max(last_end, text.rfind("@", 0, at_index))
        start = lower_bound + len(
            text[lower_bound:at_index].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < at_index:
            last_end = domain_match.end()
            yield start, last_end


def ip_addresses(text: str) -> Iterator[Span]:
    """Yield spans of IPv4 addresses: four dot-separated numbers, each at most 255."""
    for match in _IP_ADDRESS_PATTERN.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield match.span()


def card_numbers(text: str) -> Iterator[Span]:
    """Yield spans of 16 to 19 Luhn-valid digits, allowing single spaces or hyphens between them."""
    for match in _DIGIT_GROUPS_PATTERN.finditer(text):
        if 16 <= len(number := _extract_digits(match[0])) <= 19 and passes_luhn(number):
            yield match.span()


def phone_numbers(text: str) -> Iterator[Span]:
    """Yield spans of ``+`` and 8 to 15 digits, allowing spaces, parentheses, dots and hyphens."""
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield match.span()


def passes_luhn(number: str) -> bool:
    """Return whether a string of digits has a valid Luhn (mod 10) checksum."""
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(number)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PATTERNS = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}
