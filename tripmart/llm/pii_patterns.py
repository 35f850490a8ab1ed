"""Regex-based detection of PII in standard formats, in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT_PATTERN = re.compile(r"[0-9]")
# The lookbehind is only an optimization: it avoids retrying from every digit of a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return valid matches ordered by kind, then start. Matches of different kinds may overlap."""
    return [span for span, is_valid in find_pattern_matches(text) if is_valid]


def find_pattern_matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield ``(span, is_valid)`` for each kind's leftmost matches with the required digit count.

    An invalid match resembles PII but fails its checksum or has an out-of-range IP octet.
    """
    yield from ((span, True) for span in _find_emails(text))
    if not _DIGIT_PATTERN.search(text):
        return
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        yield Span("ip", *match.span()), all(
            (len(octet), octet) <= (3, "255") for octet in octets
        )
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := _DIGIT_PATTERN.findall(match[0])) <= 19:
            yield Span("card", *match.span()), _passes_luhn(digits)
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15:
            yield Span("phone", *match.span()), True


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching each domain and scanning backwards for the local part."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _passes_luhn(digits: list[str]) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
