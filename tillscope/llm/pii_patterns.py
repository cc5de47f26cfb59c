"""Regex patterns for PII in standard formats, and validators that filter out false positives."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_NUMBER_PATTERNS = {
    # Anchoring at a number's first digit gives the same matches and avoids quadratic time on long numbers.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")
_AT, _DOT = (
    rf"[ (\[]{{0,2}}+(?:{sign}\b)[ )\]]{{0,2}}+" for sign in ("@|at", r"\.|dot")
)
_OBFUSCATED_EMAIL = re.compile(
    rf"[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE
)


class Span(NamedTuple):
    """A PII span with offsets in code points. `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation. Different kinds may overlap."""
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern in _NUMBER_PATTERNS.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(kind, match[0])
            ]
    return sort_spans(spans)


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and scan back for its local part. Unlike a forward search, this takes linear time."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def is_valid(kind: str, value: str) -> bool:
    """Return whether `value` is valid for the given PII kind, allowing non-standard separators."""
    if kind == "email":
        return bool(_OBFUSCATED_EMAIL.fullmatch(value))
    parts = re.findall("[0-9]+", value)
    if kind == "ip":
        return len(parts) == 4 and all(
            int(part.lstrip("0")[:4] or 0) <= 255 for part in parts
        )
    number = "".join(parts)
    return (
        9 <= len(number) <= 15
        if kind == "phone"
        else 12 <= len(number) <= 19 and _passes_luhn(number)
    )


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0
