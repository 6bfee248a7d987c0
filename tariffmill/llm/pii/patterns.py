"""Pattern-based PII detection for standard formats. Matching per kind is leftmost, non-overlapping and linear-time."""

import re
import string
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_PATTERNS = {
    # The lookbehind prevents retrying the match at every position in a long run of digits.
    "ip": re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_AT_SIGN_PATTERN = re.compile(r"(@|\bat\b).", re.IGNORECASE)
_DOT_PATTERN = re.compile(r"(\.|\bdot\b).", re.IGNORECASE)
_HEX_PATTERN = re.compile(r"[0-9][a-f]|[a-f][0-9]", re.IGNORECASE)
_WORD_PATTERN = re.compile(r"\S+")
# Maximum whitespace-separated groups in one number, e.g. +33 1 23 45 67 89.
_MAX_GROUPS = 6
_KINDS_BY_STRICTNESS = ("ip", "card", "phone", "email")


class Span(NamedTuple):
    """A labelled text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the matches of all kinds that pass validation. Invalid matches are dropped without trying shorter ones."""
    spans = list(_find_email_spans(text))
    if first_digits := _DIGITS_PATTERN.search(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text, max(first_digits.start() - 1, 0))
            spans += [
                Span(kind, *match.span())
                for match in matches
                if is_plausible(kind, match[0])
            ]
    return spans


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` is plausible for ``kind``, regardless of formatting. Custom kinds always pass."""
    digit_groups = _DIGITS_PATTERN.findall(value)
    digits = "".join(digit_groups)
    match kind:
        case "email":
            return bool(
                (at_match := _AT_SIGN_PATTERN.search(value))
                and _DOT_PATTERN.search(value, at_match.end())
            )
        case "ip":
            return len(digit_groups) == 4 and all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_groups
            )
        case "card":
            return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 10 <= len(digits) <= 15
    return True


def extract_plausible_spans(text: str, span: Span) -> list[Span]:
    """Return ``span`` trimmed of whitespace if it is valid, otherwise split it into adjacent valid spans.

    The split must cover every word and include a span of the original kind, or the result is empty.
    """
    words = [word.span() for word in _WORD_PATTERN.finditer(text, span.start, span.end)]
    if words and _is_valid_span(
        text, trimmed := Span(span.kind, words[0][0], words[-1][1])
    ):
        return [trimmed]

    # Maps the start index of each parseable suffix of words to its first span and the index of the next word.
    suffix_parses: dict[int, tuple[Span, int] | None] = {len(words): None}
    for start in reversed(range(len(words))):
        stops = filter(
            suffix_parses.__contains__, range(start + 1, start + _MAX_GROUPS + 1)
        )
        for kind, stop in product(_KINDS_BY_STRICTNESS, stops):
            subspan = Span(kind, words[start][0], words[stop - 1][1])
            if _is_valid_span(text, subspan):
                suffix_parses[start] = subspan, stop
                break

    subspans, word_index = [], 0
    while suffix_parses.get(word_index):
        subspan, word_index = suffix_parses[word_index]
        subspans.append(subspan)
    return subspans if any(subspan.kind == span.kind for subspan in subspans) else []


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum of ``digits`` modulo 10, which is 0 if the final check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _is_valid_span(text: str, span: Span) -> bool:
    """Return whether ``span`` is plausible and, if numeric, not part of a hexadecimal string such as a checksum."""
    if span.kind in _NUMERIC_PATTERNS and _HEX_PATTERN.search(
        text, max(span.start - 1, 0), span.end + 1
    ):
        return False
    return is_plausible(span.kind, text[span.start : span.end])


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the mailbox. This avoids testing every word as a mailbox."""
    previous_end = 0
    for domain in _AT_DOMAIN_PATTERN.finditer(text):
        min_start = max(previous_end, text.rfind("@", previous_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, previous_end := domain.end())
