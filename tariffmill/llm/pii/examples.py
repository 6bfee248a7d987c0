"""Generate weakly labelled training examples from unlabelled text.

Pattern matches are labelled as is. Synthetic PII values are inserted between words, both in standard formats and in
formats the patterns miss, along with unlabelled hard negatives. Some values are inserted consecutively, as in a contact
list, so the model learns the boundaries between adjacent values.
"""

import string
from random import Random

from tariffmill.llm.pii.patterns import (
    PII_KINDS,
    Span,
    luhn_remainder,
    find_pattern_spans,
)
from tariffmill.llm.pii.tagger import Example

# Template placeholders: # is a digit, ^ is a letter and ~ is a word.
_MAILBOX_TEMPLATES = [
    "~",
    "~",
    "~.~",
    "^.~",
    "~.^.~",
    "~.##",
    "~_~",
    "~##",
    "~-~#",
    "~+~",
]
_AT_SIGNS = ["@", "@", "@", " [at] ", " (at) ", "[at]", "(at)"]
_DOTS = [".", " [dot] ", " (dot) ", "[dot]", "(dot)"]
_TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "io", "de", "fr", "es", "info"]
_PHONE_TEMPLATES = [
    "+# (###) ###-####",
    "+## ## #### ####",
    "+## ### ### ###",
    "+###########",
    "+#-###-###-####",
    "+##.#.##.##.##.##",
    "(###) ###-####",
    "(###) ### ####",
    "###-###-####",
    "###.###.####",
    "### ### ####",
    "#-###-###-####",
]
_HARD_NEGATIVE_TEMPLATES = [
    "#",
    "##",
    "####",
    "######",
    "#.##",
    "##,###.##",
    "#,###,###",
    "##%",
    "$###.##",
    "(####)",
    "[##]",
    "##-##",
    "+##",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "####-##-## ##:##",
    "####-####",
    "v#.##.#",
    "## ## ###",
    "@~",
    "~.~",
    "(~)",
    "[~]",
    "~_~(~)",
    "at ~.",
    "www.~.com",
    "https://~.org/~/####",
    "~=#f##a#c####e##b###",
    "| ### | ## |",
    "~-~",
    "ISBN ###-#-##-######-#",
]
_DELIMITER_PAIRS = [(" ", "")] * 5 + [
    (" ", "."),
    (" ", ","),
    (": ", ""),
    (" <", ">"),
    ("\n", ""),
]
_ENDING_TEMPLATES = ["", ".", " ~", " ~", " ~.", " ~ ~"]
_WORDS_PER_INSERT = 14
_EXTRA_INSERT_PROBABILITY = 0.2


def generate_weak_example(text: str, rng: Random) -> Example:
    """``text`` with invented values and look-alikes between its words, and all spans of personal data in it."""
    segments: list[tuple[str, str | None]] = []
    cursor = 0
    for kind, start, end in sorted(
        find_pattern_spans(text), key=lambda span: span.start
    ):
        if start >= cursor:
            segments += [
                *_insert_synthetic_values(text[cursor:start], rng),
                (text[start:end], kind),
            ]
            cursor = end
    kind = rng.choice(PII_KINDS)
    segments += [
        *_insert_synthetic_values(text[cursor:], rng),
        (" ", None),
        (generate_synthetic_value(kind, rng), kind),
    ]
    # If every example ended with a PII value, the model would learn to tag the last word.
    segments.append((_fill_template(rng.choice(_ENDING_TEMPLATES), rng), None))

    spans, offset = [], 0
    for segment, kind in segments:
        spans += [Span(kind, offset, offset + len(segment))] if kind else []
        offset += len(segment)
    return "".join(segment for segment, _ in segments), spans


def generate_synthetic_value(kind: str, rng: Random) -> str:
    """Generate a random value of ``kind``, one of ``PII_KINDS``, in a commonly used format."""
    if kind == "email":
        at_sign = rng.choice(_AT_SIGNS)
        domain_labels = [
            _fill_template(rng.choice(["~", "~", "~#", "~-~"]), rng)
            for _ in range(rng.choice([1, 1, 2]))
        ]
        domain = ("." if at_sign == "@" else rng.choice(_DOTS)).join(
            [*domain_labels, rng.choice(_TOP_LEVEL_DOMAINS)]
        )
        return _fill_template(rng.choice(_MAILBOX_TEMPLATES), rng) + at_sign + domain
    if kind == "ip":
        octets = (str(rng.randrange(rng.choice([10, 100, 256, 256]))) for _ in range(4))
        return rng.choice([".", ".", "[.]"]).join(octets)
    if kind == "card":
        digits = _fill_template("#" * rng.choice([13, 14, 15, 15, 15, 18]), rng)
        digits += str(-luhn_remainder(digits + "0") % 10)
        return rng.choice(["", "", " ", "-", "."]).join(
            digits[i : i + 4] for i in range(0, len(digits), 4)
        )
    return _fill_template(rng.choice(_PHONE_TEMPLATES), rng)


def generate_synthetic_text(num_words: int, rng: Random) -> str:
    """Generate random words to supplement a corpus that is too small to learn non-PII text from."""
    return _fill_template(
        " ".join(rng.choices(["~", "~", "~", "~", "~", "~,", "~."], k=num_words)), rng
    )


def _insert_synthetic_values(text: str, rng: Random) -> list[tuple[str, str | None]]:
    first_word, *remaining_words = text.split(" ")
    segments: list[tuple[str, str | None]] = [(first_word, None)]
    for word in remaining_words:
        insert_probability = 1 / _WORDS_PER_INSERT
        while rng.random() < insert_probability:
            insert_probability = _EXTRA_INSERT_PROBABILITY
            kind = rng.choice([*PII_KINDS, "email", None, None, None, None, None])
            value = (
                generate_synthetic_value(kind, rng)
                if kind
                else _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
            )
            prefix, suffix = rng.choice(_DELIMITER_PAIRS)
            segments += [(prefix, None), (value, kind), (suffix, None)]
        segments.append((f" {word}", None))
    return segments


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "^":
            return rng.choice(string.ascii_lowercase)
        if char == "~":
            return "".join(
                rng.choices(string.ascii_lowercase + "aeiou" * 2, k=rng.randint(2, 9))
            )
        return rng.choice(string.digits) if char == "#" else char

    return "".join(map(expand_placeholder, template))
