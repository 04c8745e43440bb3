"""Regex-based PII detection, plus synthetic training values that cover formats the patterns miss."""

import re
import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "secret")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_CANDIDATE = re.compile(r"[+0-9][\x20().0-9+-]{6,}")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT_COUNTS = {"card": range(14, 20), "phone": range(10, 16)}
_ASSIGNED_SECRET = re.compile(
    r"""(?:key|token|secret|password) ?[:=] ?["']?([A-Za-z0-9_/+-]{20,})"""
)

# Template placeholders: # is a digit, ~ a word, ^ an integer from 0 to 255, % a hex digit, * a letter or digit.
_SYNTHETIC_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~_~##@~.~.net",
        "~+~@~-~.de",
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
    ),
    "ip": ("^.^.^.^",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
    "secret": ("%" * 32, "%" * 40, "*" * 32),
    None: (
        "#",
        "##",
        "19##",
        "20##-0#-1#",
        "#.#",
        "#.##.#",
        "##:##",
        "##,###",
        "$##.##",
        "(###)",
        "~#",
        "@~",
        "#####",
    ),
}


class Span(NamedTuple):
    """A PII kind and its half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        return self.start, PII_KINDS.index(self.kind), self.end


def validated_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers.

    Each kind is matched left to right without overlap. If a match fails validation, its substrings are not
    retried. Runtime is linear in the length of the text.
    """
    spans = (
        span
        for span in _iter_pattern_matches(text)
        if span.kind != "card" or _passes_luhn(text[span.start : span.end])
    )
    return sorted(spans, key=Span.order)


def weak_labels(text: str) -> list[Span]:
    """Return non-overlapping training labels from pattern matches (no Luhn check) and credential assignments."""
    secrets = [
        Span("secret", *match.span(1)) for match in _ASSIGNED_SECRET.finditer(text)
    ]
    labels = []
    for span in sorted(
        [*secrets, *_iter_pattern_matches(text)],
        key=lambda span: (span.start, -span.end),
    ):
        if not labels or span.start >= labels[-1].end:
            labels.append(span)
    return labels


def generate_synthetic_value(rng: Random, words: list[str]) -> tuple[str | None, str]:
    """Generate a random (kind, value) pair. The kind is ``None`` for a hard negative, such as a date or a price."""
    placeholder_values = {
        "#": string.digits,
        "~": words,
        "^": range(256),
        "%": string.hexdigits[:16],
        "*": string.ascii_letters + string.digits,
    }
    kind = rng.choice([*_SYNTHETIC_TEMPLATES, None])
    return kind, "".join(
        str(rng.choice(placeholder_values.get(char, char)))
        for char in rng.choice(_SYNTHETIC_TEMPLATES[kind])
    )


def _iter_pattern_matches(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else start
    for candidate in _NUMERIC_CANDIDATE.finditer(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text, *candidate.span())
            yield from (
                Span(kind, *match.span())
                for match in matches
                if _is_in_range(kind, match[0])
            )


def _is_in_range(kind: str, number: str) -> bool:
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in number.split(".")
        )
    return sum(map(str.isdigit, number)) in _DIGIT_COUNTS[kind]


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
