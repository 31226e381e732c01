"""Linear-time PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of a text, measured in code points."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """Finds the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``.

    ``hint`` is a cheap RE2 prefilter that must match every text containing an entity. ``spelling`` normalises
    a match to its canonical form, so that formatting variants are counted as one entity.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[str], bool] = bool
    spelling: Callable[[str], str] = str.lower

    def spans(self, text: str) -> Iterator[Span]:
        return (
            Span(self.kind, *match.span())
            for match in re.finditer(self.pattern, text)
            if self.is_valid(match[0])
        )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_ipv4(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    return (
        13 <= len(digits) <= 19
        and sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED))) % 10
        == 0
    )


# The optional email domain and the IP lookbehind do not affect the results. They avoid quadratic time by
# preventing the regex search from restarting at every character of a long non-matching run.
DETECTORS = (
    Detector(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        "@",
        lambda text: "@" in text,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        r"[0-9]\.[0-9]+\.[0-9]",
        _is_valid_ipv4,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        r"(?:[0-9][\x20-]?){13}",
        _is_valid_card_number,
        _extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
        _extract_digits,
    ),
)


def build_term_detector(terms: Sequence[str], kind: str = "protected") -> Detector:
    """Build a case-insensitive, whole-word detector for custom sensitive terms, such as names or diagnoses."""
    alternation = "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
    return Detector(kind, rf"(?i)(?<!\w)(?:{alternation})(?!\w)", f"(?i){alternation}")
