"""Rule-based detection of PII and other candidate identifiers.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Documented formats of cloud access key ids and code-hosting tokens.
_ACCESS_KEY = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}")
_HEXADECIMAL = re.compile(r"(?=[0-9]*+[a-f])[0-9a-f]{16,}", re.IGNORECASE)
_MIN_ENTROPY_BITS_PER_DIGIT = 3.25

_CANDIDATE = re.compile(
    rf"""(?<![\w@.+/-]) (?:
        \(? [0-9]++ (?: [ ().-]{{1,2}} [0-9]++ (?![\w@]) )++            # a number in groups
      | (?= [A-Za-z_.+/-]*+ [0-9@] | {_ACCESS_KEY.pattern} )
        [A-Za-z0-9]++ (?: [_@.+/-] [A-Za-z0-9]++ )*+                    # a word with a digit or @
    )""",
    re.VERBOSE,
)
_MIN_CANDIDATE_LENGTH = 6

RULE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

Span = tuple[str, int, int]


def may_contain_identifiers(text: bytes) -> bool:
    """Cheaply prefilter text for rule or candidate matches, with no false negatives."""
    return any(marker in text for marker in (*b"0123456789@", b"AKIA", b"ASIA", b"_"))


def find_rule_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each match, ordered by ``RULE_KINDS``, then by position.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped, and its substrings are not retried.
    """
    matches = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (match for match in _IP.finditer(text) if _is_ip(match[0])),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [(kind, *match.span()) for kind in RULE_KINDS for match in matches[kind]]


def find_candidate_spans(
    text: str, excluded_spans: list[Span]
) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for candidate identifiers that do not overlap ``excluded_spans``."""
    excluded_mask = bytearray(len(text))
    for _, start, end in excluded_spans:
        excluded_mask[start:end] = b"\x01" * (end - start)
    spans = (match.span() for match in _CANDIDATE.finditer(text))
    return [
        (start, end)
        for start, end in spans
        if end - start >= _MIN_CANDIDATE_LENGTH
        and excluded_mask.find(1, start, end) < 0
    ]


def is_likely_secret(value: str) -> bool:
    """Return whether the value matches an access key format or is a long, high-entropy hex string."""
    if _HEXADECIMAL.fullmatch(value):
        probabilities = (count / len(value) for count in Counter(value).values())
        return (
            -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS_PER_DIGIT
        )
    return bool(_ACCESS_KEY.fullmatch(value))


def classify_shape(value: str) -> str:
    """Classify a value as an address, code or number. A context applies to only one shape."""
    if "@" in value:
        return "address"
    return "code" if any(map(str.isalpha, value)) else "number"


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches that start at a token boundary or directly after the previous match."""
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_BOUNDARY.search(text, end):
        yield match
        end = match.end()


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(digits: list[int]) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
