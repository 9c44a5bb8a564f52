"""Extract known-format PII and candidate identifiers from a single text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh64_digest

KNOWN_KINDS = ("email", "ip", "card", "phone")
CREDENTIAL = "credential"
UNKNOWN = "unknown"
HARMLESS = "harmless"

# Known PII formats. To avoid rescanning long runs from every position, the email pattern also
# consumes a bare local part, and the IP pattern only matches at the start of a run of digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers: tokens containing a digit, `@` or `_`, or groups of digits.
_CANDIDATE_CHARACTER = re.compile(rb"[0-9@_]")
_TOKEN = re.compile(
    r"(?<![\w@.+/:-])(?=[\w@.+/:-]*?[0-9@_])[\w@.+/:-]+(?:(?<=[0-9]) [0-9]{2}[0-9-]*)*"
)
_MIN_IDENTIFIER_LENGTH = 6
# Candidates that are not PII: dates, times, year ranges, decimals, versions and URLs.
_NON_PII = re.compile(
    r"\d{4}-\d\d-\d\d([T ].*)?|\d\d?[./]\d\d?[./]\d{2,4}|\d\d?:\d\d\S*|[12]\d{3}-[12]\d{3}"
    r"|-?\d+\.\d+|v?\d{1,3}(\.\d{1,3})+|\w+://.*"
)
# Matches a credential assignment, such as `password=`, immediately before a candidate.
_CREDENTIAL_ASSIGNMENT = re.compile(
    r"""(?i)(?:passw(?:or)?d|secret|token|api[_-]?key)["']? *[:=] *["']?\Z"""
)
_CONTEXT_CHARACTERS = 80
_DIGITS = re.compile(r"[0-9]+")


class Mention(NamedTuple):
    """A span in code points. `instance` is a hash of its text, so the text itself is not stored."""

    start: int
    end: int
    kind: str
    instance: bytes
    patterns: list[str]


MENTION_TYPE = (
    "struct<start int, end int, kind string, instance binary, patterns array<string>>"
)


def find_mentions(utf8: bytes) -> list[Mention]:
    """Return known-format spans, plus credential, unknown and harmless tokens outside them."""
    if not _CANDIDATE_CHARACTER.search(utf8):
        return []
    text = utf8.decode(errors="replace")
    known_spans = sorted(_find_known_spans(text))
    masked = _mask_spans(text, known_spans)
    return [
        Mention(
            start,
            end,
            kind,
            xxh64_digest(text[start:end].lower().encode()),
            [
                *_extract_context_patterns(masked, start, end),
                _get_character_pattern(text[start:end]),
            ],
        )
        for start, end, kind in [*known_spans, *_find_token_spans(masked)]
    ]


def _find_known_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield each format's leftmost non-overlapping matches that pass validation."""
    formats = {
        "email": (_EMAIL, lambda match: match[1]),
        "ip": (_IP, lambda match: all(map(_is_octet, match[0].split(".")))),
        "card": (_CARD, lambda match: _is_card_number(_extract_digits(match[0]))),
        "phone": (_PHONE, lambda match: 10 <= len(_extract_digits(match[0])) <= 15),
    }
    for kind, (pattern, is_valid) in formats.items():
        for match in filter(is_valid, pattern.finditer(text)):
            yield match.start(), match.end(), kind


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _mask_spans(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace spans with spaces, preserving offsets. Spans must be sorted and may overlap."""
    parts, cursor = [], 0
    for start, end, _ in spans:
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_token_spans(text: str) -> Iterator[tuple[int, int, str]]:
    for match in _TOKEN.finditer(text):
        token = match[0].rstrip(".+/:-")
        if len(token) >= _MIN_IDENTIFIER_LENGTH:
            start = match.start()
            yield start, start + len(token), _classify_token(
                token, _get_preceding_text(text, start)
            )


def _classify_token(token: str, preceding_text: str) -> str:
    if _NON_PII.fullmatch(token):
        return HARMLESS
    return CREDENTIAL if _CREDENTIAL_ASSIGNMENT.search(preceding_text) else UNKNOWN


def _get_preceding_text(text: str, start: int) -> str:
    return text[max(start - _CONTEXT_CHARACTERS, 0) : start]


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, with `_` for the span and `^` or `$` for missing words.

    Most words are too rare to provide enough evidence, so an extra pattern uses only word shapes.
    """
    *_, second_prev_word, prev_word = [
        "^",
        "^",
        *_DIGITS.sub("0", _get_preceding_text(text, start)).split(),
    ]
    next_word, *_ = [
        *_DIGITS.sub("0", text[end : end + _CONTEXT_CHARACTERS]).split(),
        "$",
    ]
    lexical_patterns = (
        f"{prev_word} _",
        f"{second_prev_word} {prev_word} _",
        f"{prev_word} _ {next_word}",
    )
    return [
        *map(str.lower, lexical_patterns),
        f"SHAPES {_get_word_shape(prev_word)} _ {_get_word_shape(next_word)}",
    ]


def _get_word_shape(word: str) -> str:
    """Return the word's character classes with runs collapsed, e.g. `Xx:` for `Account:`."""
    return "".join(
        char_class for char_class, _ in groupby(map(_classify_character, word))
    )


def _get_character_pattern(token: str) -> str:
    """Return a spelling pattern made of the token's length and character classes."""
    return f"SPELLING {len(token)} {''.join(sorted(set(map(_classify_character, set(token)))))}"


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    return "0" if character.isdigit() else character
