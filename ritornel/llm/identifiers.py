"""Detect identifiers in a text, either by known format or as an arbitrary value at a given offset.

Every scan runs in linear time, even when the text is a single very long word or number.
"""

import re
import string
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

import regex

# Known-format identifier kinds, in tie-break order for spans with the same start offset.
BASE_KINDS = ("email", "ip", "card", "phone")

# An access key, or a long mix of letters and digits that is assigned to a name like "api_token".
SECRET = "secret"

# Any other value that is classified as an identifier from its surrounding context.
LEARNED = "learned"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED_VALUE = re.compile(r"""[:=] ?["'`]?([\w+/-]{16,}(?:\.[\w+/-]+)*)""", re.ASCII)
_SECRET_NAME = re.compile(
    r"""(?:token|secret|password|passwd|key)["'`]? ?\Z""", re.IGNORECASE
)
_MAX_SECRET_NAME_LENGTH = len('password" ')

# The published formats of AWS key ids, Google API keys and GitHub tokens.
_ACCESS_KEY = re.compile(
    r"A[KS]IA[A-Z0-9]{16}\b|AIza[\w-]{35}|gh[pousr]_\w{36,}", re.ASCII
)

_PREFILTER = re.compile(r"[0-9@]")

# A value is a word, number or handle of any length, including connecting punctuation and separators
# between digit groups. Consecutive capitalised words, such as a full name, also form one value.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_CONNECTOR = r"(?:[@.+/'-]|(?<=\d)(?:\) ?\(?| \(?|\()(?=\d))"
_NAME_PART = r"\p{Lu}[\p{L}'-]*\p{Ll}"
_VALUE_END = regex.compile(f"(?<={_WORD_CHAR})(?!{_CONNECTOR}?{_WORD_CHAR})")
_VALUE = regex.compile(
    rf"(?<![+@#])[+@#]?(?<!{_WORD_CHAR}{_CONNECTOR}?)"
    rf"(?:{_NAME_PART}(?: {_NAME_PART}){{1,5}}|(?>{_WORD_CHAR}+(?:{_CONNECTOR}{_WORD_CHAR}+)*))"
    + _VALUE_END.pattern
)


class Span(NamedTuple):
    """A labelled range of text. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_known_format_spans(text: str) -> list[Span]:
    """Combine ``find_base_spans`` and ``find_secret_spans``. A cheap prefilter skips most texts."""
    if not (_PREFILTER.search(text) or _ACCESS_KEY.search(text)):
        return []
    return find_base_spans(text) + find_secret_spans(text)


def find_base_spans(text: str) -> list[Span]:
    """Return known-format identifiers, sorted by start offset and then by ``BASE_KINDS`` order.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped,
    and its substrings are not retried.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def find_secret_spans(text: str) -> list[Span]:
    """Find access keys, and values with both letters and digits assigned to a credential name."""
    offsets = {match.span() for match in _ACCESS_KEY.finditer(text)}
    for match in _ASSIGNED_VALUE.finditer(text):
        has_secret_name = _SECRET_NAME.search(
            text, max(0, match.start() - _MAX_SECRET_NAME_LENGTH), match.start()
        )
        if (
            has_secret_name
            and any(map(str.isdigit, match[1]))
            and any(map(str.isalpha, match[1]))
        ):
            offsets.add(match.span(1))
    return [Span(SECRET, *bounds) for bounds in sorted(offsets)]


def value_from(text: str, start: int) -> Span | None:
    """Return the full value at ``start``, if any, including an area code's opening parenthesis."""
    if not (match := _VALUE.match(text, start)):
        return None
    has_leading_paren = (
        match[0].count(")") > match[0].count("(") and text[start - 1 : start] == "("
    )
    return Span(LEARNED, match.start() - has_leading_paren, match.end())


def find_value_ending_at(
    text: str, end: int, token_starts: Sequence[int]
) -> Span | None:
    """Return the longest value ending at ``end``, given the start offsets of preceding tokens."""
    longest = None
    for start in reversed(token_starts) if _VALUE_END.match(text, end) else ():
        span = value_from(text, start)
        if span and span.end != end:
            break
        longest = span or longest
    return longest


def exclude_overlapping(
    spans: Iterable[Span], existing_spans: Collection[Span]
) -> list[Span]:
    """Return the sorted spans that do not overlap any of ``existing_spans``."""
    is_covered = bytearray(max((span.end for span in existing_spans), default=0))
    for span in existing_spans:
        is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(
        span for span in spans if is_covered.find(1, span.start, span.end) < 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain; a forward search retries at every letter."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Check that the value has 12 to 19 digits and a valid Luhn check digit."""
    digits = _digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15
