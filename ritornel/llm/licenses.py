"""Fuzzy matching of short license notices, tolerating typos, re-wrapping and OCR errors.

Texts and notices are normalised to *words* joined by single spaces. A word is a run of ASCII
letters, digits and non-ASCII characters, with A to Z lower-cased. A notice that allows ``k`` edits
is split into ``k + 1`` *seeds*, at least one of which must match exactly. A single Aho-Corasick
pass finds the seeds of all notices, and only the few word sequences around each seed are verified
with the ``regex`` library's fuzzy matching. Texts are scanned in their partitions, with no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from ritornel.llm.documents import add_struct_fields, text_bytes
from ritornel.llm.tasks import apply_per_document


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# The names of the three most common software licenses.
COMMON_NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
)

# License names and opening words. Abbreviations allow no edits, as one could match another license.
NOTICES = (
    *COMMON_NOTICES,
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("mit", "SPDX-License-Identifier: MIT", 1),
    Notice("apache", "Apache-2.0"),
    Notice("gpl", "GNU GPL"),
    Notice("lgpl", "lesser general public license", 3),
    Notice("agpl", "affero general public license", 3),
    Notice("mpl", "mozilla public license", 3),
    Notice("epl", "eclipse public license", 3),
    Notice("bsd", "BSD license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc", "creative commons", 2),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("public-domain", "CC0 1.0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "all rights reserved", 2),
)

_RESULT_SCHEMA = (
    "n_words BIGINT, notices ARRAY<STRUCT<label: STRING, phrase: STRING, first_word: BIGINT, "
    "start: BIGINT, end: BIGINT, edits: INT, score: DOUBLE>>"
)

# Lower-cases A to Z and maps every word separator to a space, preserving offsets.
_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(256)
).lower()


def find_license_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Add the ``n_words``, ``notices``, ``licenses`` and ``license_score`` columns.

    A sequence of whole words matches a notice if it is within that notice's ``max_edits``.
    Overlapping matches of one notice are resolved by fewest edits, earliest start, then shortest
    length. Each match has a zero-based ``first_word``, ``start`` and exclusive ``end`` offsets in
    code points, and a ``score`` of 1 - edits / phrase length. Matches are sorted by start, then in
    the order of ``notices``. ``licenses`` holds their sorted distinct labels, and ``license_score``
    their highest score. A null or empty text has no words, no matches and a score of 0. See
    ``documents`` for duplicate rows, other columns, long texts and empty tables.
    """
    scan_result = apply_per_document(
        docs.sparkSession, _NoticeScanner(notices).scan, _RESULT_SCHEMA, text_bytes()
    )
    return add_struct_fields(docs, scan_result).withColumns(
        {
            "licenses": sort_array(array_distinct("notices.label")),
            "license_score": coalesce(array_max("notices.score"), lit(0.0)),
        }
    )


class _Match(NamedTuple):
    """A verified span of the normalised text. Better matches sort first."""

    edits: int
    start: int
    end: int
    number: int


class _NoticeScanner:
    """A seed-and-verify matcher for a list of notices, each identified by its index."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = [
            notice._replace(phrase=_normalise_phrase(notice.phrase))
            for notice in notices
        ]
        if not notices or not all(
            0 <= edits < len(phrase) for _, phrase, edits in self._notices
        ):
            raise ValueError(
                "Give at least one notice, each with fewer edits than characters."
            )
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={k}}}")
                for k in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self._notices
        ]
        self._seeds = Automaton()
        for notice_index, (_, phrase, max_edits) in enumerate(self._notices):
            boundaries = (
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(boundaries):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, ()), (notice_index, end - 1)]
                )
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and notice matches."""
        folded = text.translate(_FOLD_TABLE)
        words = folded.split()
        normalised = (b" %b " % b" ".join(words)).decode(errors="replace")
        candidates = {
            (notice_index, seed_end - offset)
            for seed_end, seeds in self._seeds.iter(normalised)
            for notice_index, offset in seeds
        }
        matches = {
            match
            for candidate in candidates
            for match in self._verified(normalised, *candidate)
        }
        if not matches:
            return len(words), []
        return len(words), self._located(
            _select_best_matches(matches), normalised, folded.decode(errors="replace")
        )

    def _verified(
        self, normalised: str, notice_index: int, start: int
    ) -> Iterator[_Match]:
        """Yield whole-word matches of a notice near ``start``, where an exact match would begin."""
        _, phrase, max_edits = self._notices[notice_index]

        def find_spaces_near(offset: int) -> list[int]:
            window = range(
                max(offset - max_edits, 0), min(offset + max_edits + 1, len(normalised))
            )
            return [i for i in window if normalised[i] == " "]

        for leading_space, end in product(
            find_spaces_near(start - 1), find_spaces_near(start + len(phrase))
        ):
            candidate = normalised[leading_space + 1 : end]
            for edits, pattern in enumerate(self._patterns[notice_index]):
                if pattern.fullmatch(candidate):
                    yield _Match(edits, leading_space + 1, end, notice_index)
                    break

    def _located(
        self, matches: Iterable[_Match], normalised: str, folded: str
    ) -> list[tuple]:
        """Convert matches to result tuples, with offsets mapped back to the original text."""
        spaces = np.flatnonzero(_is_space(normalised))
        starts, ends = (
            np.flatnonzero(np.diff(_is_space(f" {folded} "))).reshape(-1, 2).T
        )
        results = []
        for match in sorted(matches, key=lambda match: (match.start, match.number)):
            label, phrase, _ = self._notices[match.number]
            first_word, end_word = np.searchsorted(spaces, (match.start - 1, match.end))
            span = (starts[first_word], ends[end_word - 1])
            score = 1 - match.edits / len(phrase)
            results.append((label, phrase, first_word, *span, match.edits, score))
        return results


def _normalise_phrase(phrase: str) -> str:
    return b" ".join(phrase.encode().translate(_FOLD_TABLE).split()).decode()


def _is_space(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" ")


def _select_best_matches(matches: Iterable[_Match]) -> Iterator[_Match]:
    """Greedily select the best non-overlapping matches for each notice."""
    covered: set[tuple[int, int]] = set()
    for match in sorted(matches):
        positions = {(match.number, offset) for offset in range(match.start, match.end)}
        if covered.isdisjoint(positions):
            covered |= positions
            yield match
