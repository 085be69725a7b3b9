"""Remove word n-grams that occur in an earlier document, using difference-cover anchors.

A *difference cover* modulo a period is a set of residues whose differences give every residue.
For any two occurrences of a passage, some offset smaller than the period therefore shifts both
onto cover positions (Burkhardt and Kärkkäinen, "Fast lightweight suffix array
construction and checking", 2003). Only the short n-grams that start at cover positions, the
*anchors*, are hashed across the whole corpus. An anchor shared by two documents is then extended
left and right to every full window that contains it. These windows are matched by 128-bit
fingerprint rather than pairwise, since millions of documents may share an anchor.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_digest, xxh3_128_digest

from ritornel.llm.documents import KEY, annotate, select_with_key, text_bytes
from ritornel.llm.fingerprints import (
    BUCKET_BYTES,
    REPEATED,
    SEEN_EARLIER,
    estimate_num_buckets,
    find_matching_marks,
)
from ritornel.llm.tasks import apply_per_document
from ritornel.llm.words import Words, complement_slices, merge_spans

_WORD_AND_SPACE = re.compile(rb"\s*\S+\s*")
_RESULT_SCHEMA = (
    "text string, n_words long, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_words(
    docs: DataFrame, window: int = 13, period: int = 7, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every n-gram of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly; matching uses the original input.
    Adds ``n_words``, the word count before removal, and ``removed_spans``, the maximal removed
    spans as half-open word offsets. Words are removed from ``text`` with their trailing whitespace;
    a null text stays null and has no words. Documents with equal or null ids are not deduplicated
    against each other. A larger ``period`` gives fewer but shorter anchors; neither it nor
    ``bucket_bytes`` affects the result. See ``documents`` for the handling of duplicate rows and
    other columns.
    """
    if not 0 < period <= window:
        raise ValueError("The period must be from 1 to the window's length.")
    matcher = _AnchorMatcher(window, period)
    texts = select_with_key(docs, text_bytes())
    num_buckets = estimate_num_buckets(docs, bucket_bytes)
    anchors = find_matching_marks(texts, matcher.anchors, REPEATED, num_buckets)
    candidates = texts.join(anchors, KEY)
    windows = find_matching_marks(
        candidates, matcher.extensions, SEEN_EARLIER, num_buckets
    )
    matches = anchors.toDF(*KEY, "anchors").join(windows.toDF(*KEY, "windows"), KEY)

    def remove_matches(match: Column) -> Column:
        inputs = col("text").cast("binary"), match.anchors, match.windows
        return apply_per_document(
            docs.sparkSession, matcher.cut_out, _RESULT_SCHEMA, *inputs
        )

    return annotate(docs, matches, remove_matches)


def difference_cover(period: int) -> list[int]:
    """Greedily build a small set of residues whose differences cover all residues mod ``period``."""
    cover, missing = [0], set(range(1, period))

    def get_newly_covered(residue: int) -> set[int]:
        return missing & {
            sign * (residue - member) % period for member in cover for sign in (1, -1)
        }

    while missing:
        best = max(range(period), key=lambda residue: len(get_newly_covered(residue)))
        missing -= get_newly_covered(best)
        cover.append(best)
    return sorted(cover)


@dataclass(frozen=True)
class _AnchorMatcher:
    """The three per-document steps: hash anchors, extend them to windows, and remove matches.

    An n-gram repeated within a document is emitted once, with one of its start positions.
    """

    window: int
    period: int

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        words = Words(text)
        return _fingerprint_runs(
            words, self._cover_positions(words), self._anchor, xxh3_64_digest
        )

    def extensions(
        self, text: bytes, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Words(text)
        return _fingerprint_runs(
            words, self._extend(words, anchors), self.window, xxh3_128_digest
        )

    def cut_out(
        self, text: bytes | None, anchors: np.ndarray | None, windows: np.ndarray | None
    ) -> tuple[str | None, int, list]:
        if text is None:
            return None, 0, []
        if windows is None:
            return text.decode(errors="replace"), len(text.split()), []
        words = Words(text)
        starts = _find_marked_starts(
            words, windows, self.window, partial(self._extend, anchors=anchors)
        )
        spans = merge_spans(starts, starts + self.window)
        words_with_space = _WORD_AND_SPACE.findall(text)
        kept_bytes = b"".join(
            b"".join(words_with_space[part]) for part in complement_slices(spans)
        )
        return kept_bytes.decode(errors="replace"), len(words), spans

    @property
    def _anchor(self) -> int:
        """Anchor length: the most words that fit in a window at every offset below the period."""
        return self.window - self.period + 1

    @cached_property
    def _cover(self) -> np.ndarray:
        return np.array(difference_cover(self.period))

    def _cover_positions(self, words: Words) -> np.ndarray:
        positions = (
            np.arange(0, len(words), self.period)[:, None] + self._cover
        ).ravel()
        return positions[positions + self._anchor <= len(words)]

    def _extend(self, words: Words, anchors: np.ndarray) -> np.ndarray:
        """Return the start positions of all windows that contain a shared anchor."""
        anchor_starts = _find_marked_starts(
            words, anchors, self._anchor, self._cover_positions
        )
        is_start = np.zeros(len(words), bool)
        is_start[np.maximum(anchor_starts[:, None] - np.arange(self.period), 0)] = True
        return np.flatnonzero(is_start[: max(len(words) - self.window + 1, 0)])


def _fingerprint_runs(
    words: Words, starts: np.ndarray, length: int, hash_fn: Callable[[bytes], bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint of each distinct n-gram, with one of its start positions as its mark.

    If any n-gram repeats, all marks are bitwise inverted to signal that each may represent
    multiple positions.
    """
    start_by_hash = dict(zip(map(hash_fn, words.runs(starts, length)), starts.tolist()))
    marks = (
        starts
        if len(start_by_hash) == len(starts)
        else ~np.fromiter(start_by_hash.values(), np.int64)
    )
    return np.frombuffer(b"".join(start_by_hash), np.int64), marks


def _find_marked_starts(
    words: Words,
    marks: np.ndarray,
    length: int,
    get_starts: Callable[[Words], np.ndarray],
) -> np.ndarray:
    """Return the fingerprinted positions, given by ``get_starts``, that start a marked n-gram."""
    if marks[0] >= 0:
        return marks
    starts = get_starts(words)
    marked_ngrams = set(words.runs(~marks, length))
    return starts[
        np.fromiter(map(marked_ngrams.__contains__, words.runs(starts, length)), bool)
    ]
