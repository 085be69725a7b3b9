"""Tokenize text, extract the lexical patterns around a value, and count their occurrences.

Tokens are lower-cased words and single symbols, with every number normalized to 0. Quotes and
brackets that only wrap a value are skipped. A *context* is a hashed unigram or bigram, and a
*pattern* is a context plus the side its value *slot* is on. Tokens are never built as strings.

Scans pre-filter against a fixed-size ``BloomFilter``, and an exact join removes false positives.
"""

import sys
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from ritornel.llm.documents import text_bytes
from ritornel.llm.steps import settle
from ritornel.llm.tasks import Batches, map_batches, iter_rows

# The lowest two bits of a context hash are 0. These tags are added to encode the value's position.
SLOT_AFTER, SLOT_BEFORE, VALUE_START = range(3)

_OPENING_DELIMITERS = "(\"'`"
_SKIPPED, _SIGN, _LETTER, _DIGIT = range(4)

_CONTEXT_BATCH_SIZE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


class Tokens:
    """Token offsets (``starts``, ``ends``) and the unigram and bigram hashes starting at each."""

    def __init__(self, text: str):
        self._text = text
        class_table, hash_table = _character_tables()
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        classes = class_table.take(code_points)
        is_boundary = (classes[1:] < _LETTER) | (classes[:-1] < _LETTER)
        self.starts = np.flatnonzero(is_boundary & (classes[1:] != _SKIPPED))
        self.ends = np.flatnonzero(is_boundary & (classes[:-1] != _SKIPPED))

        # Compute polynomial hash terms over the whole text, then divide out each token's offset.
        terms = hash_table.take(code_points[1:])
        offsets = self.starts
        if len(
            extra_digits := np.flatnonzero(
                (classes[1:] == _DIGIT) & (classes[:-1] == _DIGIT)
            )
        ):
            terms = np.delete(terms, extra_digits)
            offsets = offsets - np.searchsorted(extra_digits, offsets)
        powers, inverses = _hash_powers(len(terms).bit_length())
        hashes = _mix_hashes(
            np.add.reduceat(terms * powers[: len(terms)], offsets) * inverses[offsets]
        )
        self.singles = (hashes << 2).view(np.int64)
        self.pairs = (_mix_hashes(hashes[:-1]) + hashes[1:] << 2).view(np.int64)

    def patterns(self, start: int, end: int) -> list[int]:
        """Return a span's patterns: the whole-token unigram and bigram before it, and bigram after.

        Contexts made up of only punctuation and numbers are uninformative and are skipped.
        """
        prev_idx = int(np.searchsorted(self.ends, start, "right")) - 1
        next_idx = int(np.searchsorted(self.starts, end))
        patterns = []
        if prev_idx >= 0 and self._has_word(prev_idx):
            patterns.append(self.singles[prev_idx] + SLOT_AFTER)
        if prev_idx >= 1 and self._has_word(prev_idx - 1, prev_idx):
            patterns.append(self.pairs[prev_idx - 1] + SLOT_AFTER)
        if next_idx < len(self.pairs) and self._has_word(next_idx, next_idx + 1):
            patterns.append(self.pairs[next_idx] + SLOT_BEFORE)
        return patterns

    def _has_word(self, *indices: int) -> bool:
        return any(self._text[self.ends[idx] - 1].isalpha() for idx in indices)


class BloomFilter(NamedTuple):
    """A single-hash Bloom filter stored as a bitmap. Lookups may return false positives."""

    words: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the filter."""
        return self.words[hashes >> 6 & len(self.words) - 1] >> (hashes & 63) & 1 == 1


def broadcast_bloom_filter(hashes_df: DataFrame, bits: int = 26) -> Broadcast:
    """Build and broadcast a Bloom filter of ``2 ** bits`` bits from a single-column DataFrame.

    A saturated filter affects only performance, not correctness.
    """
    words = np.zeros(1 << max(bits - 6, 0), np.int64)
    nonzero_words = (
        hashes_df.toDF("hash")
        .groupBy(shiftright("hash", 6).bitwiseAND(len(words) - 1).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(BloomFilter(words))


def count_pattern_occurrences(
    docs: DataFrame, patterns_df: DataFrame, sieve_bits: int = 26
) -> DataFrame:
    """Return each ``pattern`` with its context's corpus frequency (``uses``), for any slot value."""
    contexts_df = patterns_df.selectExpr("pattern", "pattern & ~3L AS context")
    bloom_filter = broadcast_bloom_filter(contexts_df.select("context"), sieve_bits)
    texts_df = docs.select(text_bytes())
    counts_df = map_batches(
        texts_df, partial(_count_contexts, bloom_filter), "context long, uses long"
    )
    totals_df = counts_df.groupBy("context").agg(F.sum("uses").alias("uses"))
    result_df = settle(
        contexts_df.join(totals_df, "context", "left").selectExpr(
            "pattern", "nvl(uses, 0) uses"
        )
    )
    bloom_filter.unpersist()
    return result_df


def _count_contexts(sieve: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the contexts that pass the Bloom filter."""
    buffer, num_buffered = [], 0

    def aggregate_buffer() -> pa.RecordBatch:
        contexts, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"context": contexts, "uses": counts})

    for (text,) in (row for batch in batches for row in iter_rows(batch.columns)):
        tokens = Tokens(text.decode(errors="replace"))
        contexts = np.concatenate([tokens.singles, tokens.pairs])
        buffer.append(contexts[sieve.value.holds(contexts)])
        num_buffered += len(buffer[-1]) + 1
        if num_buffered >= _CONTEXT_BATCH_SIZE:
            yield aggregate_buffer()
            buffer, num_buffered = [], 0
    if buffer:
        yield aggregate_buffer()


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for shift in (32, 29):
        values = values * _MULTIPLIER
        values ^= values >> shift
    return values


@cache
def _hash_powers(bits: int) -> list[np.ndarray]:
    return [np.full(1 << bits, base).cumprod() for base in (_MULTIPLIER, _INVERSE)]


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's class and normalized-form hash (0 if skipped)."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    classes = np.where(np.strings.isalnum(characters), _LETTER, _SIGN).astype(np.uint8)
    classes[ord("_")], classes[np.strings.isdecimal(characters)] = _LETTER, _DIGIT
    classes[np.strings.isspace(characters)] = classes[
        list(map(ord, _OPENING_DELIMITERS))
    ] = _SKIPPED
    normalized = np.where(classes == _DIGIT, ord("0"), np.arange(len(classes))).astype(
        np.uint64
    )
    for code_point in np.flatnonzero(np.strings.isupper(characters)):
        normalized[code_point] = ord(chr(code_point).lower()[0])
    return classes, _mix_hashes(normalized + 1) * (classes != _SKIPPED)
