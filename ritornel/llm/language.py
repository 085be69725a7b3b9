"""Language identification using a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are stored together, with one bit per language in each cell, so a few lookups return every
language that contains an n-gram. Summing a language's bit over a text gives its hit count.
Fuller filters produce more false positives, so the expected rate is subtracted before comparing.
A filter retains only some of its language's n-grams, and coverage falls as the alphabet and corpus
grow, so hit rates are normalised by the hit rate on the language's own training text.
"""

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    shiftright,
)

from ritornel.llm.documents import add_struct_fields, text_bytes
from ritornel.llm.steps import settle
from ritornel.llm.tasks import Batches, map_batches, apply_per_document, iter_rows
from ritornel.sources.scratch import release_materialized

UNDETERMINED = "und"

# The filter is broadcast to every executor. Cells per language are reduced to fit this limit.
MAX_FILTER_BYTES = 64 << 20

# Scores are linear in the hit rate up to this threshold, then approach 1 asymptotically.
_SOFT_CLIP_THRESHOLD = 0.8

_MAX_NGRAM_LENGTH = 4
_CHARACTERS_AT_ONCE = 1 << 18
_NGRAM_BATCH_SIZE = 1 << 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")

# An n-gram's cell indices are read from its 64-bit hash at these bit offsets.
_CELL_SHIFTS = (0, 32)

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class LanguageFilter(NamedTuple):
    """A bit-sliced Bloom filter with one plane of cells per eight languages.

    ``languages`` is sorted by training data size, largest first. ``retained_shares`` is the
    fraction of each language's training n-grams that its filter contains.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    retained_shares: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the language with the highest normalised hit rate, and its score."""
        hits = np.zeros((len(self.planes), 8))
        num_ngrams = 0
        cell_mask = self.planes.shape[1] - 1
        for ngrams in _ngram_hashes(text):
            first_cells, second_cells = (
                ngrams >> shift & cell_mask for shift in _CELL_SHIFTS
            )
            for plane_hits, plane in zip(hits, self.planes):
                language_masks = plane.take(first_cells) & plane.take(second_cells)
                plane_hits += np.bincount(language_masks, minlength=256) @ _BITS_OF_BYTE
            num_ngrams += len(ngrams)
        if not num_ngrams or not self.languages:
            return UNDETERMINED, 0.0
        fp_rates = self.false_positive_rates
        excess = hits.ravel()[: len(fp_rates)] / num_ngrams - fp_rates
        expected = (1 - fp_rates) * self.retained_shares
        scores = np.divide(
            excess.clip(0), expected, out=np.zeros(len(fp_rates)), where=expected > 0
        )
        return self.languages[scores.argmax()], _soft_clip(float(scores.max()))


def fit_language_filter(
    docs: DataFrame,
    min_rate: float = 5e-6,
    min_share: float = 0.25,
    cell_bits: int = 21,
) -> LanguageFilter:
    """Fit a filter on the rows with non-null ``text`` and ``lang``, without deduplicating them.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``,
    which bounds the filter's load at any corpus size, and at least ``min_share`` of its highest
    frequency in any language, which excludes quoted foreign text. The filter has ``2 ** cell_bits``
    cells, or fewer if needed to fit all labels in ``MAX_FILTER_BYTES``. Shrinking it drops no
    n-grams, and scoring corrects for the extra false positives. Empty input yields no languages.
    """
    examples = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), text_bytes()
    )
    partial_counts = map_batches(
        examples, _count_ngrams, "lang string, ngram long, uses long"
    )
    counts = settle(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses"))
    )
    by_language = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    totals = by_language.orderBy(desc("total"), "lang").collect()

    languages = [row.lang for row in totals]
    max_cells = 8 * MAX_FILTER_BYTES // max(len(languages), 1)
    num_cells = 1 << min(cell_bits, max_cells.bit_length() - 1)
    words = np.zeros((len(languages), max(1, num_cells // 64)), "<i8")
    retained_shares = np.zeros(len(languages))
    if languages:
        language_index = array_position(lit(languages), col("lang")).cast("int") - 1
        rate = col("uses") / lit([float(row.total) for row in totals])[language_index]
        rates = counts.select(
            language_index.alias("language"), "ngram", "uses", rate.alias("rate")
        )
        nonzero = _build_bloom_words(
            rates, min_rate, min_share, words.shape[1] * 64
        ).toArrow()
        words[nonzero["language"].to_numpy(), nonzero["word"].to_numpy()] = nonzero[
            "bits"
        ].to_numpy()
        np.add.at(
            retained_shares, nonzero["language"].to_numpy(), nonzero["uses"].to_numpy()
        )
        retained_shares /= [len(_CELL_SHIFTS) * row.total for row in totals]
    release_materialized(counts)
    return _build_bit_sliced_filter(languages, words, retained_shares)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using each document's full text only.

    The score estimates the fraction of the text's n-grams that are characteristic of the language,
    divided by the same fraction in its training text. It is soft-clipped towards 1 to preserve the
    ranking of the best texts. Clean text scores about 0.9 at any corpus size; gibberish and unseen
    languages score low. Ties go to the language with more training text, then to the first by name.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. See ``documents`` for duplicate rows, other columns and empty tables.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(text: bytes) -> tuple[str, float]:
        return broadcast_model.value.predict(text)

    schema = "lang_pred string, score double"
    return add_struct_fields(
        docs, apply_per_document(spark, predict, schema, text_bytes())
    )


def _soft_clip(ratio: float) -> float:
    headroom = 1 - _SOFT_CLIP_THRESHOLD
    return (
        ratio
        if ratio <= _SOFT_CLIP_THRESHOLD
        else 1 - headroom * math.exp((_SOFT_CLIP_THRESHOLD - ratio) / headroom)
    )


def _build_bloom_words(
    rates: DataFrame, min_rate: float, min_share: float, num_cells: int
) -> DataFrame:
    """Build each language's Bloom filter as one row of ``bits`` per non-zero 64-bit word.

    ``uses`` sums the counts of the n-grams hashed to the word, once per cell they set in it.
    """
    cells = [
        shiftright("ngram", shift).bitwiseAND(num_cells - 1) for shift in _CELL_SHIFTS
    ]
    return (
        rates.filter(col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(col("rate") >= min_share * col("highest"))
        .select("language", "uses", explode(array(*cells)).alias("cell"))
        .groupBy("language", expr("cell div 64 AS word"))
        .agg(
            expr("bit_or(shiftleft(1L, cell % 64)) AS bits"),
            F.sum("uses").alias("uses"),
        )
    )


def _build_bit_sliced_filter(
    languages: list[str], words: np.ndarray, retained_shares: np.ndarray
) -> LanguageFilter:
    """Transpose the per-language bit arrays into a language bitmask per cell."""
    planes = np.zeros((-(-len(languages) // 8), words.shape[1] * 64), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language_index, language_words in enumerate(words):
        bits = np.unpackbits(language_words.view(np.uint8), bitorder="little")
        planes[language_index // 8] |= bits << language_index % 8
        fill_ratios[language_index] = bits.mean()
    return LanguageFilter(
        languages, planes, fill_ratios ** len(_CELL_SHIFTS), retained_shares
    )


def _count_ngrams(batches: Batches) -> Batches:
    """Yield partial counts per language and n-gram, aggregating a few million n-grams at a time."""
    buffers, num_buffered = defaultdict(list), 0

    def flush_counts() -> Batches:
        while buffers:
            lang, chunks = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(chunks), return_counts=True)
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "ngram": ngrams, "uses": counts})

    for lang, text in (row for batch in batches for row in iter_rows(batch.columns)):
        for ngrams in _ngram_hashes(text):
            buffers[lang].append(ngrams)
            num_buffered += len(ngrams)
            if num_buffered >= _NGRAM_BATCH_SIZE:
                yield from flush_counts()
                num_buffered = 0
    yield from flush_counts()


def _ngram_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield chunks of character n-gram hashes (n >= 2), or nothing if the text has no letters."""
    decoded = unicodedata.normalize("NFC", text.decode(errors="replace"))
    if not any(map(str.isalpha, decoded)):
        return
    codes = _case_fold_table().take(
        np.frombuffer(f" {decoded} ".encode("utf-32-le"), "<u4")
    )
    in_word = codes != _SPACE
    codes = codes[np.append(True, in_word[1:] | in_word[:-1])]
    for start in range(0, len(codes) - 1, _CHARACTERS_AT_ONCE):
        chunk = codes[
            start : start + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH - 1
        ].astype(np.uint64)
        hashes, hashes_by_length = chunk * _MULTIPLIER, []
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + chunk[offset:]) * _MULTIPLIER
            hashes ^= hashes >> 37
            hashes_by_length.append(hashes[:_CHARACTERS_AT_ONCE])
        yield np.concatenate(hashes_by_length).view(np.int64)


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point table that lower-cases letters and marks and maps the rest to a space."""
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SPACE
        )
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(folded, np.uint32)
