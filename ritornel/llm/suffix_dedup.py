"""Remove long byte substrings that occur earlier in the corpus, using suffix sorting.

Sorting one row per byte would shuffle hundreds of times the corpus size, so suffixes with a known
outcome are filtered out before ``prefix_doubling``. Neither prefilter introduces false negatives
or false positives:

- A *window* is a fixed-length prefix of a suffix. Its *anchor* is its substring with the smallest
  hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal anchors at
  equal offsets, so a window whose anchor occurs only once is unique.
- Consecutive windows that share an anchor form a *segment*. Among byte-identical segments, only the
  first is sorted, and only if a different segment could share a window with it.
"""

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    make_valid_utf8,
    shiftright,
    when,
)

from ritornel.llm.documents import KEY, annotate, select_with_key, text_bytes
from ritornel.llm.fingerprints import (
    BUCKET_BYTES,
    REPEATED,
    estimate_num_buckets,
    find_matching_marks,
)
from ritornel.llm.prefix_doubling import find_repeated_suffixes
from ritornel.llm.steps import settle
from ritornel.llm.tasks import Batches, map_batches, apply_per_document, run_start_mask
from ritornel.llm.words import complement_slices, merge_spans
from ritornel.operators.frames import union_all
from ritornel.operators.ranking import number_rows
from ritornel.sources.scratch import release_materialized

_ANCHOR_BYTES = 32
_WINDOWS_PER_SHORT_SEGMENT = 8
_WINDOW_BATCH_SIZE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = (1 << 32) - 1

# A mark packs a segment's start, window count and anchor offset into fields 16 bits apart.
_FIELD_BITS = 16

_POSITION_COLUMNS = [*KEY, "start"]
_PREFILTER_SCHEMA = (
    "doc long, tag long, start long, stop long, anchor long, bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    first_width: int = 25,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs at an earlier position.

    Earlier means in an earlier document or at a lower offset in the same one. Substrings may
    overlap, never cross documents, and are matched against the original input. Adds ``kept_bytes``
    and ``removed_spans``, the maximal removed spans as half-open byte offsets. ``text`` is replaced
    by the remaining text, with U+FFFD for any partially removed character; a null text stays null
    and keeps no bytes. ``first_width`` and ``bucket_bytes`` only affect how the work is divided.
    See ``documents`` for the handling of null ids, duplicate rows and other columns.
    """
    if not 0 < min_length < 1 << _FIELD_BITS or first_width < 1:
        raise ValueError(
            "min_length must be from 1 to 65535, and first_width positive."
        )
    texts = select_with_key(docs, text_bytes())
    anchor_bytes = min(_ANCHOR_BYTES, (min_length + 1) // 2)
    fingerprint_fn = partial(_fingerprint_segments, min_length, anchor_bytes)
    anchor_matches = find_matching_marks(
        texts, fingerprint_fn, REPEATED, estimate_num_buckets(docs, bucket_bytes)
    )
    long_segments = _prefilter_segments(
        _extract_segments(texts.join(anchor_matches, KEY), min_length, anchor_bytes)
    )
    release_materialized(anchor_matches)
    num_windows = min(_WINDOWS_PER_SHORT_SEGMENT, min_length)
    short_segments = _prefilter_segments(
        _split_segments(long_segments.dropna(), min_length, num_windows)
    )

    candidates = short_segments.dropna().select(*_POSITION_COLUMNS, "bytes").distinct()
    numbered, _ = number_rows(candidates, _POSITION_COLUMNS, "number")
    suffix_matches = (
        find_repeated_suffixes(
            numbered, min_length, min_length + num_windows - 1, first_width
        )
        .groupBy("number")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .join(numbered, "number")
        .selectExpr(
            *KEY, "start + first AS start", f"start + last + {min_length} AS stop"
        )
    )
    duplicates = (
        segments.filter("bytes IS NULL") for segments in (long_segments, short_segments)
    )
    duplicate_spans = (
        union_all([suffix_matches, *duplicates])
        .repartition(*KEY)
        .groupBy(*KEY)
        .agg(expr("collect_set(shiftleft(start, 32) + stop - start) AS spans"))
    )

    def remove_matches(match: Column) -> Column:
        schema = (
            "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
        )
        return apply_per_document(
            docs.sparkSession, _remove_spans, schema, text_bytes(), match.spans
        )

    kept_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return annotate(docs, duplicate_spans, remove_matches).withColumn(
        "text", when(isnotnull("text"), kept_text)
    )


def _fingerprint_segments(
    length: int, anchor_bytes: int, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and packed mark of each segment."""
    hashes = [np.empty(0, np.uint64)]
    marks = [np.empty(0, np.int64)]
    for offset in range(0, len(text) - length + 1, _WINDOW_BATCH_SIZE):
        chunk = np.frombuffer(text, np.uint8)[
            offset : offset + _WINDOW_BATCH_SIZE + length - 1
        ]
        ngram_hashes = _sliding_reduce(chunk * _MULTIPLIER, anchor_bytes, _hash_pair)
        indexed_hashes = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            indexed_hashes, length - anchor_bytes + 1, np.minimum
        )
        starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        anchors = minimizers[starts].view(np.int64) & _LOW_32_MASK
        sizes = np.append(starts[1:], len(minimizers)) - starts
        hashes.append(ngram_hashes[anchors] * _MULTIPLIER)
        marks.append(
            ((offset + starts) << _FIELD_BITS | sizes) << _FIELD_BITS
            | (anchors - starts)
        )
    return np.concatenate(hashes), np.concatenate(marks)


def _sliding_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in a logarithmic number of passes."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ left >> 29) + right) * _MULTIPLIER


def _extract_segments(
    marked_texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Unpack each mark into a segment row. ``core`` hashes bytes common to all of its windows."""
    field_mask = (1 << _FIELD_BITS) - 1
    return (
        marked_texts.select(*KEY, "bytes", explode("marks").alias("mark"))
        .withColumns(
            {
                "start": shiftright("mark", 2 * _FIELD_BITS),
                "size": shiftright("mark", _FIELD_BITS).bitwiseAND(field_mask)
                + length
                - 1,
                "anchor": col("mark").bitwiseAND(field_mask),
            }
        )
        .selectExpr(
            *_POSITION_COLUMNS, "anchor", "substring(bytes, start + 1, size) AS bytes"
        )
        .selectExpr(
            "*", f"xxhash64(substring(bytes, anchor + 1, {anchor_bytes})) AS core"
        )
    )


def _split_segments(segments: DataFrame, length: int, num_windows: int) -> DataFrame:
    """Split segments into parts of ``num_windows`` windows, numbered backwards from the anchor.

    Equal windows get the same part number, and each part's ``core`` covers nearly a full window.
    """
    last_window_sql = f"(length(bytes) - {length})"
    parts_sql = f"sequence((anchor - {last_window_sql}) div {num_windows}, anchor div {num_windows})"
    return (
        segments.selectExpr("*", f"explode({parts_sql}) AS part")
        .selectExpr("*", f"anchor - part * {num_windows} AS last")
        .selectExpr("*", f"greatest(last - {num_windows - 1}, 0) AS first")
        .selectExpr(
            *KEY,
            "start + first AS start",
            "anchor - first AS anchor",
            f"substring(bytes, first + 1, last - first + {length}) AS bytes",
            f"xxhash64(part, substring(bytes, last + 1, {length - num_windows + 1})) AS core",
        )
    )


def _prefilter_segments(segments: DataFrame) -> DataFrame:
    """Return segments that need sorting, plus duplicates of earlier segments with null ``bytes``.

    The range partitioning key includes the position, which spreads heavily duplicated segments
    across tasks and avoids skew.
    """
    sort_cols = ["core", "bytes", *_POSITION_COLUMNS]
    ordered = segments.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    spans = ordered.selectExpr(
        *_POSITION_COLUMNS, "start + length(bytes) AS stop", "anchor", "bytes", "core"
    )
    return settle(map_batches(spans, _prefilter_batches, _PREFILTER_SCHEMA))


def _prefilter_batches(batches: Batches) -> Batches:
    for batch in batches:
        is_new_core = run_start_mask(batch["core"])
        is_first = is_new_core | run_start_mask(batch["bytes"])
        is_duplicate = ~is_first & run_start_mask(
            *batch.select(_POSITION_COLUMNS).columns
        )
        core_ids = np.cumsum(is_new_core) - 1
        needs_sort = np.bincount(core_ids[is_first]) > 1
        # The first and last core groups may have more segments in another batch.
        needs_sort[[0, -1]] = True
        result = batch.drop_columns(["bytes", "core"])
        result = result.append_column(
            "bytes", pc.if_else(is_first, batch["bytes"], None)
        )
        yield result.filter(is_duplicate | is_first & needs_sort[core_ids])


def _remove_spans(text: bytes, packed_spans: np.ndarray | None) -> tuple[list, bytes]:
    if packed_spans is None:
        return [], text
    starts = packed_spans >> 32
    spans = merge_spans(starts, starts + (packed_spans & _LOW_32_MASK))
    return spans, b"".join(text[kept_slice] for kept_slice in complement_slices(spans))
