"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Spam, broken templates and generated text repeat a word, a phrase or a whole page back to back.
``maximal_pairs`` finds runs of any period. Runs never span documents, so texts are processed within
their partition, a few megabytes at a time and without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ritornel.llm.documents import unused_column_names
from ritornel.llm.maximal_pairs import find_runs
from ritornel.llm.tasks import apply_per_slice
from ritornel.llm.words import complement_slices, merge_spans

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, "
    "collapsed BINARY"
)

_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse every run in ``text`` to its first period, and add ``n_words`` and ``runs``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic sequence
    with at least ``min_length`` words and ``min_repeats`` repeats of its smallest period. ``runs``
    lists each run's zero-based ``start``, ``length`` and ``period`` in words, sorted by start and
    then period. Runs may overlap or nest. All are detected on the input text, and a word is removed
    if any run contains it after its first period. The whitespace before a removed word is also
    removed; the rest of ``text`` is unchanged. A null text has no words and stays null. Memory use
    is about 200 bytes per word of a text. See ``documents`` for the handling of duplicate rows,
    other columns and empty tables.
    """
    if min_repeats < 2:
        raise ValueError("A run must have at least two periods.")
    scan = partial(_scan, min_length=min_length, min_repeats=min_repeats)
    scanned = apply_per_slice(
        docs.sparkSession, scan, _RESULT_SCHEMA, coalesce("text", lit(""))
    )
    (temp_col,) = unused_column_names(docs, "found")
    scan_result = col(temp_col)
    output_columns = {
        "text": coalesce(scan_result.collapsed.cast("string"), "text"),
        "n_words": scan_result.n_words,
        "runs": scan_result.runs,
    }
    return docs.withColumn(temp_col, scanned).withColumns(output_columns).drop(temp_col)


def _scan(texts: pa.Array, min_length: int, min_repeats: int) -> list[pa.Array]:
    """Return each text's word count, runs and collapsed bytes (null if it has no runs)."""
    symbols, word_counts = _encode_words(texts)
    text_offsets = np.append(0, np.cumsum(word_counts + 1))
    runs = np.array(find_runs(symbols, min_length, min_repeats), np.int64).reshape(
        -1, 3
    )
    run_offsets = np.searchsorted(runs[:, 0], text_offsets)
    runs[:, 0] -= np.repeat(text_offsets[:-1], np.diff(run_offsets))
    collapsed: list[bytes | None] = [None] * len(texts)
    for row in np.flatnonzero(np.diff(run_offsets)):
        text_runs = runs[run_offsets[row] : run_offsets[row + 1]]
        collapsed[row] = _collapse_runs(
            texts[row].as_buffer().to_pybytes(), *text_runs.T
        )
    run_lists = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(list(runs.T), _RUN_FIELDS)
    )
    return [pa.array(word_counts), run_lists, pa.array(collapsed, pa.binary())]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts as one sequence of word ids, and return it with each text's word count.

    Ids are never shared between texts, and each text is followed by a unique sentinel.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    word_ids = pc.dictionary_encode(tokens.flatten()).indices.filter(is_word).to_numpy()
    text_indices = (
        pc.list_parent_indices(tokens).filter(is_word).to_numpy().astype(np.int64)
    )
    symbols = ~np.arange(len(word_ids) + len(texts))
    symbols[np.arange(len(word_ids)) + text_indices] = text_indices << 32 | word_ids
    return symbols, np.bincount(text_indices, minlength=len(texts))


def _collapse_runs(
    text: bytes, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> bytes:
    is_whitespace = _IS_WHITESPACE[np.frombuffer(text + b" ", np.uint8)]
    word_ends = np.flatnonzero(~is_whitespace[:-1] & is_whitespace[1:]) + 1
    removed_spans = merge_spans(
        word_ends[starts + periods - 1], word_ends[starts + lengths - 1]
    )
    return b"".join(text[segment] for segment in complement_slices(removed_spans))
