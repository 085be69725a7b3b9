"""Match fingerprints of positions within documents, and collect the matches per document.

A corpus has hundreds of fingerprints per document, so they are shuffled in packed blocks instead of
individual rows: once by fingerprint to find matches, and once by document. An *entry* is a row of
64-bit integers: the fingerprint, a *mark* identifying the position in the document, and the
document key. An entry is *settled* once it is known to match and no other match depends on it.

Like a map-side combine, each task settles what it can before the shuffle, so even a hot fingerprint
covering a third of the corpus is sent only a few times per task. Reducers compact their buffers in
the same way, so they hold mostly distinct fingerprints.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from ritornel.llm.documents import KEY
from ritornel.llm.steps import settle, shuffle_partitions
from ritornel.llm.tasks import Batches, map_batches, iter_rows, run_start_mask

# Approximate bytes of text per bucket. A task holds only one bucket's entries in memory at a time.
BUCKET_BYTES = 8 << 20

# Entries per map-side flush, and how many flushes' worth a reducer buffers before compacting.
_ENTRIES_AT_ONCE, _SENDINGS_HELD = 1 << 19, 4

_BLOCK_SCHEMA = "bucket int, is_settled boolean, entries binary"
_MARKS_SCHEMA = "doc long, tag long, marks array<long>"
_MARK, _DOC, _TAG = -3, -2, -1

Fingerprinter = Callable[..., tuple[np.ndarray, np.ndarray]]
EntrySelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class MatchRule(NamedTuple):
    """Selectors for matching entries, and for matches that no other entry depends on.

    Both take the document ids of entries sorted by fingerprint, and each group's start and size.
    """

    fingerprint_words: int
    matches: EntrySelector
    settles: EntrySelector


def _has_duplicate(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.repeat(sizes > 1, sizes)


def _is_after_first_two(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.arange(len(ids)) >= np.repeat(starts + 2, sizes)


def _has_smaller_id(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return ids > np.repeat(np.minimum.reduceat(ids, starts), sizes)


# Match 64-bit fingerprints that occur more than once, or 128-bit ones also seen under a smaller id.
REPEATED = MatchRule(1, _has_duplicate, _is_after_first_two)
SEEN_EARLIER = MatchRule(2, _has_smaller_id, _has_smaller_id)


def estimate_num_buckets(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Estimate the number of buckets needed for each to cover about ``bucket_bytes`` of text."""
    (num_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    return (num_bytes or 0) // bucket_bytes + 1


def find_matching_marks(
    df: DataFrame,
    fingerprinter: Fingerprinter,
    rule: MatchRule,
    num_buckets: int,
    entries_at_once: int = _ENTRIES_AT_ONCE,
) -> DataFrame:
    """Return the key and sorted ``marks`` of each document that has matches under ``rule``.

    ``df`` holds the document key followed by the arguments to ``fingerprinter``, which returns the
    document's fingerprints and a mark for each. ``num_buckets`` and ``entries_at_once`` are tuning
    parameters and do not affect the result.
    """

    def emit_partition(batches: Batches) -> Batches:
        return _emit_blocks(
            rule,
            num_buckets,
            _buffer_entries(fingerprinter, rule, entries_at_once, batches),
        )

    # Which entries are settled depends on row order, so sort to keep task retries deterministic.
    blocks_df = map_batches(
        df.sortWithinPartitions(*KEY), emit_partition, _BLOCK_SCHEMA
    )
    match_partition = partial(
        _match_entries, rule, num_buckets, _SENDINGS_HELD * entries_at_once
    )
    matched_df = map_batches(
        _partition_by_bucket(blocks_df, num_buckets), match_partition, _BLOCK_SCHEMA
    )
    return settle(
        map_batches(
            _partition_by_bucket(matched_df, num_buckets), _collect_marks, _MARKS_SCHEMA
        )
    )


def _partition_by_bucket(blocks_df: DataFrame, num_buckets: int) -> DataFrame:
    """Spread buckets evenly across partitions, sorted so each task reads one bucket at a time."""
    num_partitions = min(num_buckets, shuffle_partitions(blocks_df.sparkSession))
    return blocks_df.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )


def _emit_blocks(
    rule: MatchRule, num_buckets: int, entry_batches: Iterator[np.ndarray]
) -> Batches:
    for entries in entry_batches:
        entries, is_settled = _sort_and_select(entries, rule.settles)
        yield _pack_blocks(
            entries[is_settled, _MARK:], _TAG, num_buckets, is_settled=True
        )
        yield _pack_blocks(
            entries[~is_settled], _MARK - 1, num_buckets, is_settled=False
        )


def _buffer_entries(
    fingerprinter: Fingerprinter,
    rule: MatchRule,
    flush_threshold: int,
    batches: Batches,
) -> Iterator[np.ndarray]:
    """Buffer the entries of whole documents, yielding a batch on reaching ``flush_threshold``."""
    by_key, num_entries = {}, 0
    for doc, tag, *args in (
        row for batch in batches for row in iter_rows(batch.columns)
    ):
        if (doc, tag) in by_key:
            continue
        fingerprints, marks = fingerprinter(*args)
        entries = by_key[doc, tag] = np.empty(
            (len(marks), rule.fingerprint_words + 3), np.int64
        )
        entries[:, :_MARK] = fingerprints.view(np.int64).reshape(
            -1, rule.fingerprint_words
        )
        entries[:, _MARK], entries[:, _DOC], entries[:, _TAG] = marks, doc, tag
        num_entries += len(marks) + 1
        if num_entries >= flush_threshold:
            yield np.concatenate(list(by_key.values()))
            by_key, num_entries = {}, 0
    if by_key:
        yield np.concatenate(list(by_key.values()))


def _match_entries(
    rule: MatchRule, num_buckets: int, room: int, batches: Batches
) -> Batches:
    for chunks in _iter_buckets(batches):
        buffer, num_buffered, limit = [], 0, room
        for chunk in chunks:
            yield chunk.filter(chunk["is_settled"])
            pending = chunk.filter(pc.invert(chunk["is_settled"]))
            buffer.append(_unpack_blocks(pending, rule.fingerprint_words))
            num_buffered += len(buffer[-1])
            if num_buffered > limit:
                entries, is_settled = _sort_and_select(
                    np.concatenate(buffer), rule.settles
                )
                yield _pack_blocks(
                    entries[is_settled, _MARK:], _TAG, num_buckets, is_settled=True
                )
                buffer = [entries[~is_settled]]
                num_buffered = np.count_nonzero(~is_settled)
                limit = max(room, 2 * num_buffered)
        buffer = np.concatenate(buffer)
        entries, is_match = _sort_and_select(buffer, rule.matches)
        yield _pack_blocks(
            entries[is_match, _MARK:], _TAG, num_buckets, is_settled=True
        )


def _collect_marks(batches: Batches) -> Batches:
    for chunks in _iter_buckets(batches):
        entries = np.concatenate(
            [_unpack_blocks(chunk, fingerprint_words=0) for chunk in chunks]
        )
        entries = entries[np.lexsort(entries.T)]
        entries = entries[_group_starts(entries)]
        starts = _group_starts(entries[:, _DOC:])
        marks = pa.ListArray.from_arrays(
            np.append(starts, len(entries)), entries[:, _MARK]
        )
        doc_ids, tags = entries[starts, _DOC:].T
        yield pa.record_batch({"doc": doc_ids, "tag": tags, "marks": marks})


def _sort_and_select(
    entries: np.ndarray, selector: EntrySelector
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries sorted by fingerprint, and the boolean mask computed by ``selector``."""
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    starts = _group_starts(entries[:, :_MARK])
    return entries, selector(
        entries[:, _DOC], starts, np.diff(starts, append=len(entries))
    )


def _group_starts(sorted_rows: np.ndarray) -> np.ndarray:
    is_start = np.arange(len(sorted_rows)) == 0
    for column in sorted_rows.T:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def _pack_blocks(
    entries: np.ndarray, key_idx: int, num_buckets: int, is_settled: bool
) -> pa.RecordBatch:
    """Pack one block per bucket, range-partitioned on column ``key_idx`` to compress well."""
    entries = entries.take(np.argsort(entries[:, key_idx].view(np.uint64)), axis=0)
    buckets = ((entries[:, key_idx].view(np.uint64) >> 32) * num_buckets >> 32).astype(
        np.int32
    )
    starts = _group_starts(buckets[:, None])
    offsets = np.append(starts, len(entries)) * entries.shape[1] * entries.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.ravel())]
    blocks = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "is_settled": np.full(len(starts), is_settled),
            "entries": blocks.cast(pa.binary()),
        }
    )


def _unpack_blocks(blocks: pa.RecordBatch, fingerprint_words: int) -> np.ndarray:
    """Unpack the blocks into one array of entries. Settled entries carry no fingerprint."""
    block_list = pa.ListArray.from_arrays([0, len(blocks)], blocks["entries"])
    values = np.frombuffer(pc.binary_join(block_list, b"")[0].as_py(), np.int64)
    return values.reshape(-1, fingerprint_words + 3)


def _iter_buckets(batches: Batches) -> Iterator[Batches]:
    """Group sorted batches by bucket, yielding one iterator of batch slices per bucket."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(batch["bucket"])), len(batch)]
        )
    )
    return (
        group for _, group in groupby(chunks, lambda chunk: chunk["bucket"][0].as_py())
    )
