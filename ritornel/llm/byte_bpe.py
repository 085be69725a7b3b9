"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A regex splits a batch of texts into pre-tokens, and the distinct ones are encoded in two stages.
A minimal perfect hash directly resolves those that are in the vocabulary. The rest start as a
linked list of bytes, and adjacent pairs are merged using a heap (lowest rank first, ties leftmost),
so even a one-megabyte pre-token takes only ``O(n log n)`` time. No shuffle is needed.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, the layout that
training jobs read: ``numpy.frombuffer(token_ids, "<u4")``.
"""

from base64 import b64decode
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ritornel.llm.documents import add_struct_fields, text_bytes
from ritornel.llm.perfect_hash import PerfectHash
from ritornel.llm.pretokens import split_texts
from ritornel.llm.tasks import apply_per_slice
from ritornel.sources.files import read_text

# Matches contractions, runs of letters, digits or symbols (optional leading space), and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BYTES = 4
_BATCH_BYTES = 4 << 20

# Limits of each Python worker's merge cache: number of entries, and pre-token length in bytes.
_REMEMBERED, _LONGEST_REMEMBERED = 1 << 19, 32
_ENCODED_PIECE_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.binary()})


class Tokenizer:
    """A BPE vocabulary and its split pattern (applied by ``pretokens``), without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte.")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        id_by_text = {}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 2)), pa.binary()
        )
        for token, rank in ranks.items():
            with suppress(UnicodeDecodeError):
                id_by_text[token.decode()] = pack("<I", rank)
        self._hash = PerfectHash(list(id_by_text))
        slot_order = np.argsort(self._hash.slots(list(id_by_text)))
        self._slot_texts = pa.array(list(id_by_text)).take(slot_order)
        self._slot_ids = pa.array(list(id_by_text.values())).take(slot_order)
        self._recent = _ENCODED_PIECE_SCHEMA.empty_table()

    def encode(self, text: str) -> bytes:
        """Encode one text as packed token ids."""
        return self.encode_batch(pa.array([text.encode()]))[0].as_py()

    def decode(self, ids: bytes) -> bytes:
        """Decode one text's packed token ids to bytes."""
        return self.decode_batch(pa.array([ids]))[0].as_py()

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text in a non-empty batch as packed token ids."""
        per_text = [
            pa.array(split, pa.string()) for split in split_texts(self._pattern, texts)
        ]
        pieces = pa.concat_arrays(per_text).dictionary_encode()
        ids = self._look_up(pieces.dictionary)
        return _concat_groups(ids.take(pieces.indices), list(map(len, per_text)))

    def decode_batch(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids to bytes. Raises ``ValueError`` for an unknown id."""
        rows = packed_ids.to_pylist()
        ids = np.frombuffer(b"".join(rows), "<u4")
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary.")
        return _concat_groups(tokens, [len(row) // _ID_BYTES for row in rows])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Look up each pre-token's packed ids by perfect hash, falling back to BPE merging."""
        slots = self._hash.slots(pieces.to_numpy(zero_copy_only=False))
        is_miss = pc.not_equal(self._slot_texts.take(slots), pieces)
        merged_ids = self._merge_all(pieces.filter(is_miss))
        return pc.replace_with_mask(self._slot_ids.take(slots), is_miss, merged_ids)

    def _merge_all(self, pieces: pa.Array) -> pa.Array:
        """Return packed ids for distinct pre-tokens, merging only those not in the LRU cache."""
        is_hit = pc.is_in(self._recent["piece"], pieces)
        hits = self._recent.filter(is_hit)
        ids = hits["ids"].take(pc.index_in(pieces, hits["piece"])).combine_chunks()
        misses = pieces.filter(ids.is_null()).to_numpy(zero_copy_only=False)
        ids = pc.replace_with_mask(
            ids, ids.is_null(), pa.array(map(self._merge, misses), pa.binary())
        )

        is_cacheable = pc.less_equal(pc.binary_length(pieces), _LONGEST_REMEMBERED)
        latest = pa.table([pieces, ids], schema=_ENCODED_PIECE_SCHEMA).filter(
            is_cacheable
        )
        older = self._recent.filter(pc.invert(is_hit))
        self._recent = (
            pa.concat_tables([latest, older]).slice(0, _REMEMBERED).combine_chunks()
        )
        return ids

    def _merge(self, piece: str) -> bytes:
        """BPE-encode a pre-token as packed ids. List nodes are indexed by starting byte offset."""
        data, get_rank = piece.encode(), self._ranks.get
        size = len(data)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if not middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            left_start = prev_start[start]
            right_end = next_start[end]
            if start and (rank := get_rank(data[left_start:end])) is not None:
                heappush(heap, (rank, left_start, end))
            if end < size and (rank := get_rank(data[start:right_end])) is not None:
                heappush(heap, (rank, start, right_end))
        ids = [
            get_rank(data[start:end])
            for start, end in enumerate(next_start[:size])
            if end
        ]
        return pack(f"<{len(ids)}I", *ids)


def load_tokenizer(
    spark: SparkSession, location: str, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a rank file (one base64 token and its rank per line) from a local path or a URL."""
    text = (
        read_text(spark, location)
        if urlparse(location).scheme
        else Path(location).read_text()
    )
    entries = filter(None, map(str.split, text.splitlines()))
    return Tokenizer({b64decode(token): int(rank) for token, rank in entries}, pattern)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full text. Null or empty text yields no tokens.

    With ``decode``, also add the round-tripped bytes as ``decoded`` in the same pass. Rows are
    encoded independently. See ``documents`` for extra columns, long texts and empty tables.
    """

    def encode(worker_tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
        ids = worker_tokenizer.encode_batch(texts)
        counts = pc.divide(pc.binary_length(ids).cast(pa.int64()), _ID_BYTES)
        return (
            [ids, counts, worker_tokenizer.decode_batch(ids)]
            if decode
            else [ids, counts]
        )

    schema = "token_ids binary, n_tokens long" + (", decoded binary" if decode else "")
    return _apply_tokenizer(docs, tokenizer, encode, schema, text_bytes())


def decode_documents(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes, empty for null. An unknown id fails the job."""

    def decode(worker_tokenizer: Tokenizer, ids: pa.Array) -> list[pa.Array]:
        return [worker_tokenizer.decode_batch(ids.fill_null(b""))]

    return _apply_tokenizer(rows, tokenizer, decode, "decoded binary", col("token_ids"))


def _apply_tokenizer(
    rows: DataFrame,
    tokenizer: Tokenizer,
    func: Callable[..., list],
    schema: str,
    input_col: Column,
) -> DataFrame:
    """Add the columns computed by ``func``. The vocabulary has a fixed size, so it is broadcast."""
    spark = rows.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def apply(column: pa.Array) -> list[pa.Array]:
        return func(tokenizer_bc.value, column)

    return add_struct_fields(
        rows, apply_per_slice(spark, apply, schema, input_col, slice_bytes=_BATCH_BYTES)
    )


def _concat_groups(parts: pa.Array, sizes: Sequence[int]) -> pa.Array:
    """Concatenate consecutive ``parts`` in groups of the given ``sizes``."""
    return pc.binary_join(pa.ListArray.from_arrays(np.cumsum([0, *sizes]), parts), b"")
