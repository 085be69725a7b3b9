"""Extract mentions of values from a corpus, along with their context patterns.

A *mention* consists of the document key, a ``kind``, a span, its ``patterns``, its ``instance``,
and a ``head`` (first-token hash) that later scans use to locate the instance. An instance is the
hash of a value, so no table stores the personal data itself.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from xxhash import xxh64_intdigest

from ritornel.llm import identifiers
from ritornel.llm.contexts import (
    SLOT_AFTER,
    SLOT_BEFORE,
    VALUE_START,
    Tokens,
    broadcast_bloom_filter,
)
from ritornel.llm.documents import KEY, select_with_key, text_bytes
from ritornel.llm.identifiers import LEARNED, Span, value_from, find_value_ending_at
from ritornel.llm.steps import settle
from ritornel.llm.tasks import apply_per_document

_MENTIONS_SCHEMA = (
    "mentions array<struct<kind: string, start: long, end: long, instance: long, head: long, "
    "patterns: array<long>>>"
)


def find_known_format_mentions(docs: DataFrame) -> DataFrame:
    """Return the mentions of all identifiers and secrets that match a known format."""
    return _scan(docs, _extract_by_format)


def value_mentions(
    docs: DataFrame, sought: DataFrame, sieve_bits: int = 26
) -> DataFrame:
    """Return the mentions matching the hashes in the single-column DataFrame ``sought``.

    A pattern hash matches any value in its slot. An instance hash together with its head matches
    every occurrence of that value. Matching uses a Bloom filter, so false positives are possible.
    Mentions that overlap a known-format mention are excluded.
    """
    bloom_filter = broadcast_bloom_filter(sought, sieve_bits)
    mentions = _scan(docs, partial(_extract_by_bloom_filter, bloom_filter))
    bloom_filter.unpersist()
    return mentions


def hash_instances(values: DataFrame) -> DataFrame:
    """Compute the ``instance`` and ``head`` hashes of each non-null ``value``."""
    non_null_values = values.selectExpr("string(value) AS value").dropna()
    hashes = apply_per_document(
        values.sparkSession,
        _instance_and_head_hashes,
        "instance long, head long",
        "value",
    )
    return non_null_values.select(hashes.alias("known")).select("known.*")


def _scan(docs: DataFrame, extractor: Callable[[str], list[tuple]]) -> DataFrame:
    def extract_mentions(text: bytes) -> tuple[list[tuple]]:
        return (extractor(text.decode(errors="replace")),)

    scanned = apply_per_document(
        docs.sparkSession, extract_mentions, _MENTIONS_SCHEMA, text_bytes()
    )
    return settle(
        select_with_key(docs, scanned.alias("scanned")).select(
            *KEY, inline("scanned.mentions")
        )
    )


def _extract_by_format(text: str) -> list[tuple]:
    spans = identifiers.find_known_format_spans(text)
    tokens = Tokens(text) if spans else None
    return [
        (*span, _instance_hash(text, span), None, tokens.patterns(*span[1:]))
        for span in spans
    ]


def _extract_by_bloom_filter(sieve: Broadcast, text: str) -> list[tuple]:
    might_contain = sieve.value.holds
    tokens = Tokens(text)
    is_slot_start = np.zeros(len(tokens.singles), bool)
    is_slot_start[1:] = might_contain(tokens.singles[:-1] + SLOT_AFTER)
    is_slot_start[2:] |= might_contain(tokens.pairs[:-1] + SLOT_AFTER)
    slot_end_tokens = np.flatnonzero(might_contain(tokens.pairs[1:] + SLOT_BEFORE))
    head_offsets = tokens.starts[might_contain(tokens.singles + VALUE_START)]

    def find_span_ending_at(token_index: int) -> Span | None:
        return find_value_ending_at(
            text, tokens.ends[token_index], tokens.starts[: token_index + 1]
        )

    def build_mention(span: Span) -> tuple:
        start_token, end_token = np.searchsorted(
            tokens.ends, (span.start, span.end), "right"
        )
        # A suffix of a name can be a value, but right-context patterns apply only to the full name.
        slot_types = (
            (SLOT_AFTER, SLOT_BEFORE)
            if span == find_span_ending_at(end_token - 1)
            else (SLOT_AFTER,)
        )
        patterns = [
            pattern
            for pattern in tokens.patterns(span.start, span.end)
            if pattern & 3 in slot_types
        ]
        return (
            *span,
            _instance_hash(text, span),
            tokens.singles[start_token] + VALUE_START,
            patterns,
        )

    candidate_spans = filter(None, map(partial(value_from, text), head_offsets))
    spans = {
        *map(partial(value_from, text), tokens.starts[is_slot_start]),
        *map(find_span_ending_at, slot_end_tokens),
        *(
            span
            for span in candidate_spans
            if might_contain(np.int64(_instance_hash(text, span)))
        ),
    } - {None}
    known_format_spans = identifiers.find_known_format_spans(text) if spans else []
    return list(
        map(build_mention, identifiers.exclude_overlapping(spans, known_format_spans))
    )


def _instance_hash(text: str, span: Span) -> int:
    return xxh64_intdigest(text[span.start : span.end].encode()) - (1 << 63)


def _instance_and_head_hashes(value: str) -> tuple[int, int | None]:
    head_hashes = Tokens(value).singles + VALUE_START
    return _instance_hash(value, Span(LEARNED, 0, len(value))), next(
        iter(head_hashes), None
    )
