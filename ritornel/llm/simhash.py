"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so all documents that share a fingerprint form a single leaf
in the trie self-join of ``hamming_join``.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, row_number, struct, to_json
from xxhash import xxh64_intdigest

from ritornel.llm.documents import (
    KEY,
    annotate,
    key_columns,
    select_with_key,
    unused_column_names,
    text_bytes,
)
from ritornel.llm.hamming_join import find_hamming_edges
from ritornel.llm.steps import settle
from ritornel.llm.tasks import apply_per_document
from ritornel.llm.words import Words
from ritornel.operators.components import connected_components
from ritornel.operators.joins import skew_join
from ritornel.operators.merging import remap_foreign_key

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def group_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add each document's ``fingerprint`` (16 hex digits) and its cluster's ``component_id``.

    Words are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is
    set in more than half of the XXH64 hashes of all shingles of ``shingle_words`` words. A shorter
    text is a single shingle; a null text or one without words has fingerprint zero. Clusters are
    the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the cluster, or null if all of its ids are null. See
    ``documents`` for the handling of duplicate rows and other columns.
    """

    def build_result(match: Column) -> Column:
        hex_digits = lower(lpad(F.hex(match.fingerprint), 16, "0"))
        return struct(
            hex_digits.alias("fingerprint"), match.first.doc_id.alias("component_id")
        )

    return annotate(
        docs, _assign_clusters(docs, shingle_words, max_distance), build_result
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``group_near_copies`` cluster, taken from its first document.

    If that document has several rows, keep the one whose non-text columns sort first as JSON.
    """
    *key_cols, sort_col, row_num_col = unused_column_names(docs, *KEY, "rest", "turn")
    members = _assign_clusters(docs, shingle_words, max_distance)
    canonical_keys = (
        members.filter("doc = first.doc AND tag = first.tag")
        .select(*KEY)
        .toDF(*key_cols)
    )
    metadata_json = to_json(struct(docs.colRegex("`(?!text$).*`")))
    return (
        docs.withColumns(
            {**dict(zip(key_cols, key_columns())), sort_col: metadata_json}
        )
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(*key_cols).orderBy(sort_col)),
        )
        .filter(col(row_num_col) == 1)
        .join(canonical_keys, key_cols, "semi")
        .drop(*key_cols, sort_col, row_num_col)
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key, ``fingerprint`` and cluster representative.

    The ``first`` column holds the key and id of the cluster's first document.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_text(text: bytes) -> tuple[int]:
        return (fingerprint(text, shingle_words),)

    hashed = apply_per_document(
        docs.sparkSession, hash_text, "fingerprint long", text_bytes()
    )
    members = settle(
        select_with_key(
            docs, "doc_id", hashed.fingerprint.alias("fingerprint")
        ).distinct()
    )
    fingerprints = settle(
        members.groupBy("fingerprint").agg(F.min(struct(*KEY, "doc_id")).alias("first"))
    )
    components = connected_components(find_hamming_edges(fingerprints, max_distance))
    initial_labels = fingerprints.withColumn("component", col("fingerprint"))
    labels = settle(remap_foreign_key(initial_labels, "component", components))
    canonical_docs = labels.groupBy("component").agg(F.min("first").alias("first"))
    clusters = skew_join(labels.drop("first"), canonical_docs, "component").drop(
        "component"
    )
    return skew_join(members.drop("doc_id"), clusters, "fingerprint")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = Words(text.lower())
    if not words:
        return 0
    shingle_length = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_length + 1
    shingles = words.runs(np.arange(num_shingles), shingle_length)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, num_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
