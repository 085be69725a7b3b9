"""Test SimHash grouping and the trie join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ritornel.llm import queries
from ritornel.llm.hamming_join import find_hamming_edges, find_near_pairs
from ritornel.llm.simhash import drop_near_copies, fingerprint, group_near_copies
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    read_texts,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints that form dense clusters and long chains."""
    rng = Random(count)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(set(values)) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        values.append(
            rng.choice([values[0], *values[-9:]])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize("budget", [0, 1, 3, 9, 63])
def test_trie_traversal_returns_exactly_the_near_pairs_per_root(budget):
    rows = sorted(
        (value % 7 // 5, value) for value in generate_clustered_fingerprints(700)
    )
    roots, values = np.array(rows).T.copy()
    actual = [
        sorted(pair)
        for batch in find_near_pairs(roots, values, budget)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        [i, j]
        for i, j in combinations(range(len(rows)), 2)
        if rows[i][0] == rows[j][0] and distance(rows[i][1], rows[j][1]) <= budget
    ]


@pytest.mark.parametrize("max_subtree_size", [25, 10_000])
def test_splitting_large_subtrees_preserves_connected_components(
    spark, small_batches, max_subtree_size
):
    values = generate_clustered_fingerprints(500)
    fingerprints_df = spark.createDataFrame(zip(values), "fingerprint long")
    edges = find_hamming_edges(fingerprints_df, 3, max_subtree_size).collect()
    expected_edges = [pair for pair in combinations(values, 2) if distance(*pair) <= 3]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected_edges)


def test_grouping_matches_brute_force_on_duplicates_and_edge_cases(spark):
    texts = generate_overlapping_texts()
    result = group_near_copies(create_documents_df(spark, texts.items()))
    assert collect_sorted_rows(
        result, "doc_id", "fingerprint", "component_id"
    ) == expected_rows(texts)


def test_simhash_dedup_matches_brute_force_on_sample_data(spark, sample_dir):
    result = queries.simhash_dedup(spark, sample_dir)
    assert collect_sorted_rows(result) == expected_rows(read_texts(sample_dir))


def test_fingerprint_counts_every_shingle_of_long_text():
    text = generate_text(Random(1), 66_000) + " la" * 70_000
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint("la la la")


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text_a = generate_text(Random(1), 50)
    text_b = generate_text(Random(2), 50)
    rows = [
        (7, text_a),
        (3, text_a, "xx"),
        (3, text_a, "aa"),
        (3, text_a, "aa"),
        (None, text_a),
    ]
    rows += [(None, text_b), (None, text_b), (8, None), (9, " ")]
    deduplicated_df = drop_near_copies(create_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "lang") == [
        (3, "aa"),
        (8, None),
        (None, None),
    ]
