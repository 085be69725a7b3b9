"""Tests for the packed fingerprint shuffle against a dict-based reference implementation."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from ritornel.llm.fingerprints import REPEATED, SEEN_EARLIER, find_matching_marks
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize("num_buckets", [1, 12_500_000])
@pytest.mark.parametrize(
    "rule", [REPEATED, SEEN_EARLIER], ids=["repeated", "seen_earlier"]
)
def test_fingerprint_shared_by_all_documents_matches_regardless_of_bucket_count(
    spark, small_batches, rule, num_buckets
):
    rng = Random(1)
    hot_key, *other_keys = (rng.randrange(-(2**63), 2**63) for _ in range(400))
    values_by_doc = {
        doc: [hot_key, *rng.sample(other_keys, rng.randrange(6))] for doc in range(150)
    }
    docs_by_value = defaultdict(list)
    for doc, values in values_by_doc.items():
        for value in values:
            docs_by_value[value].append(doc)

    def is_match(doc: int, value: int) -> bool:
        return (
            len(docs_by_value[value]) > 1
            if rule is REPEATED
            else docs_by_value[value][0] < doc
        )

    def compute_fingerprints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(values, rule.fingerprint_words), np.arange(len(values))

    rows = [
        (doc, rng.randrange(-(2**63), 2**63), values)
        for doc, values in values_by_doc.items()
    ]
    input_df = spark.createDataFrame(rows, "doc long, tag long, values array<long>")
    result_df = find_matching_marks(
        input_df, compute_fingerprints, rule, num_buckets, entries_at_once=3
    )
    expected = {
        doc: [i for i, value in enumerate(values_by_doc[doc]) if is_match(doc, value)]
        for doc in values_by_doc
    }
    assert collect_sorted_rows(result_df, "doc", "marks") == [
        entry for entry in expected.items() if entry[1]
    ]
