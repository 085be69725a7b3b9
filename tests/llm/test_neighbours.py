"""Tests for approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from ritornel.llm import neighbours, queries
from ritornel.llm.neighbours import build_index, search_index
from ritornel.llm.pruned_graph import NO_NEIGHBOUR, GraphSettings, robust_prune
from tests.comparison import assert_same_rows, collect_sorted_rows


def create_vectors_df(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table(columns, names=["vec_id", "embedding"]))


def compute_recall(result, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting that ranks are complete and ordered and scores are exact."""
    rows, num_hits = collect_sorted_rows(result), 0
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(10)
    ]
    for offset in range(0, len(rows), 10):
        query_id, top_k = rows[offset][0], [
            row[:1:-1] for row in rows[offset : offset + 10]
        ]
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert top_k == sorted(top_k)
        assert all(
            math.isclose(score, distances[vec_id], rel_tol=1e-12)
            for score, vec_id in top_k
        )
        true_neighbours = np.argsort(distances, kind="stable")[:10]
        num_hits += sum(vec_id in true_neighbours for _, vec_id in top_k)
    return num_hits / len(rows)


@pytest.mark.parametrize("shape", ["noise", "clusters", "copies"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 48))
    if shape == "clusters":
        vectors = 1000 + vectors / 50 + vectors[rng.integers(25, size=len(vectors))]
    if shape == "copies":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    vectors_df = create_vectors_df(spark, list(enumerate(vectors)))
    index = build_index(vectors_df, shard_bytes=450_000)
    assert index.select("shard").distinct().count() == 3
    assert collect_sorted_rows(index.selectExpr("explode(vec_ids)")) == list(
        zip(range(4000))
    )
    result = search_index(index, vectors_df.filter("vec_id % 20 = 0"), block_size=90)
    assert compute_recall(result, vectors, range(0, 4000, 20)) >= 0.97


def test_query_recall_on_sample_data(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    result = queries.nearest_neighbours(spark, sample_dir)
    assert compute_recall(result, vectors, range(0, len(vectors), 100)) >= 0.97


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (4, [1, 1]),
        (3, [1, -1]),
        (2, [1, 0]),
        (5, [2.0**127, 0]),
    ]
    rows += [(None, [1, 0]), (6, [1, 0, 0]), *enumerate(invalid_vectors, 10)]
    vectors_df = create_vectors_df(spark, rows).selectExpr(
        "*", "0 AS shard", "'x' AS score", "1 AS rank"
    )
    result = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id > 5")
    )
    expected = [(1, 1, 2, 0.0), (1, 2, 3, 1.0), (1, 3, 4, 1.0), (1, 4, 5, 2.0**127)]
    assert_same_rows(result, expected)


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = create_vectors_df(spark, [])
    assert search_index(build_index(empty_df), vectors_df).collect() == []
    assert search_index(build_index(vectors_df), empty_df).collect() == []


@pytest.mark.parametrize("alpha, kept", [(1, [1, 3, NO_NEIGHBOUR]), (1.2, [1, 3, 4])])
def test_pruning_keeps_diverse_edges_and_larger_alpha_adds_long_edges(alpha, kept):
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [9, 0]], np.float32)
    candidates = np.array([[4, 2, NO_NEIGHBOUR, 3, 1]])
    selected = robust_prune(
        points, np.array([0]), candidates, GraphSettings(3, alpha=alpha)
    )
    assert selected.tolist() == [kept]


def test_index_is_shuffled_once_for_all_query_blocks(spark, small_batches, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    vectors_df = create_vectors_df(spark, list(enumerate(vectors)))
    index = build_index(vectors_df, shard_bytes=12_000)
    shuffle_inputs = []
    original_by_shard = neighbours._by_shard
    monkeypatch.setattr(
        neighbours,
        "_by_shard",
        lambda *args: shuffle_inputs.append(args[0]) or original_by_shard(*args),
    )
    assert (
        compute_recall(
            search_index(index, vectors_df, block_size=7), vectors, range(300)
        )
        == 1
    )
    (shuffle_input,) = shuffle_inputs
    assert shuffle_input.agg(count("node"), count("targets")).first() == (300, 4 * 43)


def test_recall_increases_with_beam_width_until_exact(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 24)).astype(np.float32)
    vectors_df = create_vectors_df(spark, list(enumerate(vectors)))
    index = build_index(vectors_df, settings=GraphSettings(8, 16))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results = (search_index(index, queries_df, beam=beam) for beam in (20, 700, 3000))
    narrow_recall, wide_recall, full_recall = (
        compute_recall(result, vectors, range(0, 3000, 20)) for result in results
    )
    assert narrow_recall < 0.9 < wide_recall <= full_recall == 1
