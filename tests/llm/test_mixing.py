"""Tests for source mixing: sampling rates, Poisson-distributed copy counts and shuffling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from ritornel.llm.mixing import mix_sources, source_rates
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_documents_df


def create_rates_df(spark, **rates: float):
    return spark.createDataFrame(rates.items(), "source string, rate double")


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(10_000).selectExpr(
        "id AS doc_id",
        "repeat('x', 1 + id % 7) AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
    )


def test_computes_rates_from_weights_or_temperature(spark):
    rows = [
        (1, "é" * 4, None, "a"),
        (2, "x" * 8, None, "a"),
        (3, "four", None, "b"),
        (4, None),
    ]
    docs = create_documents_df(spark, rows)
    expected_temperature_rates = [
        ("a", 16, 4 / 7, 0.75),
        ("b", 4, 2 / 7, 1.5),
        (None, 1, 1 / 7, 3.0),
    ]
    assert_same_rows(source_rates(docs), expected_temperature_rates)
    weighted_rates = source_rates(
        docs, {"a": 1, None: 3, "absent": 9}, scale=2, size=lit(1)
    )
    assert_same_rows(
        weighted_rates, [("a", 2, 0.25, 1.0), ("b", 1, 0.0, 0.0), (None, 1, 0.75, 6.0)]
    )
    assert mix_sources(docs, source_rates(docs, {})).isEmpty()
    with pytest.raises(ValueError):
        source_rates(docs, {"a": -1})


def test_mix_matches_target_proportions_and_is_shuffled(docs, spread_out):
    weights = {"web": 0.2, "books": 0.5, None: 0.3}
    mixed = mix_sources(docs, source_rates(docs, weights)).collect()
    assert len(mixed) == pytest.approx(10_000, rel=0.04)
    for sample in (mixed[:3000], mixed[-3000:]):
        shares = {
            source: count / 3000
            for source, count in Counter(r.source for r in sample).items()
        }
        assert shares == pytest.approx(weights, abs=0.03)
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.04
    )


def test_copy_count_is_poisson_quantile_of_hash_at_any_rate(spark):
    rates = {"rare": 0.05, "even": 1.0, "often": 37.5, "flood": 2500.0}
    sources = (
        ["rare"] * 400 + ["even"] * 300 + ["often"] * 40 + ["flood"] * 4 + ["unlisted"]
    )
    docs = create_documents_df(
        spark, [(i, f"t{i}", None, source) for i, source in enumerate(sources)]
    )
    hashes = docs.select("doc_id", xxhash64(lit(0), "doc_id", "text"))
    expected = []
    for doc_id, hash_value in collect_sorted_rows(hashes)[:-1]:
        count = poisson_quantile(rates[sources[doc_id]], hash_value % 2**64 / 2**64)
        expected += [(doc_id, index) for index in range(count)]
    mixed = mix_sources(docs, create_rates_df(spark, **rates))
    assert collect_sorted_rows(mixed, "doc_id", "copy_index") == expected


def test_mix_depends_on_seed_but_not_partitioning(spark, docs):
    rates = create_rates_df(spark, books=0.5)
    mixed = mix_sources(docs, rates).collect()
    assert mix_sources(docs.repartition(5), rates).collect() == mixed
    assert mix_sources(docs, rates, seed=1).collect() != mixed


def test_duplicate_rows_with_null_id_and_text_get_same_copy_count(spark):
    mixed = mix_sources(
        create_documents_df(spark, [(None, None, None, "a")] * 2),
        create_rates_df(spark, a=9.0),
    )
    assert set(Counter(row.copy_index for row in mixed.collect()).values()) == {2}


def test_shuffle_balances_partitions_without_range_partitioning(spark, docs, capsys):
    mixed = mix_sources(docs, create_rates_df(spark, web=2.0))
    mixed.explain()
    assert "rangepartitioning" not in capsys.readouterr().out
    partition_sizes = Counter(
        row[0] for row in mixed.select(spark_partition_id()).collect()
    )
    assert list(partition_sizes.values()) == pytest.approx([14_000 / 8] * 8, rel=0.1)


def test_long_text_is_sized_in_bytes_and_copied_without_truncation(spark):
    text = "lé " * 1_000_000
    docs = create_documents_df(
        spark, [(1, text, None, "long"), (2, "x", None, "short")]
    )
    assert collect_sorted_rows(source_rates(docs), "source", "size") == [
        ("long", 4_000_000),
        ("short", 1),
    ]
    copies = mix_sources(docs, create_rates_df(spark, long=6.0)).collect()
    assert len(copies) > 1 and all(row.text == text for row in copies)
