"""Tests for quality signals against reference counts, and host filtering on synthetic data."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from ritornel.llm.quality import (
    SIGNALS,
    fit_beta_prior,
    judge_documents,
    add_quality_signals,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)


def reference_signals(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def create_host_documents(spark, hosts: dict[str | None, tuple[int, int]]):
    """Create the given numbers of passing and failing documents for each host or URL."""
    rng, rows = Random(1), []
    for source, (num_passing, num_failing) in hosts.items():
        for num_words in [60] * num_passing + [5] * num_failing:
            rows.append((len(rows), generate_text(rng, num_words), None, source))
    return create_documents_df(spark, rows)


def test_signals_match_reference(spark):
    texts = generate_overlapping_texts() | {
        1: "a <b> & c|d\n \n \nx\nx\nx \n#",
        2: generate_text(Random(1), 99_000),
    }
    result = add_quality_signals(create_documents_df(spark, texts.items()))
    expected = sorted(
        (doc_id, *reference_signals(text or "")) for doc_id, text in texts.items()
    )
    assert collect_sorted_rows(result, "doc_id", *SIGNALS) == expected


def test_base_rules_fail_just_beyond_thresholds(spark):
    def build_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_distinct)), *["la"] * num_repeated])

    rows = enumerate(
        [build_text(49, 0), build_text(50, 0), build_text(30, 30), build_text(30, 31)]
    )
    actual = collect_sorted_rows(
        add_quality_signals(create_documents_df(spark, rows)), "doc_id", "base_failed"
    )
    assert actual == [(0, True), (1, False), (2, False), (3, True)]


def test_rejects_low_quality_host_unless_sample_is_small(spark):
    hosts = {f"site{i}.example": (36, 4) for i in range(40)}
    hosts |= {"https://www.Spam.example/a": (3, 20), "spam.example": (2, 25)}
    hosts |= {"unlucky.example": (1, 2), None: (2, 30)}
    rows = judge_documents(create_host_documents(spark, hosts)).collect()
    kept_counts = Counter(row.host for row in rows if row.kept)
    assert [
        kept_counts[host] for host in ("spam.example", "unlucky.example", None)
    ] == [0, 1, 2]
    assert kept_counts["site7.example"] == 36
    rates = {row.host: row.host_failure_rate for row in rows}
    assert (
        0.5 < rates["spam.example"] < 45 / 50 and 0.1 < rates["unlucky.example"] < 0.5
    )
    assert rates[None] is None


def test_spam_passing_base_rules_counts_towards_host_failure_rate(spark):
    text = generate_text(Random(2), 90)
    spam = [
        text.replace(" ", "$ "),
        text.replace(" ", "_" * 9 + " "),
        text + "\nHome" * 4,
    ]
    rows = [(1000 + i, spam[i % 3], None, "spam") for i in range(30)]
    docs = create_host_documents(spark, {"a": (40, 0), "b": (40, 0)})
    result = judge_documents(
        docs.union(create_documents_df(spark, [*rows, (999, spam[0], None, "a")]))
    )
    assert collect_sorted_rows(
        result.filter("doc_id BETWEEN 999 AND 1002"), "host", "failed_rules", "kept"
    ) == [
        ("a", ["symbol_heavy"], True),
        ("spam", ["odd_word_length"], False),
        ("spam", ["repeated_lines"], False),
        ("spam", ["symbol_heavy"], False),
    ]


def test_rejects_no_host_in_uniformly_low_quality_corpus(spark):
    result = judge_documents(
        create_host_documents(spark, {"a": (10, 30), "b": (9, 31), "c": (11, 29)})
    )
    assert result.filter("kept").count() == 30


def test_duplicate_rows_count_once_per_host(spark):
    docs = create_host_documents(spark, {"a": (20, 1), "b": (20, 1)})
    duplicates = create_documents_df(spark, [(99, "short", None, "a")] * 200)
    assert Counter(
        row.kept for row in judge_documents(docs.union(duplicates)).collect()
    ) == {
        True: 40,
        False: 202,
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    hosts = spark.createDataFrame(
        np.column_stack([sizes, failures]), ["n_docs", "n_failed"]
    )
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 15), rel=0.08)
    assert (
        fit_beta_prior(hosts.limit(1)).strength
        == fit_beta_prior(hosts.limit(0)).strength
        == 2
    )


def test_same_document_is_evaluated_separately_per_host(spark, spread_out):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(doc_id, text, None, "good") for doc_id in range(40)]
    rows += [(doc_id, "junk", None, "bad") for doc_id in range(40, 60)]
    rows += [(0, text, None, "bad"), (0, text, None, None)]
    actual = (
        judge_documents(create_documents_df(spark, rows)).filter("doc_id = 0").collect()
    )
    assert len(actual) == 3
    assert {row.host: row.kept for row in actual} == {
        "good": True,
        "bad": False,
        None: True,
    }


def test_posterior_rates_and_filter_decisions_match_reference(spark):
    rng, hosts = Random(3), {}
    for i in range(120):
        rate, size = rng.betavariate(1, 2), rng.randint(1, 30)
        num_failing = sum(rng.random() < rate for _ in range(size))
        hosts[f"host{i}"] = size - num_failing, num_failing
    passes, failures = np.array(list(hosts.values())).T
    sizes = passes + failures
    mean = failures.sum() / (passes + failures).sum()
    chi_squared = np.sum(sizes * (failures / sizes - mean) ** 2) / (mean * (1 - mean))
    dof_per_host = 1 - sizes / sizes.sum()
    strength = (
        np.sum((sizes - 1) * dof_per_host) / (chi_squared - dof_per_host.sum()) - 1
    )
    alpha = failures + mean * strength
    beta = passes + (1 - mean) * strength
    rates = alpha / (alpha + beta)
    stddevs = np.sqrt(alpha * beta / ((alpha + beta) ** 2 * (alpha + beta + 1)))
    is_rejected = (rates > 0.5) & (rates > mean + 2 * stddevs)
    assert 0 < passes[is_rejected].sum() < passes[rates > 0.5].sum()

    by_host = judge_documents(create_host_documents(spark, hosts)).groupBy(
        "host", "host_failure_rate"
    )
    expected = zip(hosts, rates.tolist(), np.where(is_rejected, 0, passes).tolist())
    assert_same_rows(by_host.agg(count_if("kept")), list(expected))
