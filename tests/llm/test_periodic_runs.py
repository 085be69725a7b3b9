"""Tests for periodic run detection against a brute-force search of every period and position."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ritornel.llm.maximal_pairs import find_runs
from ritornel.llm.periodic_runs import collapse_periodic_runs
from ritornel.llm.queries import periodic_run_report
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.test_plans import explain_plan


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_periodic_runs(
    words: list, min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_repeat = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(is_repeat)).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long = lengths >= max(min_length, min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def collapsed(words: list[str], runs: list[tuple]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def expected_report_row(doc_id: int, words: list[str]) -> tuple:
    runs = reference_periodic_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    run_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        collapsed(words, runs)
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def fibonacci_words(min_size: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < min_size:
        previous, current = current, current + previous
    return current


def generate_periodic_texts() -> list[str | None]:
    rng = Random(1)

    def generate_runs(depth: int) -> list[str]:
        if not depth:
            return rng.choices(["ka", "Ka", "lé", "🎻"], k=rng.randint(1, 3))
        return (generate_runs(depth - 1) + generate_runs(0)) * rng.randint(
            1, 5
        ) + generate_runs(depth - 1)

    def join_with_whitespace(words: list[str]) -> str:
        return "".join(rng.choice([" ", " ", "\n", "\t\v "]) + word for word in words)

    texts = [join_with_whitespace(generate_runs(rng.randint(1, 3))) for _ in range(150)]
    texts += ["x x x", "x x x", "a " * 6 + "b " * 6, " ".join(fibonacci_words(600))]
    return texts + EDGE_CASE_TEXTS


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(0, 9), st.integers(2, 4))
def test_find_runs_matches_reference(symbols, min_length, min_repeats):
    actual = find_runs(np.array([*symbols, -1]), min_length, min_repeats)
    assert actual == reference_periodic_runs(symbols, min_length, min_repeats)


@pytest.mark.parametrize("bounds", [(6, 4), (2, 2), (20, 3)])
def test_detects_and_collapses_nested_and_overlapping_runs(
    spark, small_batches, bounds
):
    texts = generate_periodic_texts()
    rows = collect_by_id(
        collapse_periodic_runs(create_documents_df(spark, enumerate(texts)), *bounds)
    )
    for doc_id, text in enumerate(texts):
        words, row = split_words(text), rows[doc_id]
        runs = reference_periodic_runs(words, *bounds)
        assert (row.n_words, list(map(tuple, row.runs))) == (len(words), runs)
        assert split_words(row.text) == collapsed(words, runs)
        assert runs or row.text == text


def test_preserves_whitespace_around_collapsed_run(spark):
    docs = create_documents_df(spark, [(1, " Title\n\n" + "buy  now\n" * 5 + "\nEnd ")])
    assert collapse_periodic_runs(docs).first().text == " Title\n\nbuy  now\n\nEnd "


def test_report_selects_first_longest_run_without_shuffle(spark):
    texts = generate_periodic_texts()
    report = periodic_run_report(create_documents_df(spark, enumerate(texts)))
    plan = explain_plan(report)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_same_rows(
        report,
        [expected_report_row(n, split_words(text)) for n, text in enumerate(texts)],
    )


def test_handles_long_texts_in_subquadratic_time(spark):
    page = generate_text(Random(2), 30_000)
    table_text = " ".join(f"row{i} 0 0 0 0 0 0" for i in range(30_000))
    docs = create_documents_df(
        spark, [(1, "la " * 200_000), (2, f"{page}\n" * 5), (3, table_text)]
    )
    rows = collect_by_id(collapse_periodic_runs(docs))
    assert (rows[1].runs, rows[1].text) == ([(0, 200_000, 1)], "la ")
    assert (rows[2].runs, rows[2].text) == ([(0, 150_000, 30_000)], f"{page}\n")
    assert rows[3].runs == [(7 * i + 1, 6, 1) for i in range(30_000)]


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError):
        collapse_periodic_runs(create_documents_df(spark, []), min_repeats=1)
