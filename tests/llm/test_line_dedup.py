"""Tests for line deduplication against a brute-force comparison with every earlier line."""

from collections import defaultdict
from math import inf
from random import Random

import pytest

from ritornel.llm import queries
from ritornel.llm.line_dedup import remove_repeated_lines
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    edit_distance,
    apply_random_edits,
    generate_overlapping_texts,
    generate_text,
    read_texts,
    within_one_edit,
)


def reference_line_dedup(
    texts: dict[int, str | None],
    max_edits: int = 1,
    min_length: int = 1,
    min_words: float = inf,
) -> dict:
    seen_by_length = defaultdict(set)
    seen_variants = set()
    results = {}

    def is_reworded(line: str) -> bool:
        words = line.encode().split()
        positions = range(len(words) + 1) if len(words) >= min_words else ()
        variants = {b" ".join(words[:pos] + words[pos + 1 :]) for pos in positions}
        has_seen_variant = not seen_variants.isdisjoint(variants)
        seen_variants.update(variants)
        return has_seen_variant

    def should_keep(line: str) -> bool:
        length = len(line)
        lengths = (
            range(max(length - 1, min_length), length + 2)
            if length >= min_length
            else ()
        )
        near_matches = (
            within_one_edit(line, seen) for n in lengths for seen in seen_by_length[n]
        )
        is_duplicate = line in seen_by_length[length] or max_edits and any(near_matches)
        seen_by_length[length].add(line)
        return not line or not (is_reworded(line) or is_duplicate)

    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line.strip(" \t\v\f\r"))]
        results[doc_id] = text and "\n".join(kept_lines)
    return results


def collect_texts(df) -> dict[int, str | None]:
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


@pytest.mark.parametrize("max_edits", [0, 1])
def test_removes_exact_and_near_duplicate_lines(spark, spread_out, max_edits):
    texts = generate_overlapping_texts()
    result = remove_repeated_lines(create_documents_df(spark, texts.items()), max_edits)
    assert collect_texts(result) == reference_line_dedup(texts, max_edits)
    assert reference_line_dedup(texts, 0) != reference_line_dedup(texts, 1)


@pytest.mark.parametrize("min_length", [1, 9])
def test_detects_character_edit_at_any_position_in_short_lines(spark, min_length):
    rng = Random(min_length)
    lines = ["".join(rng.choices("aé", k=rng.randint(0, 15))) for _ in range(900)]
    texts = {doc_id: "\n".join(lines[doc_id::30]) for doc_id in range(30)}
    result = remove_repeated_lines(
        create_documents_df(spark, texts.items()), 1, min_length
    )
    assert collect_texts(result) == reference_line_dedup(texts, 1, min_length)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = read_texts(sample_dir)
    expected = reference_line_dedup(texts, min_words=8)
    assert (
        collect_texts(queries.line_dedup(spark, sample_dir))
        == expected
        != reference_line_dedup(texts)
    )


@pytest.mark.parametrize("min_words", [1, 8])
def test_detects_word_edit_at_any_position(spark, spread_out, min_words):
    rng = Random(min_words)
    words = ["ka", "loré", "mitu", "🎻"]
    lines = [
        rng.choice([" ", " \t"]).join(rng.choices(words, k=rng.randint(0, 13)))
        for _ in range(1500)
    ]
    texts = {doc_id: "\n".join(lines[doc_id::30]) for doc_id in range(30)} | {30: None}
    docs = create_documents_df(spark, [*texts.items(), (0, texts[0])])
    result = remove_repeated_lines(docs, 0, min_reworded_words=min_words).distinct()
    assert (
        collect_texts(result)
        == reference_line_dedup(texts, 0, min_words=min_words)
        != reference_line_dedup(texts, 0)
    )


def test_detects_moved_word_in_long_line_in_subquadratic_time(spark):
    line = " ".join(generate_text(Random(1), 100_000).split())
    rows = [(1, f"moved {line}"), (2, f"{line} moved"), (3, f"{line} two more")]
    result = remove_repeated_lines(
        create_documents_df(spark, rows), 0, min_reworded_words=8
    )
    assert collect_texts(result) == {**dict(rows), 2: ""}


def test_compares_against_original_input_and_preserves_blank_lines(spark):
    line = "the quick brown fox jumps"
    rows = [
        (3, f"{line}!!\n\n{line}???"),
        (1, f"{line}\n\nYes"),
        (1, f"{line}\n\nYes"),
        (2, f"  {line}!\r\n\nYet\nYes"),
        (None, "Yet"),
    ]
    result = remove_repeated_lines(
        create_documents_df(spark, rows), min_edited_length=20
    )
    assert collect_sorted_rows(result, "doc_id", "removed_lines") == [
        (1, []),
        (1, []),
        (2, [0, 3]),
        (3, [0]),
        (None, [0]),
    ]


def test_handles_long_lines_and_many_lines_in_subquadratic_time(spark):
    line = generate_text(Random(1), 300_000).replace("\n", " ")
    rows = [(1, line), (2, f"{line[:-9]}#{line[-9:]}"), (3, "ab\n" * 100_000)]
    assert collect_texts(remove_repeated_lines(create_documents_df(spark, rows))) == {
        1: line,
        2: "",
        3: "ab\n",
    }


@pytest.mark.parametrize("max_edits", [2, 3])
def test_larger_max_edits_matches_brute_force_edit_distance(spark, max_edits):
    rng = Random(max_edits)
    base_lines = [
        "".join(rng.choices("aéx🎻", k=rng.randint(1, 24))) for _ in range(70)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
        for _ in range(200)
    ]
    lines = list(filter(None, lines))
    min_distances = [
        min((edit_distance(line, earlier) for earlier in lines[:doc_id]), default=99)
        for doc_id, line in enumerate(lines)
    ]
    assert {max_edits, max_edits + 1} <= set(min_distances)
    docs = create_documents_df(spark, [*enumerate(lines), (-1, None), (-2, "")])
    result = remove_repeated_lines(docs, max_edits, min_edited_length=1)
    expected = [
        (doc_id,)
        for doc_id, distance in enumerate(min_distances)
        if distance <= max_edits
    ]
    assert (
        collect_sorted_rows(result.filter("size(removed_lines) > 0"), "doc_id")
        == expected
    )


def test_larger_max_edits_handles_long_character_runs_and_empty_input(spark):
    rows = [(1, "a" * 4000), (2, "a" * 3998), (3, "a" * 3995)]
    assert collect_texts(
        remove_repeated_lines(create_documents_df(spark, rows), 2)
    ) == {**dict(rows), 2: ""}
    assert remove_repeated_lines(create_documents_df(spark, []), 2).isEmpty()
