"""Test substring deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest

from ritornel.llm.substring_dedup import difference_cover, remove_repeated_words
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)


def expected_removed_positions(
    texts: dict[int, str | None], window: int
) -> dict[int, set[int]]:
    first_ids = {}
    removed = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        for start in range(len(words) - window + 1):
            if (
                first_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(start, start + window))
    return removed


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 50])
def test_difference_cover_is_complete_and_within_size_bound(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1 + (2 * period) ** 0.5


@pytest.mark.parametrize("window, period", [(13, 7), (13, 13), (2, 1)])
def test_anchors_find_every_duplicate_window(spark, small_batches, window, period):
    texts = generate_overlapping_texts()
    docs = create_documents_df(spark, texts.items())
    rows_by_id = collect_by_id(
        remove_repeated_words(docs, window, period, bucket_bytes=5000)
    )
    for doc_id, removed in expected_removed_positions(texts, window).items():
        row, words = rows_by_id[doc_id], (texts[doc_id] or "").encode().split()
        assert {
            position for span in row.removed_spans for position in range(*span)
        } == removed
        assert row.n_words == len(words) and (row.text is None) == (
            texts[doc_id] is None
        )
        expected_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert (row.text or "").encode().split() == expected_words


def test_finds_minimum_length_match_at_every_alignment_pair(spark):
    rows = []
    for case in range(49):
        for length in (12, 13):
            passage = [f"w{case}.{length}.{position}" for position in range(length)]
            for prefix_length in divmod(case, 7):
                rows.append(
                    (len(rows), " ".join([f"own{len(rows)}"] * prefix_length + passage))
                )
    rows_by_id = collect_by_id(remove_repeated_words(create_documents_df(spark, rows)))
    spans = {
        doc_id: row.removed_spans
        for doc_id, row in rows_by_id.items()
        if row.removed_spans
    }
    assert spans == {4 * case + 3: [(case % 7, case % 7 + 13)] for case in range(49)}


def test_preserves_whitespace_and_matches_end_of_long_text(spark):
    long_text = generate_text(Random(1), 200_000)
    text_with_quote = f"Title\n\n{' '.join(long_text.split()[-13:])}\tThe  end\n"
    rows_by_id = collect_by_id(
        remove_repeated_words(
            create_documents_df(spark, [(1, long_text), (2, text_with_quote)])
        )
    )
    assert (
        rows_by_id[1].text == long_text and rows_by_id[2].text == "Title\n\nThe  end\n"
    )


def test_deduplicates_only_against_smaller_doc_ids(spark):
    text = generate_text(Random(2), 40)
    rows = [(5, text), (5, text), (5, f"{text} {text}"), (None, text)]
    result = remove_repeated_words(create_documents_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text") == [*rows[:3], (None, "")]
