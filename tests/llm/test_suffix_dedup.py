"""Test suffix-array deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest

from ritornel.llm.prefix_doubling import find_repeated_suffixes
from ritornel.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)


def expected_repeat_offsets(
    texts: dict[int, bytes], length: int
) -> list[tuple[int, int]]:
    seen, repeats = set(), []
    for doc_id, data in sorted(texts.items()):
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeats.append((doc_id, start))
            seen.add(data[start : start + length])
    return repeats


def assert_equals_brute_force(spark, texts, length, **options):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    masks = {doc_id: bytearray(len(data)) for doc_id, data in encoded.items()}
    for doc_id, start in expected_repeat_offsets(encoded, length):
        masks[doc_id][start : start + length] = b"\1" * length
    rows_by_id = collect_by_id(
        remove_repeated_bytes(
            create_documents_df(spark, texts.items()), length, **options
        )
    )
    assert rows_by_id.keys() == texts.keys()
    for doc_id, mask in masks.items():
        boundaries = [
            offset
            for offset, pair in enumerate(zip([0, *mask], [*mask, 0]))
            if sum(pair) == 1
        ]
        assert [
            boundary for span in rows_by_id[doc_id].removed_spans for boundary in span
        ] == boundaries
        expected_bytes = bytes(
            byte for byte, removed in zip(encoded[doc_id], mask) if not removed
        )
        assert rows_by_id[doc_id].kept_bytes == expected_bytes


def test_removes_duplicates_quotations_and_repeats_across_batches(spark, small_batches):
    assert_equals_brute_force(
        spark, generate_overlapping_texts(), 100, bucket_bytes=30_000
    )


@pytest.mark.parametrize("length, first_width", [(1, 25), (13, 4)])
def test_finds_repeats_at_every_alignment_with_binary_alphabet(
    spark, length, first_width
):
    rng = Random(length)
    texts = {doc_id: "".join(rng.choices("ab", k=doc_id * 3)) for doc_id in range(60)}
    assert_equals_brute_force(spark, texts, length, first_width=first_width)


def test_prefix_doubling_from_single_bytes_finds_all_repeats(spark, small_batches):
    rng = Random(1)
    strings = {
        number: bytes(rng.choices(b"\0\xff", k=number % 40)) for number in range(90)
    }
    strings_df = spark.createDataFrame(strings.items(), "number long, bytes binary")
    result = find_repeated_suffixes(strings_df, length=7, max_size=40, first_width=1)
    assert collect_sorted_rows(result) == expected_repeat_offsets(strings, 7)


def test_applies_exact_length_threshold_and_matches_end_of_long_text(spark):
    rng = Random(2)
    long_text = generate_text(rng, 200_000)
    hex_text = rng.randbytes(150).hex()
    tail = long_text.encode()[-400:].decode(errors="ignore")
    rows = [
        (1, long_text),
        (2, f"{hex_text}é"),
        (3, f"<{hex_text[:99]}>"),
        (4, f"<{hex_text[100:200]}>"),
        (5, f"{hex_text[-100:]}è"),
        (6, f"<{tail}"),
        (7, hex_text[20:80]),
        (8, hex_text[80:140]),
        (9, None),
    ]
    rows_by_id = collect_by_id(remove_repeated_bytes(create_documents_df(spark, rows)))
    changed = {
        doc_id: rows_by_id[doc_id].text
        for doc_id, text in rows
        if rows_by_id[doc_id].text != text
    }
    assert changed == {4: "<>", 5: "�", 6: "<"}


def test_long_single_character_run_avoids_quadratic_time(spark):
    result = remove_repeated_bytes(create_documents_df(spark, [(1, "a" * 500_000)]))
    assert collect_sorted_rows(result, "text", "removed_spans") == [
        ("a", [(1, 500_000)])
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(Random(3), 60)
    result = remove_repeated_bytes(
        create_documents_df(spark, [(None, text), *[(5, text)] * 9])
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        *[(5, text)] * 9,
        (None, ""),
    ]
