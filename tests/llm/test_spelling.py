"""Test spelling variant grouping and the gram index against brute force, using synthetic typos."""

from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ritornel.llm import variable_grams
from ritornel.llm.spelling import group_spelling_variants, word_occurrences
from ritornel.llm.variable_grams import (
    GramDictionary,
    max_affected_grams,
    build_gram_dictionary,
    find_one_edit_pairs,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, within_one_edit


def expected_variant_rows(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [
            other for other in counts if other != word and within_one_edit(word, other)
        ]
        for word in counts
    }
    forms = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]


def create_words_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word STRING")


@pytest.mark.parametrize(
    "threshold, block_size", [(0, 40), (12, 10**6), (10**6, 10**6)]
)
def test_finds_all_one_edit_pairs_for_any_dictionary_and_word_length(
    spark, spread_out, threshold, block_size
):
    rng = Random(threshold)
    words = {"".join(rng.choices("aaaé🎻", k=rng.randint(0, 13))) for _ in range(1200)}
    words_df = create_words_df(spark, words)
    pairs = find_one_edit_pairs(
        words_df, build_gram_dictionary(words_df, threshold, block_size)
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if within_one_edit(*pair)
    ]
    assert (
        sorted(
            tuple(sorted(p))
            for p in collect_sorted_rows(pairs, "one.word", "other.word")
        )
        == expected
    )


def test_only_frequent_grams_are_extended(spark):
    words_df = create_words_df(
        spark, [f"{first}{second}xztion" for first in "abcd" for second in "efgh"]
    )
    dictionary = build_gram_dictionary(words_df, threshold=4)
    assert dictionary.frequent["tion"] == 16 and "ex" not in dictionary.frequent
    grams = [gram.text for gram in dictionary.decompose("aexztion", 8)]
    assert grams == ["ae", "ex", "xzti", "ztio", "tion"]


def test_dictionary_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(variable_grams, "MAX_FREQUENT_GRAMS", 50)
    words_df = create_words_df(
        spark, {f"{number:016b}" for number in range(0, 60_000, 7)}
    )
    assert 0 < len(build_gram_dictionary(words_df, threshold=0).frequent) <= 50


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab", min_size=2, max_size=18),
    st.sets(st.text("ab", min_size=2, max_size=4)),
    st.integers(0, 17),
    st.sampled_from(["", "a", "b"]),
)
def test_edit_respects_affected_gram_bound_and_preserves_a_gram(
    word, frequent, position, letter
):
    edited = word[:position] + letter + word[position + 1 :]
    dictionary = GramDictionary(dict.fromkeys(frequent, 9), 1, 99)
    min_length = min(len(word), len(edited))
    for source, target in ((word, edited), (edited, word)):
        source_grams, target_grams = dictionary.decompose(
            source, min_length
        ), dictionary.decompose(target, min_length)
        missing_grams = Counter(gram.text for gram in source_grams) - Counter(
            gram.text for gram in target_grams
        )
        assert (
            missing_grams.total()
            <= max(max_affected_grams(source_grams, len(source)), 1)
            < len(source_grams)
        )


def test_forms_and_roots_match_brute_force(spark):
    rng = Random(1)
    words = ["".join(rng.choices("abÉ", k=rng.randint(5, 7))) for _ in range(500)]
    counts = {word: rng.choice([4, 5, 5, 25, 26, 130]) for word in words}
    counts |= {"chain" + "x" * step: 5**step for step in range(1, 7)}
    rows = enumerate(f"{word[0].upper()}{word[1:]}, " * n for word, n in counts.items())
    result = group_spelling_variants(word_occurrences(create_documents_df(spark, rows)))
    expected = expected_variant_rows(
        {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    )
    assert_same_rows(result, expected)
    assert ("chainx", "chainxx", "chainxxxxxx", 5, 1, 25) in expected


def test_tokenizes_latin_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLES Straße×2 abcdefΩghijklm_short"),
        (1, "ÉCOLES"),
        (None, "Nobody"),
        (2, None),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["word", "run", "n"], lit(0))
    )
    assert collect_sorted_rows(word_occurrences(docs)) == [
        *((1, word) for word in ("abcdef", "ghijklm", "straße×", "Écoles", "Écoles")),
        (None, "nobody"),
    ]


def test_handles_edge_case_inputs_and_very_long_words(spark):
    long_word = "".join(Random(2).choices("abcé", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *[long_word] * 25,
        *[long_word[:9000] + long_word[9001:]] * 5,
    ]
    occurrences = word_occurrences(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    extra_columns_df = occurrences.withColumns(
        dict.fromkeys(["n", "form", "root", "id"], lit("own"))
    )
    null_words_df = create_words_df(spark, [None] * 9)
    result = group_spelling_variants(
        extra_columns_df.unionByName(null_words_df, allowMissingColumns=True)
    )
    counts = dict.fromkeys(["a" * 3000, "spaces", "straße", texts[-1]], 5) | {
        long_word: 25
    }
    assert_same_rows(result, expected_variant_rows(counts))
    empty_result = group_spelling_variants(
        word_occurrences(create_documents_df(spark, []))
    )
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError):
        group_spelling_variants(create_words_df(spark, []), min_ratio=1)


@pytest.mark.parametrize("threshold", [16, 256])
def test_words_with_common_prefix_probe_only_short_posting_lists(spark, threshold):
    rng = Random(3)
    words = {
        "internat" + "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(5000)
    }
    dictionary = build_gram_dictionary(create_words_df(spark, words), threshold)
    descriptors = [dictionary.describe(word, 0) for word in words]
    block_sizes = Counter(
        block for _, _, entries, _ in descriptors for block in entries
    )
    assert (
        max(block_sizes[block] for *_, probes in descriptors for block in probes)
        <= threshold
    )
