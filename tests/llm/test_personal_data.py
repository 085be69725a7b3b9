"""Tests for PII detection: scanners against reference regexes, and bootstrapping on synthetic text.

All addresses, numbers and credentials in this file are fictitious.
"""

import re
from collections import Counter, defaultdict
from functools import partial
from hashlib import sha256
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ritornel.llm import personal_data, queries
from ritornel.llm.contexts import (
    SLOT_AFTER,
    SLOT_BEFORE,
    Tokens,
    count_pattern_occurrences,
)
from ritornel.llm.identifiers import (
    BASE_KINDS,
    find_base_spans,
    find_secret_spans,
    value_from,
    find_value_ending_at,
)
from ritornel.llm.mentions import value_mentions
from ritornel.llm.personal_data import bootstrap_instances, find_personal_data, redact
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_overlapping_texts,
    read_texts,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- _(é1",
    "a@b",
    ".c",
    "0000",
    "255.",
    "256.",
    "1.2.3",
    "4242 4242 ",
    "+1 555 010",
]


def is_valid(kind: str, value: str) -> bool:
    digits = re.findall("[0-9]", value)
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) << pos % 2) for pos, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, regex in PII_PATTERNS.items()
        for match in re.finditer(regex, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_learned_values(spark, texts: list[str], **options) -> set[str]:
    rows = find_personal_data(
        create_documents_df(spark, enumerate(texts)), **options
    ).collect()
    spans = ((row.text, span) for row in rows for span in row.personal_data)
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "learned"
    }


def get_context_key(context: str) -> int:
    tokens = Tokens(context)
    return int([*tokens.singles, *tokens.pairs][-1])


def count_pattern_uses(
    spark, texts, patterns: dict[str, int], sieve_bits: int = 26
) -> dict[str, int]:
    patterns_df = spark.createDataFrame(zip(patterns.values()), "pattern long")
    counts = dict(
        collect_sorted_rows(
            count_pattern_occurrences(
                create_documents_df(spark, enumerate(texts)), patterns_df, sieve_bits
            )
        )
    )
    return {context: counts[pattern] for context, pattern in patterns.items()}


def reference_bootstrap(
    edges: set, seeds: set, excluded: set, min_confidence: float
) -> dict:
    instances_by_pattern, scores = defaultdict(set), dict.fromkeys(seeds, 1.0)
    for pattern, instance in edges:
        instances_by_pattern[pattern].add(instance)
    while True:
        new_scores = defaultdict(float)
        for instances in instances_by_pattern.values():
            score = round(
                sum(scores.get(x, 0) for x in instances) / (len(instances) + 2), 9
            )
            for candidate in (
                instances - excluded - set(scores) if score >= min_confidence else ()
            ):
                new_scores[candidate] = max(new_scores[candidate], score)
        if not new_scores:
            return scores
        scores |= new_scores


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_linear_scanners_match_reference_regexes(text):
    assert find_base_spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    "filler", ["a", "7", "1.", "@a.", "+1 ", "a_", "1 ", "La ", "A-"]
)
def test_scans_long_tokens_in_subquadratic_time(filler):
    text = filler * 200_000 + "é ann@example.org"
    spans = find_base_spans(text)
    assert spans[-1] == ("email", len(text) - 15, len(text))
    tokens = Tokens(text)
    forward_spans = (value_from(text, start) for start in tokens.starts)
    backward_spans = (
        find_value_ending_at(text, end, tokens.starts[:n])
        for n, end in enumerate(tokens.ends, 1)
    )
    for *others, last in (filter(None, forward_spans), filter(None, backward_spans)):
        assert last[1:] == spans[-1][1:] and all(
            span.end < last.start for span in others
        )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = collect_by_id(queries.personal_data(spark, sample_dir))
    for doc_id, text in read_texts(sample_dir).items():
        row, spans = rows[doc_id], reference_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            part for part in row.spans.split(",") if part.startswith(BASE_KINDS)
        ] == serialized_spans
        assert all(
            row[f"n_{k}"] == sum(span[0] == k for span in spans) for k in BASE_KINDS
        )


def test_bootstraps_new_identifiers_and_contexts_from_seeds(spark):
    local_numbers = [f"555-01{number:02}" for number in range(8)]
    texts = [f"Please call me at +1 202 555 01{number:02}." for number in range(60)]
    texts += [f"Please call me at {number}." for number in local_numbers]
    texts += [f"pager {number}" for number in [*local_numbers, "(020) 7946 0018"]]
    texts += ["Elsewhere, 555-0103 again.", "Version 2.0. was built on 2021-03-04."]
    texts += [f"order {100_000 + number}" for number in range(30)] + [
        "order +1 202 555 0100"
    ]
    assert collect_learned_values(spark, texts) == set(local_numbers)
    assert collect_learned_values(spark, texts, min_confidence=0.6) == {
        *local_numbers,
        "(020) 7946 0018",
    }


def test_known_values_seed_new_kinds_and_duplicates_do_not_raise_confidence(spark):
    accounts = [f"AC-{9000 + number}" for number in range(20)]
    texts = [f"my account: {account}" for account in accounts]
    texts += ["ticket ann@example.org"] * 50 + ["ticket T-123456"]
    known_values = spark.createDataFrame(zip(accounts[:18]), "value string")
    assert collect_learned_values(spark, texts, known_values=known_values) == set(
        accounts
    )


def test_bootstrap_iterates_until_confidence_falls_below_threshold(spark):
    chain = spark.range(9).selectExpr("string(id) AS pattern", "id * 100 AS first")
    edges = chain.selectExpr(
        "pattern", "explode(sequence(first, first + 199)) AS instance"
    )
    result = bootstrap_instances(edges, spark.range(100).toDF("instance"), 0.005)
    assert collect_sorted_rows(result, "instance") == list(zip(range(800)))


def test_overlapping_spans_in_duplicate_rows_are_redacted_once(spark):
    text = "🎻 10.0.0.1@example.org, 4242 4242 4242 4242 or 10.0.0.256"
    result = find_personal_data(
        create_documents_df(spark, [(None, text), (None, text), (1, None), (2, "")])
    )
    assert collect_sorted_rows(redact(result, "#"), "text", "personal_data.kind") == [
        ("", []),
        *[("🎻 #, # or 10.0.0.256", ["email", "ip", "card"])] * 2,
        (None, []),
    ]


def test_ignores_common_word_context_despite_many_seed_matches(spark):
    texts = [f"the user{number}@example.org" for number in range(40)] + ["the 20240131"]
    assert collect_learned_values(spark, texts) == {"20240131"}
    assert (
        collect_learned_values(spark, [*texts, "the cat saw the dog. " * 250]) == set()
    )


def test_bootstrap_scores_match_reference(spark):
    rng = Random(1)
    edges = {(n, 4 * n + rng.randrange(40)) for n in range(60) for _ in range(25)}
    seeds = set(range(40))
    excluded = {3, *range(45, 300, 11)}
    instance_dfs = [
        spark.createDataFrame(zip(ids), "instance long") for ids in (seeds, excluded)
    ]
    edges_df = spark.createDataFrame([*edges, *edges], "pattern long, instance long")
    expected = reference_bootstrap(edges, seeds, excluded, 0.25)
    result = bootstrap_instances(edges_df, instance_dfs[0], 0.25, instance_dfs[1])
    assert dict(collect_sorted_rows(result)) == pytest.approx(expected)
    assert len(set(expected.values())) > 6 and len(expected) < 150


@pytest.mark.parametrize("sieve_bits", [6, 26])
def test_high_confidence_context_extracts_any_value_except_common_words(
    spark, monkeypatch, sieve_bits
):
    find_mentions = partial(value_mentions, sieve_bits=sieve_bits)
    monkeypatch.setattr(personal_data, "value_mentions", find_mentions)
    values = {
        "7",
        "48213",
        "annabelwhitford",
        "Annabel Whitford",
        "Zoé O'Neil-Ray",
        "@jdoe_1987",
    }
    slot_values = [
        *(f"user{number}@example.org" for number in range(60)),
        *values,
        "us",
    ]
    texts = [f"Please contact {value} today or never." for value in slot_values]
    texts += [
        "Mira Quill today or never",
        "It is up to us.",
        "Both of us",
        "us and us",
        "us",
        "17",
    ]
    assert collect_learned_values(spark, texts) == {*values, "Mira Quill"}


def test_patterns_use_whole_tokens_regardless_of_length_or_distance():
    word = "Donaudampfschifffahrtsgesellschaftskapitänsrufnummer" * 3
    text = f'my {word}{" " * 99}"12" or 345678 else'
    start = text.index("12")
    assert Tokens(text).patterns(start, start + 2) == [
        get_context_key(word.upper()) + SLOT_AFTER,
        get_context_key(f"My {word}") + SLOT_AFTER,
        get_context_key("or 9") + SLOT_BEFORE,
    ]
    assert get_context_key(word) != get_context_key(f"x{word[1:]}") and not Tokens(
        "1: 2, 3"
    ).patterns(3, 4)


@pytest.mark.parametrize("sieve_bits", [6, 20])
def test_pattern_counts_are_exact_for_any_prefilter_size(
    spark, small_batches, sieve_bits
):
    texts = ["Tél: so at once, at last"] * 50 + [None, ""]
    expected = {"tél :": 50, "at once": 50, "at": 100, "so at": 50, "at so": 0}
    patterns = {context: get_context_key(context) + SLOT_BEFORE for context in expected}
    assert count_pattern_uses(spark, texts, patterns, sieve_bits) == expected


def test_pattern_counts_match_unigram_and_bigram_counts(spark):
    texts = list(generate_overlapping_texts().values())
    expected = Counter()
    for text in filter(None, texts):
        tokens = re.findall(r"\w+|[^\w\s]", re.sub(r"\d+", "0", text.lower()))
        expected.update([*tokens, *map(" ".join, pairwise(tokens))])
    assert (
        count_pattern_uses(
            spark, texts, {context: get_context_key(context) for context in expected}
        )
        == expected
    )


def test_secret_requires_credential_name_and_high_entropy_value():
    value = "0a1b2c3d4e5f6a7b8c9d"
    for template in ('token = "{}".', "API_KEY={}", '"password": "{}"'):
        text = template.format(value)
        assert [text[span.start : span.end] for span in find_secret_spans(text)] == [
            value
        ]
    for text in (
        f"commit: {value}",
        "token = read_token_from_the_file",
        "key: 1a",
        "=a" * 200_000,
    ):
        assert not list(find_secret_spans(text))


def test_learns_contexts_from_quoted_fields_and_secrets(spark):
    texts = [f'{{"home_phone": "+1 202 555 01{number:02}"}}' for number in range(20)]
    texts += [f'token = "0a1b2c3d4e5f6a7b{number:04}"' for number in range(20)]
    texts += [
        '{"home_phone": "555-0199"}',
        "token = 'short-42x'",
        '{"order": "555-0198"}',
    ]
    assert collect_learned_values(spark, texts) == {"555-0199", "short-42x"}
