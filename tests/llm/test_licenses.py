"""Tests for the license scan against a brute-force edit distance search. Notices are synthetic."""

import re
from random import Random

import pytest

from ritornel.crosscheck import load_statement
from ritornel.llm import queries
from ritornel.llm.licenses import NOTICES, Notice, find_license_notices
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    edit_distance,
    apply_random_edits,
    generate_text,
    write_documents,
)
from tests.test_plans import explain_plan

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def find_words(text: str | None) -> list[re.Match]:
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def reference_findings(text: str | None, notices: list[Notice]) -> list[tuple]:
    words, findings = find_words(text), []
    for label, phrase, max_edits in notices:
        phrase, candidates, matched_indices = (
            " ".join(word[0] for word in find_words(phrase)),
            [],
            set(),
        )
        for first in range(len(words)):
            for last in range(first, min(first + len(phrase), len(words))):
                window = " ".join(word[0] for word in words[first : last + 1])
                if abs(len(window) - len(phrase)) <= max_edits:
                    candidates.append((edit_distance(window, phrase), first, last))
        for distance, first, last in sorted(candidates):
            if distance <= max_edits and matched_indices.isdisjoint(
                range(first, last + 1)
            ):
                matched_indices.update(range(first, last + 1))
                span = words[first].start(), words[last].end()
                findings.append(
                    (label, phrase, first, *span, distance, 1 - distance / len(phrase))
                )
    return sorted(findings, key=lambda finding: finding[2])


def assert_equals_brute_force(spark, texts: list, notices: list[Notice]) -> list[tuple]:
    rows_by_id = collect_by_id(
        find_license_notices(create_documents_df(spark, enumerate(texts)), notices)
    )
    expected = [reference_findings(text, notices) for text in texts]
    for doc_id, doc_findings in enumerate(expected):
        row = rows_by_id[doc_id]
        assert list(map(tuple, row.notices)) == doc_findings, row.text
        assert row.n_words == len(find_words(row.text))
        assert row.licenses == sorted({finding[0] for finding in doc_findings})
        assert row.license_score == max(
            (finding[-1] for finding in doc_findings), default=0
        )
    return [finding for doc_findings in expected for finding in doc_findings]


def test_fuzzy_matches_notices_within_max_edits(spark, small_batches):
    rng = Random(1)
    perturbed_texts = [
        f"{generate_text(rng, 3)}. {apply_random_edits(rng, notice.phrase.title(), num_edits)}!\n{generate_text(rng, 2)}"
        for notice in NOTICES
        for num_edits in range(notice.max_edits + 2)
    ]
    findings = assert_equals_brute_force(
        spark, [*perturbed_texts, *EDGE_CASE_TEXTS[:-1]], NOTICES
    )
    assert {finding[0] for finding in findings} == {notice.label for notice in NOTICES}
    assert {finding[-2] for finding in findings} == {0, 1, 2, 3, 4}


def test_resolves_overlapping_and_tied_matches_on_small_alphabet(spark):
    rng = Random(2)
    notices = [
        Notice("a", "ab é", 0),
        Notice("b", "aab éb", 1),
        Notice("b", "ab ab aé", 2),
    ]
    notices += [Notice("c", "béa bab ééab", 3), Notice("d", "ba", 1)]
    texts = ["".join(rng.choices("aAbé -", k=rng.randint(0, 70))) for _ in range(400)]
    findings = assert_equals_brute_force(spark, texts, notices)
    assert len({finding[1] for finding in findings}) == len(notices)


def test_span_covers_notice_in_original_text(spark):
    text = "🎻 Ünder the\n * Apache\n *   Licence, I admit licenses bore me"
    (row,) = find_license_notices(create_documents_df(spark, [(1, text)])).collect()
    assert [text[notice.start : notice.end] for notice in row.notices] == [
        "Apache\n *   Licence"
    ]


def test_scans_long_texts_fully_without_false_positives(spark):
    clean_text = generate_text(Random(3), 300_000)
    rows = [
        (1, clean_text),
        (2, f"{clean_text} MIT lisense"),
        (3, "mit license " * 20_000),
    ]
    rows_by_id = collect_by_id(
        find_license_notices(create_documents_df(spark, rows)).drop("text")
    )
    assert [len(rows_by_id[doc_id].notices) for doc_id in (1, 2, 3)] == [0, 1, 20_000]
    assert rows_by_id[2].notices[0].first_word == 300_000


@pytest.mark.parametrize("notices", [[], [Notice("x", "ab", 2)], [Notice("x", "--")]])
def test_rejects_empty_or_match_all_notices(spark, notices):
    with pytest.raises(ValueError):
        find_license_notices(create_documents_df(spark, []), notices)


def test_license_scan_exact_matches_equal_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        "MIT-license mit\nLICENSE",
        "mit licence",
        "General Public License's apache license",
    ]
    texts += ["émit license", "mit licenses", "Apache apache_license", *EDGE_CASE_TEXTS]
    for data_dir in (sample_dir, write_documents(tmp_path, enumerate(texts))):
        result_df = queries.license_scan(spark, data_dir)
        exact_matches_df = result_df.drop("labels", "score")
        assert_matches_sql(
            exact_matches_df, data_dir, load_statement("common_license_names")
        )
        rows = result_df.filter("labels != ''").collect()
        assert all(
            {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
            for row in rows
        )
        assert any(row.labels != row.base_labels for row in rows)
    plan = explain_plan(queries.license_scan(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
