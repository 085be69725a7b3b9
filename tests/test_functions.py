"""Tests for column expressions."""

import unicodedata
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, get, parse_json, struct

from ritornel.functions import credits, dates, json_bodies, numbers, text

INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, sql_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_fold_normalizes_only_case_and_accents(evaluate):
    cases = {
        "Dvořák": "dvorak",
        unicodedata.normalize("NFD", "DVOŘÁK"): "dvorak",
        "Dvorak ": "dvorak ",
        "Søren-É": "søren-e",
        "ΟΔΌΣ": "οδοσ",
        "": "",
        None: None,
    }
    assert evaluate(text.fold("x"), cases) == [*cases.values()]


def test_fold_matches_python_implementation_for_unicode_3_2_characters(evaluate):
    chars = [
        char
        for char in map(chr, range(1, 0x30000))
        if unicodedata.ucd_3_2_0.category(char) not in ("Cn", "Cs", "Co")
    ]
    chunks = [
        "".join(chars[start : start + 200]) for start in range(0, len(chars), 200)
    ]
    assert evaluate(text.fold("x"), chunks) == [
        text.fold_text(chunk) for chunk in chunks
    ]


def test_tokenization_drops_separators_and_duplicates(evaluate):
    actual = evaluate(text.words("x"), ["Étude No. 3 (no_3), E♭", "?!"])
    assert actual == [["etude", "no", "3", "e"], []]


def test_substring_match_is_case_insensitive_and_accent_sensitive(evaluate):
    actual = evaluate(
        text.contains_ignore_case(col("x"), "Jazz"), ["NuJAZZ mix", "jäzz", None]
    )
    assert actual == [True, False, None]


def test_joint_credits_split_without_trimming(evaluate):
    actual = evaluate(
        credits.split_credits(col("x")), ["A, B and C/D", "A / B,C/", "", None]
    )
    assert actual == [["A", "B", "C", "D"], ["A ", " B,C", ""], [""], []]


def test_first_of_multiple_distinct_artists_is_composer(evaluate):
    roles = struct(*credits.assign_roles(credits.expand_artists(col("x"))))
    actual = evaluate(roles, [["B/A", "A"], ["A/A"], ["A", "a"], []], "array<string>")
    assert actual == [("B", ["A"]), (None, ["A"]), ("A", ["a"]), (None, [])]


def test_parse_release_date_respects_precision(evaluate):
    cases = {
        ("1999", "year"): date(1999, 1, 1),
        ("1999-02-30", "year"): date(1999, 1, 1),
        ("1999-05", "month"): date(1999, 5, 1),
        ("1955-08-01", "day"): date(1955, 8, 1),
        ("1955-08-01T23:00:00", None): date(1955, 8, 1),
        ("0001-01-01", "day"): date(1, 1, 1),
        ("1999", "day"): None,
        ("1999-13", "month"): None,
        ("1987-02-30", "day"): None,
        ("19999", "year"): None,
        ("0000", "year"): None,
        ("", None): None,
        (None, "year"): None,
    }
    parsed = dates.parse_release_date(col("x.text"), col("x.precision"))
    assert evaluate(parsed, cases, "struct<text: string, precision: string>") == [
        *cases.values()
    ]


def test_date_format_decade_label_and_week_start(evaluate):
    labels = struct(
        dates.format_date("x"), dates.decade_label("x"), dates.week_start("x")
    )
    assert evaluate(labels, [date(1987, 5, 3), None], "date") == [
        ("1987-05-3", "1980s", date(1987, 4, 27)),
        (None, "unknown", None),
    ]


def test_valid_body_requires_single_complete_json_object_without_error(evaluate):
    # The malformed bodies are synthetic test data.
    cases = {
        ' {\n"a": [1, {"error": 1}], "error": null}\n': None,
        "{}": None,
        **dict.fromkeys(
            ['{"error": 0}', '{"error": ""}', '{"error": {}}'], "error_body"
        ),
        **dict.fromkeys(
            [None, "", "null", "7", "[{}]", "<p>", '{"a": [1'], "malformed"
        ),
        **dict.fromkeys(
            ["{} x", "{}}", "{}]", "{},{}", "{'a': 1}", '{"a": NaN}'], "malformed"
        ),
        **dict.fromkeys(
            ['{"rank":1},null] junk', '{},{"error":"0"}]', "{},null"], "malformed"
        ),
    }
    reason = json_bodies.failure_reason(json_bodies.parse_envelope(col("x")), col("x"))
    actual = evaluate(struct(reason, json_bodies.is_valid_body(col("x"))), cases)
    assert actual == [(expected, expected is None) for expected in cases.values()]


def test_json_integer_accepts_only_quoted_or_unquoted_int64(evaluate):
    cases = {"12": 12, '"-12"': -12, f'"{2**63 - 1}"': 2**63 - 1}
    cases |= dict.fromkeys(
        [str(2**63), "1.0", '"1.0"', '" 1"', '"1\\n"', "true", "null", "[1]"]
    )
    assert evaluate(json_bodies.json_integer(parse_json("x")), cases) == [
        *cases.values()
    ]


def test_percent_change_is_relative_to_end_value(evaluate):
    change = numbers.percent_change(get("x", 0), get("x", 1))
    pairs = [[50, 100], [10, 0], [None, 5], [-(2**63), 2**63 - 1]]
    assert evaluate(change, pairs, "array<bigint>") == [50.0, None, None, 200.0]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(INT64_STRATEGY, min_size=1, max_size=8), max_size=20))
def test_rounded_mean_is_exact_and_rounds_half_away_from_zero(spark, generated_groups):
    groups = [[10, 11], [-10, -11], [2**63 - 1] * 3, [-(2**63)] * 3, *generated_groups]
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    mean = numbers.rounded_mean(numbers.exact_sum("x"), count("x"))
    actual = dict(
        spark.createDataFrame(rows, "g int, x long").groupBy("g").agg(mean).collect()
    )
    for group_id, group in enumerate(groups):
        exact_mean = Fraction(sum(group), len(group))
        assert actual[group_id] == int(
            exact_mean + Fraction(1 if exact_mean >= 0 else -1, 2)
        )
