"""Tests for detecting access keys in publicly documented formats. All keys are fake."""

import pytest

from ritornel.llm.identifiers import find_known_format_spans, find_secret_spans


@pytest.mark.parametrize(
    "key", ["AKIA" + "X" * 16, "AIza" + "x" * 35, "ghp_" + "x1" * 18]
)
@pytest.mark.parametrize("form", ["left {} behind", 'key = "{}"'])
def test_detects_key_once_with_or_without_assignment(key, form):
    text = form.format(key)
    assert find_known_format_spans(text) == find_secret_spans(text)
    assert [text[span.start : span.end] for span in find_secret_spans(text)] == [key]


def test_ignores_words_that_only_match_key_prefix():
    assert find_secret_spans("ASIAN MARKETS, ghp_short and AKIA" + "X" * 17) == []
