"""Tests for language identification on held-out documents and synthetic languages."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from ritornel.llm import language, queries
from ritornel.llm.language import fit_language_filter, identify_languages
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    write_documents,
)

# Use eleven synthetic languages so that the language bitmask needs more than one byte.
_ALL_SYLLABLES = list(map("".join, product("bdgklmnprstzжλ", "aeiouyä")))
LANGUAGES = {f"l{i}": Random(i).sample(_ALL_SYLLABLES, 12) for i in range(11)}


def generate_labelled_rows(seed: int, num_words: int) -> list[tuple]:
    rng = Random(seed)
    labels = enumerate(list(LANGUAGES) * 6)
    return [
        (doc_id, generate_text(rng, num_words, LANGUAGES[lang]), lang)
        for doc_id, lang in labels
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(0, None, "l0"), (1, "no label", None), (2, "123", "digits")]
    return fit_language_filter(
        create_documents_df(spark, generate_labelled_rows(1, 300) + invalid_rows)
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    labels_df = queries.read_documents(spark, sample_dir).select("doc_id", "lang")
    rows = queries.language_id(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [
        (doc_id, text, "secret" if crc32(b"%d" % doc_id) % 5 == 0 else lang)
        for doc_id, text, lang in generate_labelled_rows(2, 40)
    ]
    predictions = queries.language_id(spark, write_documents(tmp_path, rows)).collect()
    assert {row.lang_pred for row in predictions} == set(LANGUAGES)


def test_classifies_unseen_texts_regardless_of_label(spark, model):
    rows = generate_labelled_rows(3, 25)
    mislabelled_df = create_documents_df(
        spark, [(doc_id, text.upper(), "l0") for doc_id, text, _ in rows]
    )
    predictions = collect_by_id(identify_languages(mislabelled_df, model))
    assert all(predictions[doc_id].lang_pred == lang for doc_id, _, lang in rows)
    assert min(row.score for row in predictions.values()) > 0.7


@pytest.mark.parametrize("text", ["", " \n", "12 + 3 = 15!", "🎻", "́"])
def test_text_without_letters_is_undetermined(model, text):
    assert model.predict(text.encode()) == ("und", 0)


def test_unseen_script_predicts_known_language_with_low_score(model):
    lang, score = model.predict("漢字かな交じり文".encode())
    assert lang in LANGUAGES and score < 0.1


def test_chunked_prediction_matches_unchunked_on_long_text(model, monkeypatch):
    rng = Random(4)
    text = f"{generate_text(rng, 50_000, LANGUAGES['l1'])} {generate_text(rng, 70_000, LANGUAGES['l9'])}"
    chunked_prediction = model.predict(text.encode())
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", len(text) + 2)
    assert (
        chunked_prediction == model.predict(text.encode())
        and chunked_prediction[0] == "l9"
    )


def test_corrects_for_false_positives_in_saturated_filter(spark):
    rng = Random(5)
    rows = [
        (1, generate_text(rng, 900, _ALL_SYLLABLES), "rich"),
        (2, "wix xiw wiw " * 50, "poor"),
    ]
    saturated_filter = fit_language_filter(
        create_documents_df(spark, rows), cell_bits=12
    )
    assert (
        saturated_filter.false_positive_rates[saturated_filter.languages.index("rich")]
        > 0.5
    )
    noise = generate_text(rng, 700, [chr(0x4E00 + offset) for offset in range(500)])
    lang, score = saturated_filter.predict(f"{'wix xiw wiw ' * 100}{noise}".encode())
    assert lang == "poor" and score == pytest.approx(1 / 3, abs=0.05)


@pytest.mark.parametrize("num_texts", [40, 2000])
def test_retains_clean_large_alphabet_texts_regardless_of_corpus_size(spark, num_texts):
    # Synthetic language: 30,000 words over a 3,000-character alphabet, written without spaces.
    rng = Random(6)
    alphabet = [chr(0x4E00 + offset) for offset in range(3000)]
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 3))) for _ in range(30_000)]
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(words) + 1)))
    texts = [
        "".join(rng.choices(words, cum_weights=cum_weights, k=300))
        for _ in range(num_texts)
    ]
    clean_rows = [
        *generate_labelled_rows(1, 300),
        *((doc_id, text, "wide") for doc_id, text in enumerate(texts, 100)),
    ]
    mixed_language_row = (-1, f"{texts[0]} {generate_text(rng, 50, LANGUAGES['l1'])}")
    gibberish_row = (-2, "".join(rng.choices(alphabet, k=600)))
    docs_df = create_documents_df(
        spark, [*clean_rows, mixed_language_row, gibberish_row]
    )
    retained_rows = collect_by_id(
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
    )
    assert (
        len(retained_rows) == len(clean_rows) + 1 and retained_rows[-1].lang == "wide"
    )
    assert all(retained_rows[doc_id].lang == lang for doc_id, _, lang in clean_rows)


def test_language_without_ngrams_scores_zero(spark):
    empty_filter = fit_language_filter(
        create_documents_df(spark, [(1, "wix xiw", "poor")]), min_rate=1
    )
    assert empty_filter.predict(b"wix xiw") == ("poor", 0)


def test_filter_size_is_bounded_with_hundreds_of_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_FILTER_BYTES", 1 << 20)
    syllables_by_lang = {
        str(i): Random(i).sample(_ALL_SYLLABLES, 6) for i in range(300)
    }
    rows = [
        (0, generate_text(Random(1), 150, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
    ]
    language_filter = fit_language_filter(create_documents_df(spark, rows))
    assert language_filter.planes.nbytes <= 1 << 20
    for lang, syllables in syllables_by_lang.items():
        assert (
            language_filter.predict(generate_text(Random(2), 60, syllables).encode())[0]
            == lang
        )


def test_breaks_ties_by_training_size_then_language_name(spark):
    rows = [(0, "wix xiw", lang) for lang in ("a", "c", "c", "b", "b")]
    assert (
        fit_language_filter(create_documents_df(spark, rows)).predict(b"xiw wix")[0]
        == "b"
    )


def reference_ngrams(text: str) -> list[str]:
    padded = " {} ".format(" ".join(re.findall(r"[^\W\d_]+", text.lower())))
    return [
        padded[i : i + size]
        for size in (2, 3, 4)
        for i in range(len(padded) - size + 1)
    ]


def test_predictions_match_exact_ngram_set_reference(spark):
    training_rows = generate_labelled_rows(1, 300)
    counts = defaultdict(Counter)
    for _, text, lang in training_rows:
        counts[lang].update(reference_ngrams(text))
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def is_typical(ngram: str, lang: str) -> bool:
        rates = {
            label: ngram_counts[ngram] / totals[label]
            for label, ngram_counts in counts.items()
        }
        return rates[lang] >= max(1e-4, max(rates.values()) / 4)

    profiles = {
        lang: {g for g in ngram_counts if is_typical(g, lang)}
        for lang, ngram_counts in counts.items()
    }
    baseline_rates = {
        lang: sum(map(counts[lang].get, profile)) / totals[lang]
        for lang, profile in profiles.items()
    }
    language_filter = fit_language_filter(
        create_documents_df(spark, training_rows), min_rate=1e-4
    )
    rng = Random(7)
    high_ratio_scores = []
    for _ in range(80):
        primary, secondary = rng.sample(list(LANGUAGES.values()), 2)
        text = f"{generate_text(rng, 40, primary)} {generate_text(rng, rng.randrange(30), secondary)}"
        ngrams = reference_ngrams(text)
        hit_rates = {
            lang: sum(g in profile for g in ngrams) / len(ngrams)
            for lang, profile in profiles.items()
        }
        ratio, expected_lang = max(
            (hit_rate / baseline_rates[lang], lang)
            for lang, hit_rate in hit_rates.items()
        )
        lang, score = language_filter.predict(text.encode())
        assert lang == expected_lang
        if ratio <= 0.8:
            assert score == pytest.approx(ratio, abs=1e-4)
        else:
            high_ratio_scores.append((round(ratio, 4), score))
    scores = [score for _, score in sorted(high_ratio_scores)]
    assert (
        10 < len(high_ratio_scores) < 70
        and scores == sorted(set(scores))
        and 0.8 < scores[-1] < 1
    )
