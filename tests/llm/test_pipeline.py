"""Tests for the corpus pipeline, where each stage processes the previous stage's output."""

from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ritornel.llm.queries import multilingual_tokenizer, read_documents
from ritornel.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    write_documents,
)

CLEAN_TEXTS = {
    doc_id: generate_text(Random(doc_id), 400).replace("\n", " ")
    for doc_id in range(60)
}
FOOTER = "kalo miren tusé kalo orVa nido pemi"
REJECTED_TEXTS = {70: None, 71: "", 72: "1234 !!!", 73: "qwxj zzgh wqjx ffjq"}
DUPLICATE_TEXTS = {80: CLEAN_TEXTS[1], 81: f"{CLEAN_TEXTS[2]}o"}
REWRAPPED_TEXTS = {82: CLEAN_TEXTS[3].replace(" ", "\n", 1).replace("V", "v")}
TEXTS_WITH_FOOTER = {
    90: f"{generate_text(Random(90), 6)}\n{FOOTER}",
    91: f"{FOOTER}.\n{generate_text(Random(91), 30_000)}",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rows = [
        (n, text, "kl", "large" if n % 6 else "small", len(text))
        for n, text in CLEAN_TEXTS.items()
    ]
    rows += [
        rows[0],
        *(
            REJECTED_TEXTS | DUPLICATE_TEXTS | REWRAPPED_TEXTS | TEXTS_WITH_FOOTER
        ).items(),
    ]
    return write_documents(tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def outputs(spark, data_dir) -> dict:
    conflicting_columns = [
        "score",
        "lang_pred",
        "removed_lines",
        "fingerprint",
        "copy_index",
        "_1",
        "decoded",
    ]
    docs = read_documents(spark, data_dir).withColumns(
        dict.fromkeys(conflicting_columns, lit("own"))
    )
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize(stage(spark, docs, data_dir))
    return outputs


def test_each_filter_drops_only_expected_documents(outputs):
    ids_by_stage = [{row.doc_id for row in docs.collect()} for docs in outputs.values()]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids[:3] == [
        set(REJECTED_TEXTS),
        set(DUPLICATE_TEXTS),
        set(REWRAPPED_TEXTS),
    ]


def test_retained_documents_have_language_and_deduplicated_text(outputs):
    rows = collect_by_id(outputs["simhash_dedup"])
    assert all(
        row.lang == "kl" and row.n_chars == len(row.text) for row in rows.values()
    )
    assert all(rows[doc_id].text == text for doc_id, text in CLEAN_TEXTS.items())
    assert FOOTER in rows[90].text and FOOTER not in rows[91].text


def test_stages_before_tokenization_preserve_input_columns(outputs):
    for docs in list(outputs.values())[:-1]:
        assert docs.dtypes == outputs["input"].dtypes
        assert {value for row in docs.collect() for value in row[5:]} == {"own"}


def test_run_returns_tokenized_mixed_documents(spark, data_dir, outputs):
    decode = multilingual_tokenizer(spark).decode
    tokenized = corpus_pipeline.run(spark, data_dir).collect()
    mixed = sorted((row.doc_id, row.text) for row in outputs["source_mixing"].collect())
    assert (
        sorted((row.doc_id, decode(row.token_ids).decode()) for row in tokenized)
        == mixed
    )
    assert len(set(mixed)) < len(mixed) and all(row.is_lossless for row in tokenized)


def test_tokenization_stage_preserves_all_columns_except_text(outputs):
    passthrough_columns = outputs["input"].drop("text").columns
    assert outputs["byte_bpe"].columns == [
        *passthrough_columns,
        "token_ids",
        "n_tokens",
        "is_lossless",
    ]
    assert {row.decoded for row in outputs["byte_bpe"].collect()} == {"own"}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []


def test_language_filter_keeps_all_rows_without_training_data(spark):
    docs = create_documents_df(
        spark, [(), (1, "without a label"), (2, "123", "digits")]
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, "").collect()
        == docs.collect()
    )


def test_line_dedup_stage_keeps_originally_blank_documents(spark):
    docs = create_documents_df(
        spark, [(1, None), (2, " \n"), (3, "line"), (4, "line\n \n")]
    )
    rows = collect_by_id(corpus_pipeline.drop_repeated_lines(spark, docs, ""))
    assert {doc_id: row.n_chars for doc_id, row in rows.items()} == {
        1: None,
        2: 2,
        3: 4,
    }


def test_line_dedup_stage_drops_line_with_one_word_replaced(spark):
    template = "take the high road {} the low road home"
    docs = create_documents_df(
        spark, [(1, template.format("or")), (2, template.format("as"))]
    )
    assert set(collect_by_id(corpus_pipeline.drop_repeated_lines(spark, docs, ""))) == {
        1
    }
