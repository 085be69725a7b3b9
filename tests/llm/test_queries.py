"""Tests for query plans, and for query results against reference SQL where one exists."""

import re

import pytest

from ritornel.crosscheck import load_statement
from ritornel.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm.corpus import generate_overlapping_texts, write_documents
from tests.test_plans import explain_plan

SQL_NAMES_BY_QUERY = {
    queries.suffix_array_dedup: "repeated_bytes",
    queries.host_quality: "quality_verdicts",
    queries.substring_dedup: "repeated_words",
}


@pytest.fixture(scope="module")
def overlapping_dir(tmp_path_factory) -> str:
    rows = [
        (
            doc_id,
            text,
            None,
            "short" if len(text or "") < 200 else ("a", "b", None)[doc_id % 3],
        )
        for doc_id, text in generate_overlapping_texts(1).items()
    ]
    return write_documents(tmp_path_factory.mktemp("overlapping"), rows)


@pytest.mark.parametrize("folder", ["sample_dir", "overlapping_dir"])
@pytest.mark.parametrize("query", SQL_NAMES_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        query(spark, data_dir), data_dir, load_statement(SQL_NAMES_BY_QUERY[query])
    )


@pytest.mark.parametrize("query", [queries.source_mixing, queries.line_dedup])
def test_mixing_and_line_dedup_run_entirely_in_jvm(
    spark, overlapping_dir, monkeypatch, query
):
    write_plans = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def spy_on_write(df):
        write_plans.append(explain_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_on_write))
    final_plan = explain_plan(query(spark, overlapping_dir))
    assert write_plans
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop",
        final_plan + "".join(write_plans),
    )


def test_tokenization_runs_in_one_pass_without_shuffle(spark, overlapping_dir):
    plan = explain_plan(
        queries.byte_bpe_round_trip(spark, overlapping_dir).where("n_tokens > 0")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
