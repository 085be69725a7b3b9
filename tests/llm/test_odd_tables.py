"""Tests that every text operator handles empty input, nulls and column name collisions."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql.functions import create_map, lit

from ritornel.llm.byte_bpe import Tokenizer, encode_documents
from ritornel.llm.language import fit_language_filter, identify_languages
from ritornel.llm.licenses import find_license_notices
from ritornel.llm.line_dedup import MIN_REWORDED_WORDS, remove_repeated_lines
from ritornel.llm.mixing import mix_sources, source_rates
from ritornel.llm.periodic_runs import collapse_periodic_runs
from ritornel.llm.personal_data import find_personal_data
from ritornel.llm.quality import judge_documents
from ritornel.llm.simhash import drop_near_copies, group_near_copies
from ritornel.llm.substring_dedup import remove_repeated_words
from ritornel.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

OPERATORS = {
    "language": lambda docs: identify_languages(docs, fit_language_filter(docs)),
    "suffixes": remove_repeated_bytes,
    "mixing": lambda docs: mix_sources(docs, source_rates(docs, scale=3)),
    "quality": judge_documents,
    "simhash_groups": group_near_copies,
    "simhash_survivors": drop_near_copies,
    "lines": lambda docs: remove_repeated_lines(
        docs, min_reworded_words=MIN_REWORDED_WORDS
    ),
    "tokens": lambda docs: encode_documents(
        docs, Tokenizer({b"%c" % b: b for b in range(256)})
    ),
    "substrings": remove_repeated_words,
    "personal_data": find_personal_data,
    "licenses": find_license_notices,
    "periodic_runs": collapse_periodic_runs,
}

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "tag",
        "_doc",
        "__tag",
        "_found",
        "_fields",
        "bytes",
        "marks",
        "start",
        "lines",
    ),
    *(
        "line",
        "place",
        "key",
        "size",
        "weight",
        "rate",
        "count",
        "first",
        "kind",
        "a.b",
        "x `y`",
    ),
)


def collect_sorted_rows(df) -> list:
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_inputs(spark, name):
    operator = OPERATORS[name]
    text = generate_text(Random(1), 80)
    rows = [
        (doc_id, edge_case, "xx", "a")
        for doc_id, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (),
        (),
        (None, text),
        (50, text, "yy", "b"),
        (50, text, "yy", "b"),
        (50, text[9:]),
    ]
    docs = create_documents_df(spark, rows)
    baseline = operator(docs)
    added_columns = [
        column for column in baseline.columns if column not in docs.columns
    ]
    sentinel = create_map(lit("own"), lit(1))
    conflict_docs = docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *map(str.upper, added_columns)], sentinel)
    )
    with ThreadPoolExecutor() as pool:
        inputs = (
            conflict_docs,
            create_documents_df(spark, []),
            create_documents_df(spark, [()]),
        )
        conflict_result, empty_result, null_result = pool.map(operator, inputs)

    assert collect_sorted_rows(
        conflict_result.select(*baseline.columns)
    ) == collect_sorted_rows(baseline)
    assert sorted(conflict_result.columns) == sorted(
        [*baseline.columns, *CONFLICTING_COLUMNS]
    )
    assert all(
        row[column] == {"own": 1}
        for row in conflict_result.collect()
        for column in CONFLICTING_COLUMNS
    )
    assert empty_result.collect() == [] and empty_result.dtypes == baseline.dtypes
    assert {row[:5] for row in null_result.collect()} == {(None,) * 5}
    if name not in ("mixing", "simhash_survivors"):
        assert baseline.count() == len(rows) and baseline.distinct().count() == len(
            set(rows)
        )
