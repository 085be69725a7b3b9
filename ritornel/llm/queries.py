"""Queries that run each corpus operator on a directory's full ``documents`` or ``embeddings`` table.

Where an operator returns texts or token ids, the query returns their counts and SHA-256 digests,
which are small enough to store and compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from ritornel.llm.byte_bpe import Tokenizer, encode_documents, load_tokenizer
from ritornel.llm.identifiers import BASE_KINDS
from ritornel.llm.language import fit_language_filter, identify_languages
from ritornel.llm.licenses import COMMON_NOTICES, find_license_notices
from ritornel.llm.line_dedup import MIN_REWORDED_WORDS, remove_repeated_lines
from ritornel.llm.mixing import mix_sources, source_rates
from ritornel.llm.neighbours import build_index, search_index
from ritornel.llm.periodic_runs import collapse_periodic_runs
from ritornel.llm.personal_data import find_personal_data
from ritornel.llm.quality import SIGNALS, judge_documents
from ritornel.llm.simhash import group_near_copies
from ritornel.llm.substring_dedup import remove_repeated_words
from ritornel.llm.suffix_dedup import remove_repeated_bytes

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_REMOVED_LENGTH_SQL = (
    "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start)"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def multilingual_tokenizer(
    spark: SparkSession, vocab_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        spark, f"{vocab_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the ids for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_language_filter(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and report the result per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {_REMOVED_LENGTH_SQL} AS n_bytes",
        f"{_REMOVED_LENGTH_SQL} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample a shuffled, same-size corpus, weighting sources by the square root of byte count."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, source_rates(docs))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and ``kept`` flag, using its source as the host."""
    results = judge_documents(read_documents(spark, data_dir))
    return results.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "host", "host_failure_rate"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clustered = group_near_copies(read_documents(spark, data_dir))
    return clustered.select("doc_id", "fingerprint", "component_id")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one character or word."""
    docs = read_documents(spark, data_dir)
    return remove_repeated_lines(
        docs, min_reworded_words=MIN_REWORDED_WORDS
    ).selectExpr("doc_id", "text", "bigint(size(removed_lines)) AS n_removed")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_documents(
        docs, multilingual_tokenizer(spark), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in earlier documents and report the result per document."""
    return remove_repeated_words(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        expr(_REMOVED_LENGTH_SQL).alias("n_removed"),
        _words_sha256().alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_index(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact common-license matches."""
    phrases = [notice.phrase for notice in COMMON_NOTICES]
    matches = F.filter(
        "notices", lambda notice: (notice.edits == 0) & notice.phrase.isin(phrases)
    )
    scanned = find_license_notices(read_documents(spark, data_dir))
    return scanned.withColumn("base", matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "license_score AS score",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report the periodic runs in each document.

    Returns the run count, the longest run (the first on ties), and digests of all runs and of the
    collapsed text.
    """
    run_lines_sql = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    return (
        collapse_periodic_runs(docs)
        .withColumns(
            {"longest": expr(longest_run_sql), "collapsed_sha256": _words_sha256()}
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "collapsed_sha256",
        )
    )


def _words_sha256() -> Column:
    """Return the SHA-256 digest of the text's words joined by single spaces."""
    normalized = regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    return sha2(trim(normalized), 256)
