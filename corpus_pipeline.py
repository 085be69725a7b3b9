"""Five-stage pipeline that turns raw documents into shuffled token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names. No stage
truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from ritornel.llm.byte_bpe import encode_documents
from ritornel.llm.documents import (
    add_struct_fields,
    unused_column_names,
    text_bytes,
    apply_preserving_columns,
)
from ritornel.llm.language import fit_language_filter, identify_languages
from ritornel.llm.line_dedup import MIN_REWORDED_WORDS, remove_repeated_lines
from ritornel.llm.mixing import mix_sources, source_rates
from ritornel.llm.queries import multilingual_tokenizer, read_documents
from ritornel.llm.simhash import drop_near_copies
from ritornel.llm.steps import settle
from ritornel.sources.scratch import release_materialized

# Minimum fraction of a text's n-grams that must match a single language for it to be kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and set ``lang`` to its prediction.

    Drops texts that are null, contain no letters, or match no known language. If the input is empty
    or has no labelled text to train on, it is returned unchanged. Duplicate rows are either all
    kept or all dropped.
    """
    model = fit_language_filter(docs)
    if not model.languages:
        return docs

    def filter_by_language(df: DataFrame) -> DataFrame:
        return identify_languages(df, model).filter(col("score") >= MIN_LANGUAGE_SCORE)

    return apply_preserving_columns(docs, filter_by_language, lang=col("lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one character or word of an earlier line, and recompute ``n_chars``.

    Documents that become blank are dropped; those already null or blank are unchanged. Duplicate
    rows are treated as one document and lose the same lines. Empty input returns no rows.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        should_keep = (size("removed_lines") == 0) | col("text").rlike(r"\S")
        return remove_repeated_lines(df, min_reworded_words=MIN_REWORDED_WORDS).filter(
            should_keep
        )

    return apply_preserving_columns(
        docs, deduplicate_lines, text=col("text"), n_chars=length("text")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Group near-duplicates by their current text and keep the lowest id in each group.

    Null texts and texts without words form a single group. Duplicate rows are reduced to one.
    Empty input returns no rows.
    """
    return drop_near_copies(docs, shingle_words=3, max_distance=3)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the square root of its byte count.

    Copies keep their ``doc_id``. Documents without a source are treated as one source. Duplicate
    rows are each upsampled identically. Empty input returns no rows.
    """
    rates = source_rates(docs)
    return apply_preserving_columns(docs, lambda df: mix_sources(df, rates))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text produces no tokens.

    ``is_lossless`` indicates whether decoding the ids reproduces the original text. These three
    columns overwrite any with the same names; all other columns except ``text`` are preserved.
    Duplicate rows get identical tokens. Empty input returns no rows.
    """
    (struct_col,) = unused_column_names(docs, "row")
    packed_df = docs.select("text", struct("*").dropFields("text").alias(struct_col))
    encoded_df = encode_documents(packed_df, multilingual_tokenizer(spark), decode=True)
    is_lossless = (col("decoded") == text_bytes()).alias("is_lossless")
    tokens = struct("token_ids", "n_tokens", is_lossless).alias(struct_col)
    return add_struct_fields(
        encoded_df.select(f"{struct_col}.*", tokens), col(struct_col)
    ).drop(struct_col)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", keep_one_of_near_copies),
    ("source_mixing", balance_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs, previous_docs = settle(stage(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return last_stage(spark, docs, sf_dir)
