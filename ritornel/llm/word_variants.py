"""Deletion-neighbourhood join for lines that differ by one word, using only DataFrame functions.

A line's *variants* are its full word sequence and each sequence with one word deleted. Lines that
share a variant are near-duplicates: a word was inserted, deleted, replaced or moved, or each line
has one word the other lacks. Each line is verified only against the earliest with that variant.

There is one variant per word, so the input is prefiltered to lines that share one of their
``line_pieces``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, expr, split, struct

from ritornel.llm.line_pieces import SPACES
from ritornel.llm.steps import shuffle_join, settle, repartition_for_explode
from ritornel.operators.joins import skew_join
from ritornel.sources.scratch import release_materialized


def find_reworded_duplicates(lines: DataFrame, min_words: int) -> DataFrame:
    """Return the ``place`` of each ``line`` that shares a variant with an earlier line.

    Lines with fewer than ``min_words`` words are ignored.
    """
    variants = settle(_deletion_variants(lines, min_words))
    shared_variants = _filter_duplicate_keys(variants)
    release_materialized(variants)
    first_per_key = shared_variants.groupBy("key").agg(
        F.min(struct("place", "gap")).alias("first")
    )
    pairs = (
        shuffle_join(shared_variants, first_per_key, "key")
        .filter("first.place < place")
        .groupBy("place", col("first.place").alias("earliest"))
        .agg(expr("min(struct(gap AS own, first.gap AS other)) AS gaps"))
    )
    candidates = shuffle_join(
        shuffle_join(pairs, lines, "place"), lines.toDF("earliest", "other"), "earliest"
    )
    is_match = _drop_word("line", col("gaps.own")) == _drop_word(
        "other", col("gaps.other")
    )
    duplicates = settle(candidates.filter(is_match).select("place"))
    release_materialized(shared_variants)
    return duplicates


def _deletion_variants(lines: DataFrame, min_words: int) -> DataFrame:
    """Compute a hash ``key`` for each line with the word at index ``gap`` deleted.

    A ``gap`` past the last word denotes the full line. The key is the XOR of the (position, word)
    hashes. Adjacent gaps differ by one word, so computing all keys of a line takes linear time.
    """
    line_hash = "aggregate(transform(words, (word, i) -> xxhash64(i, word)), 0L, (x, y) -> x ^ y)"
    deltas = """transform(words, (word, i) ->
        xxhash64(i, word) ^ if(i + 1 < size(words), xxhash64(i, get(words, i + 1)), 0L))"""
    xor_terms = (
        f"if(size(words) >= {min_words}, array_append({deltas}, {line_hash}), NULL)"
    )
    # Sorting by flat numeric columns is much faster than sorting by a struct.
    position_cols = lines.schema["place"].dataType.names
    key = bit_xor("change").over(
        Window.partitionBy(*position_cols).orderBy(desc("gap"))
    )
    return (
        repartition_for_explode(lines.select("place.*", "line"), *position_cols)
        .select(*position_cols, split("line", SPACES).alias("words"))
        .selectExpr(*position_cols, f"posexplode({xor_terms}) AS (gap, change)")
        .filter("change != 0")
        .select(struct(*position_cols).alias("place"), "gap", key.alias("key"))
    )


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once."""
    duplicate_keys = settle(df.groupBy("key").count().filter("count > 1").select("key"))
    duplicates = settle(skew_join(df, duplicate_keys, "key", "semi"))
    release_materialized(duplicate_keys)
    return duplicates


def _drop_word(line_col: str, word_index: Column) -> Column:
    return F.filter(split(line_col, SPACES), lambda _, position: position != word_index)
