"""Group rare misspellings in a corpus under the common words they are variants of.

The texts are scanned once to count words. All later steps run on the vocabulary, using
``variable_grams`` to find pairs of similar words.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    translate,
    when,
)

from ritornel.llm.steps import shuffle_join, settle
from ritornel.llm.variable_grams import build_gram_dictionary, find_one_edit_pairs
from ritornel.sources.scratch import materialize_with_metrics, release_materialized

_LETTER = "[A-Za-zÀ-ÿ]"


def word_occurrences(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each sequence of at least ``min_length`` Latin-1 letters.

    A to Z are lowercased. Null or empty texts yield no words, and duplicate rows yield duplicates.
    """
    tokens = regexp_extract_all("text", lit(f"{_LETTER}{{{max(min_length, 1)},}}"), 0)
    token = col("run")
    # translate() is slow, so apply it only to the few words that contain uppercase letters.
    lowered = when(
        lower(token) != token, translate(token, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", lowered.otherwise(token).alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per distinct ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its frequency, and ``n_near`` counts the other such words that differ by
    one inserted, deleted or substituted code point. ``form`` is the most frequent of these,
    provided it occurs at least ``min_ratio`` times as often; ties are broken by code point order.
    ``form_n`` is that word's frequency, and both are null if no word qualifies. ``root`` is the end
    of the chain of forms, so words with the same root are a group of variants. Null words and other
    columns are ignored, there is no maximum word length, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("A form must be more common than its variant.")
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    vocab = settle(
        word_counts.filter((length("word") >= min_length) & (col("n") >= min_count))
    )
    pairs = find_one_edit_pairs(vocab, build_gram_dictionary(vocab))
    neighbours = pairs.union(pairs.select("other", "one"))
    neighbour_counts = neighbours.groupBy("one.word").agg(count("*").alias("n_near"))
    forms = _resolve_roots(
        neighbours.filter(col("other.n") >= min_ratio * col("one.n"))
        .groupBy("one.word")
        .agg(expr("min_by(other, struct(-other.n, other.word)) AS best"))
        .selectExpr("word", "best.word AS form", "best.n AS form_n")
    )
    variants = neighbour_counts.join(forms.hint("merge"), "word", "left")
    return vocab.join(variants.hint("merge"), "word", "left").selectExpr(
        "word",
        "form",
        "nvl(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Add the ``root`` of each word's chain of forms, using pointer jumping.

    Each iteration doubles the distance covered. Frequencies grow geometrically along a chain, so
    even the longest has only a few dozen words and converges in a few iterations.
    """
    roots = settle(forms.withColumn("root", col("form")))
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS next")
        updated_roots = shuffle_join(roots, next_hops, "root", "left").selectExpr(
            *forms.columns, "nvl(next, root) AS root", "next IS NOT NULL AS has_moved"
        )
        previous_roots = roots
        roots, metrics = materialize_with_metrics(
            updated_roots, num_moved=count_if("has_moved")
        )
        release_materialized(previous_roots)
        if not metrics["num_moved"]:
            return roots.drop("has_moved")
