"""Exact similarity joins that avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
)

from ritornel.operators.joins import skew_join
from ritornel.sources.scratch import materialize


def one_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that connect all distinct ``(id, text)`` rows at edit distance 1.

    Two texts differ by a substitution if deleting the same position gives the same variant
    (``stem``), and by an insertion if one is a deletion variant of the other. Matching texts are
    linked to one representative rather than pairwise. Each variant has at most one text per
    position and character, so groups stay small.
    """
    positions = texts.selectExpr(
        "id", "text", "explode(sequence(0, length(text))) AS place"
    )
    variants = positions.selectExpr(
        "id", "place", "concat(left(text, place - 1), substr(text, place + 1)) AS stem"
    )
    full_text_id = F.max(expr("if(place = 0, id, NULL)")).over(
        Window.partitionBy("stem")
    )
    substitution_id = F.min("id").over(Window.partitionBy("stem", "place"))
    return (
        variants.repartition("stem")
        .select(
            coalesce(full_text_id, substitution_id).alias("a"), col("id").alias("b")
        )
        .filter("a != b")
    )


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs ``a < b`` of ``(id, tokens)`` rows with Jaccard ``similarity >= threshold``.

    Uses prefix filtering: the sizes of two sets determine their minimum overlap, so their two
    rarest shared tokens fall within a short prefix of each set, sorted rarest first. Candidates
    must match on such a token pair and on both sizes; sharing frequent tokens is not enough.
    Deduplicate identical sets first.
    """
    ratio = Fraction(str(threshold))
    if not Fraction(1, 2) < ratio <= 1:
        raise ValueError("The threshold must be above 0.5 and at most 1.")
    sorted_sets = materialize(_sort_tokens_by_frequency(sets))
    candidates = (
        _signatures(sorted_sets, ratio, as_smaller=True)
        .withColumnRenamed("id", "other_id")
        .join(_signatures(sorted_sets, ratio, as_smaller=False), "signature")
        .filter("id != other_id")
        .selectExpr("least(id, other_id) AS a", "greatest(id, other_id) AS b")
        .distinct()
    )
    for side in ("a", "b"):
        candidates = skew_join(
            candidates, sorted_sets.toDF(side, f"tokens_{side}"), side
        )
    return (
        candidates.withColumn("common", size(array_intersect("tokens_a", "tokens_b")))
        .withColumn("either", expr("size(tokens_a) + size(tokens_b) - common"))
        .filter(f"common * {ratio.denominator}L >= either * {ratio.numerator}L")
        .selectExpr("a", "b", "common / either AS similarity")
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.selectExpr("id", "explode(tokens) AS token")
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    tokens_with_counts = skew_join(tokens, tokens.groupBy("token").count(), "token")
    return tokens_with_counts.groupBy("id").agg(sorted_tokens.alias("tokens"))


def _signatures(sets: DataFrame, ratio: Fraction, as_smaller: bool) -> DataFrame:
    """Generate each set's join keys as the smaller or larger side of a pair, equal sizes included.

    For each possible size of the other set, threshold ``t`` requires an overlap of ``t / (1 + t)``
    times the combined size. At most ``size - overlap`` tokens are unshared, so the second shared
    token's index is at most ``size - overlap + 1``. All bounds use exact integer arithmetic.
    """
    num = f"{ratio.numerator}L"
    denom = f"{ratio.denominator}L"
    candidate_sizes = (
        f"sequence(size, size * {denom} div {num})"
        if as_smaller
        else f"sequence((size * {num} - 1) div {denom} + 1, size)"
    )
    min_overlap = f"((size + partner) * {num} - 1) div ({num} + {denom}) + 1"
    return (
        sets.withColumn("size", size("tokens").cast("long"))
        .selectExpr("*", f"explode({candidate_sizes}) AS partner")
        .selectExpr(
            "*", f"explode(sequence(1, int(size - ({min_overlap}) + 1))) AS second"
        )
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .selectExpr(
            "id",
            "xxhash64(least(size, partner), greatest(size, partner), "
            "get(tokens, first), get(tokens, second)) AS signature",
        )
    )
