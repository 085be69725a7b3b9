"""Compute performer centrality using PageRank weighted by shared recordings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    xxhash64,
)

from ritornel.catalog import Catalog
from ritornel.operators.joins import count_by, skew_join
from ritornel.plans.network.credits import multi_performer_credits, valid_credits
from ritornel.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

DAMPING = 0.85
BASE_SCORE = 1 - DAMPING

# Maximum cast size to collect into a single row.
MAX_SMALL_CAST_SIZE = 32


def performer_influence(catalog: Catalog, tolerance: float = 0.01) -> DataFrame:
    """Return the partner count, total edge weight and PageRank of each performer with a partner.

    A score is 0.15 plus 0.85 times the contributions from partners, who distribute their scores
    in proportion to shared recordings. The exact scores average 1, and each returned score is
    guaranteed to have a relative error of at most ``tolerance``.
    """
    if not 1e-6 <= tolerance < 1:
        raise ValueError("The tolerance must be at least 1e-6 and below 1.")
    credits, metrics = materialize_with_metrics(
        multi_performer_credits(valid_credits(catalog)),
        in_large=count_if(col("cast_size") > MAX_SMALL_CAST_SIZE),
    )
    partner_counts = _partner_counts(credits, any_large=metrics["in_large"] > 0)
    return partner_counts.join(_solve_scores(credits, tolerance), "performer_id")


def _partner_counts(credits: DataFrame, any_large: bool) -> DataFrame:
    """Count distinct partners exactly, without generating all pairs within large casts.

    Performers in the same set of large casts form a ``cohort``, whose partners are computed once.
    Only the few additional partners from small casts are enumerated per performer.
    """
    small_cast_pairs = (
        credits.filter(col("cast_size") <= MAX_SMALL_CAST_SIZE)
        .groupBy("recording_id")
        .agg(collect_list("performer_id").alias("members"))
        .selectExpr("members", "explode(members) AS performer_id")
        .selectExpr(
            "performer_id", "explode(array_remove(members, performer_id)) AS partner_id"
        )
        .distinct()
    )
    if not any_large:
        return count_by(small_cast_pairs, "performer_id", "num_partners")

    large_casts = credits.filter(col("cast_size") > MAX_SMALL_CAST_SIZE)
    fingerprint = array(
        *(bit_xor(xxhash64(lit(seed), "recording_id")) for seed in (1, 2))
    )
    cohorts = large_casts.groupBy("performer_id").agg(fingerprint.alias("cohort"))
    cohort_casts = skew_join(large_casts, cohorts, "performer_id").select(
        "cohort", "recording_id"
    )
    cohort_partners = materialize(
        skew_join(large_casts, cohort_casts.distinct(), "recording_id")
        .selectExpr("cohort", "performer_id AS partner_id")
        .distinct()
    )
    large_cast_counts = skew_join(
        cohorts, count_by(cohort_partners, "cohort", "size"), "cohort"
    )
    pairs_with_cohort = skew_join(small_cast_pairs, cohorts, "performer_id", "left")
    extra_pairs = skew_join(
        pairs_with_cohort, cohort_partners, ["cohort", "partner_id"], "anti"
    )
    return (
        large_cast_counts.selectExpr("performer_id", "size - 1 AS partners")
        .union(extra_pairs.selectExpr("performer_id", "1L AS partners"))
        .groupBy("performer_id")
        .agg(F.sum("partners").alias("num_partners"))
    )


def _with_next_scores(scores: DataFrame, credits: DataFrame) -> DataFrame:
    """Run one PageRank update, summing contributions by recording and removing self-loops."""
    contribs = scores.selectExpr("performer_id", "score / total_weight AS share")
    cast_totals = (
        skew_join(credits, contribs, "performer_id")
        .groupBy("recording_id")
        .sum("share")
    )
    incoming_contribs = (
        skew_join(credits, cast_totals.toDF("recording_id", "share"), "recording_id")
        .groupBy("performer_id")
        .agg(F.sum("share").alias("received"))
    )
    partner_contrib_expr = "received - num_credits * score / total_weight"
    return scores.join(incoming_contribs, "performer_id").selectExpr(
        "*", f"{BASE_SCORE}D + {DAMPING}D * ({partner_contrib_expr}) AS next"
    )


def _solve_scores(credits: DataFrame, tolerance: float) -> DataFrame:
    """Solve PageRank by Chebyshev iteration, in about a third as many steps as power iteration.

    Convergence uses a per-performer error bound. A residual of up to ``a * BASE_SCORE`` causes a
    relative error of at most ``a``. An additional residual of up to ``b * total_weight`` adds an
    absolute error of at most ``b * total_weight / BASE_SCORE``. Each term is allocated just under
    half the tolerance.
    """
    scores = (
        credits.groupBy("performer_id")
        .agg(
            expr("sum(cast_size - 1) AS total_weight"), count("*").alias("num_credits")
        )
        .selectExpr("*", "1D AS score", "1D AS earlier")
    )
    threshold = BASE_SCORE * tolerance / (2 + tolerance)
    excess_residual = expr(f"max((abs(next - score) - {threshold}D) / total_weight)")
    min_contrib = expr("min(score / total_weight)")
    relaxation, state = 1.0, scores
    while True:
        previous_state = state
        state, metrics = materialize_with_metrics(
            _with_next_scores(scores, credits),
            excess=excess_residual,
            least_share=min_contrib,
        )
        release_materialized(previous_state)
        if (
            metrics["excess"] is None
            or metrics["excess"] <= threshold * metrics["least_share"]
        ):
            return state.selectExpr("performer_id", "total_weight", "next AS score")
        scores = state.selectExpr(
            "performer_id",
            "total_weight",
            "num_credits",
            f"earlier + {relaxation}D * (next - earlier) AS score",
            "score AS earlier",
        )
        relaxation = 1 / (1 - DAMPING**2 * (relaxation / 4 if relaxation > 1 else 0.5))
