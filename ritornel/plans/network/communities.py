"""Detect communities of performers who mostly record with each other.

Each performer starts in a singleton community. In each iteration, a community merges into the
larger one with which its edge weight most exceeds the expected weight, increasing modularity.
Normalizing that excess by both community sizes prevents a high-degree node, such as a frequently
recorded orchestra, from absorbing all its neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from ritornel.catalog import Catalog
from ritornel.functions.dates import week_start
from ritornel.operators.joins import skew_join
from ritornel.operators.merging import remap_foreign_key
from ritornel.operators.series import last_values
from ritornel.plans.dedupe.stages import name_mapping
from ritornel.plans.network.credits import multi_performer_credits, valid_credits
from ritornel.session import map_concurrently
from ritornel.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)


def performer_communities(catalog: Catalog, resolution: float = 1) -> DataFrame:
    """Return each performer's community, named after its most recorded member, and its size.

    Performers are deduplicated by name, since every load creates new rows for the same people.
    Solo-only performers form singleton communities. Iteration stops when no merge would improve
    modularity; a higher ``resolution`` gives smaller communities.
    """
    performer_mapping = materialize(name_mapping(catalog, "performer"))
    remapped_credits = remap_foreign_key(
        catalog.recording_performer, "performer_id", performer_mapping
    )
    credits, num_credits = materialize_with_count(
        multi_performer_credits(
            valid_credits(catalog.replace(recording_performer=remapped_credits))
        )
    )
    members = credits.groupBy(col("performer_id").alias("person")).count()
    members = members.selectExpr("person", "person AS circle", "count AS num_credits")
    credit_counts = credits.selectExpr(
        "recording_id", "cast_size", "performer_id AS circle", "1L AS seats"
    )
    while True:
        merges, num_merges = materialize_with_count(
            _propagate_labels(credit_counts, resolution / max(num_credits, 1))
        )
        if not num_merges:
            break
        stale_dfs = members, credit_counts, merges
        updated_dfs = (
            remap_foreign_key(members, "circle", merges),
            remap_foreign_key(credit_counts, "circle", merges)
            .groupBy("recording_id", "cast_size", "circle")
            .agg(F.sum("seats").alias("seats")),
        )
        members, credit_counts = map_concurrently(
            catalog.spark, materialize, updated_dfs
        )
        release_materialized(*stale_dfs)

    communities = members.groupBy("circle").agg(
        expr("min_by(person, struct(-num_credits, person)) AS community_id"),
        count("*").alias("community_size"),
    )
    performers = catalog.performer.withColumn("person", col("performer_id"))
    assignments = skew_join(
        remap_foreign_key(performers, "person", performer_mapping),
        skew_join(members, communities, "circle"),
        "person",
        "left",
    ).selectExpr(
        "performer_id",
        "performer_name",
        "coalesce(community_id, person) AS community_id",
        "coalesce(community_size, 1) AS community_size",
    )
    community_names = catalog.performer.toDF("community_id", "community_name")
    return skew_join(assignments, community_names, "community_id")


def _propagate_labels(credit_counts: DataFrame, null_model_scale: float) -> DataFrame:
    """Compute one iteration's merge mapping from credit counts per community and recording.

    Each recording links its communities only to the one with the most credits on it, rather than
    pairwise. A merge is deferred if its target is also about to merge. Size ties are broken by
    hash so that consecutive ids do not form long chains of deferred merges.
    """
    volumes = credit_counts.groupBy("circle").agg(F.sum("seats").alias("volume"))
    recording_communities = skew_join(credit_counts, volumes, "circle").selectExpr(
        "recording_id",
        "cast_size",
        "seats",
        "struct(volume, hash(circle), circle) AS own",
    )
    lead_communities = recording_communities.groupBy("recording_id").agg(
        expr("max(seats) AS lead_seats"),
        expr("min_by(own, struct(-seats, own)) AS lead"),
    )
    volume_product = "double(own.volume) * other.volume"
    candidates = (
        skew_join(recording_communities, lead_communities, "recording_id")
        .filter("own != lead")
        .selectExpr(
            "seats / (cast_size - 1) * lead_seats AS weight",
            "stack(2, own, lead, lead, own) AS (own, other)",
        )
        .groupBy("own", "other")
        .agg(expr(f"sum(weight) - {null_model_scale}D * {volume_product} AS excess"))
        .selectExpr(
            "own", "other", f"round(excess / sqrt({volume_product}), 12) AS affinity"
        )
        .filter("affinity > 0")
        .groupBy("own")
        .agg(expr("max_by(other, struct(affinity, other)) AS choice"))
        .filter("choice > own")
        .selectExpr("own.circle AS old_id", "choice.circle AS new_id")
    )
    return skew_join(
        candidates, candidates.selectExpr("old_id AS new_id"), "new_id", "anti"
    )


def community_trends(catalog: Catalog, communities: DataFrame) -> DataFrame:
    """Aggregate weekly popularity per measure for communities with more than one member.

    ``communities`` is the output of ``performer_communities``. A recording contributes its last
    value of the week once to each community with a member credited on it.
    """
    community_cols = ["community_id", "community_name", "community_size"]
    members = communities.filter("community_size > 1")
    recordings = skew_join(valid_credits(catalog), members, "performer_id")
    weekly_values = last_values(
        catalog.popularity_measure, week_start("pop_date").alias("week_start")
    )
    return (
        skew_join(
            recordings.select("recording_id", *community_cols).distinct(),
            weekly_values,
            "recording_id",
        )
        .groupBy(*community_cols, "pop_measure_type_id", "week_start")
        .agg(count("*").alias("num_recordings"), avg("value").alias("avg_value"))
    )
