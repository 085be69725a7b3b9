"""Compute collaboration distances from the most recorded performer by breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ritornel.catalog import Catalog
from ritornel.operators.frames import union_all
from ritornel.operators.joins import skew_join, with_child_counts
from ritornel.plans.network.credits import valid_credits
from ritornel.sources.scratch import materialize, materialize_with_count


def collaboration_distance(catalog: Catalog) -> DataFrame:
    """Return each performer's shortest-path ``distance`` from the hub and predecessor ``via_id``.

    The hub is the performer with the most credits. Ties for hub or predecessor go to the lowest
    id. Both columns are null for performers unreachable from the hub.
    """
    credits = materialize(valid_credits(catalog))
    performers = catalog.performer.select("performer_id")
    hub, frontier_size = materialize_with_count(
        with_child_counts(performers, "performer_id", num_credits=credits)
        .orderBy(desc("num_credits"), "performer_id")
        .limit(1)
        .selectExpr("performer_id", "0 AS distance", "bigint(NULL) AS via_id")
    )
    levels = [hub]
    while frontier_size:
        # Any visited neighbour of the frontier must be in one of the last two BFS levels.
        frontier, frontier_size = materialize_with_count(
            _expand_frontier(levels[-1], credits)
            .join(union_all(levels[-2:]), "performer_id", "anti")
            .selectExpr("performer_id", f"{len(levels)} AS distance", "via_id")
        )
        levels.append(frontier)
    performers_with_hub = performers.withColumn(
        "hub_id", hub.agg(F.min("performer_id")).scalar()
    )
    return performers_with_hub.join(union_all(levels), "performer_id", "left")


def _expand_frontier(frontier: DataFrame, credits: DataFrame) -> DataFrame:
    """Return performers on the frontier's recordings, each with the lowest adjacent frontier id."""
    recordings = (
        skew_join(credits, frontier, "performer_id", "semi")
        .groupBy("recording_id")
        .agg(F.min("performer_id").alias("via_id"))
    )
    neighbours = skew_join(credits, recordings, "recording_id")
    return neighbours.groupBy("performer_id").agg(F.min("via_id").alias("via_id"))
