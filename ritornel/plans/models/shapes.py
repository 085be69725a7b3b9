"""Cluster recordings by the shape of their popularity curve, independent of scale."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from ritornel.operators.series import weekly_means
from ritornel.services import CHART_RANK
from ritornel.session import map_concurrently
from ritornel.sources.scratch import materialize_with_count

NUM_WEEKS = 6

# K-means always converges, so the iteration limit is effectively disabled and only tol applies.
_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-4}


def weekly_profiles(readings: DataFrame, measure: int) -> DataFrame:
    """Build a normalized ``profile`` for recordings with readings in each of the last six weeks.

    A profile holds the weekly means of positive values, oldest first, divided by their average.
    """
    positive_readings = readings.filter(
        (col("pop_measure_type_id") == measure) & (col("value") > 0)
    )
    # Round so that curves differing only in scale have identical profiles.
    profile_expr = "transform(weeks, mean -> round(mean / level, 12)) AS profile"
    return (
        weekly_means(positive_readings, NUM_WEEKS)
        .selectExpr(
            "*",
            "aggregate(weeks, 0D, (sum, mean) -> sum + mean) / size(weeks) AS level",
        )
        .dropna(subset="level")
        .selectExpr("recording_id", profile_expr)
    )


def cluster_trend_shapes(
    readings: DataFrame,
    measure: int = CHART_RANK.type_id,
    num_clusters: int = 6,
    num_starts: int = 3,
) -> DataFrame:
    """Cluster the ``weekly_profiles`` using k-means.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct profiles. Each
    cluster is identified by its lowest recording id. Rows include the distances to the cluster
    mean and the global mean, which together show how much variance the clusters explain.
    """
    profiles, num_profiles = materialize_with_count(weekly_profiles(readings, measure))
    if not num_profiles:
        return profiles.selectExpr(
            "recording_id",
            "recording_id AS cluster_id",
            "0D AS distance",
            "0D AS overall_distance",
        )
    centres = _fit_centres(profiles, num_clusters, num_starts)
    while True:
        assignments = profiles.withColumn("nearest", _nearest_centre(centres))
        clusters = _summarize_clusters(assignments)
        outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) == num_clusters or outlier.distance == 0:
            break
        # Reseed an empty cluster with the profile farthest from its assigned centre.
        centres = [*(centres[cluster.centre] for cluster in clusters), outlier.profile]

    def select_by_cluster(values: Sequence[Column]) -> Column:
        conditions = [col("nearest.centre") == cluster.centre for cluster in clusters]
        return coalesce(*map(when, conditions, values))

    global_mean = [
        sum(cluster.size * cluster.mean[week] for cluster in clusters) / num_profiles
        for week in range(NUM_WEEKS)
    ]
    cluster_ids = [lit(cluster.lowest).cast("long") for cluster in clusters]
    return assignments.select(
        "recording_id",
        select_by_cluster(cluster_ids).alias("cluster_id"),
        select_by_cluster([_distance(cluster.mean) for cluster in clusters]).alias(
            "distance"
        ),
        _distance(global_mean).alias("overall_distance"),
    )


def _fit_centres(
    profiles: DataFrame, num_clusters: int, num_starts: int
) -> list[list[float]]:
    """Return the lowest-cost centres across restarts, as one run may hit a poor local optimum."""
    distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return [row.profile for row in distinct_profiles]
    vectors = profiles.select(array_to_vector("profile").alias("features"))

    def fit_kmeans(seed: int) -> KMeansModel:
        # Spark's k-means fails with too few initial centres; each init step adds at least one.
        kmeans = KMeans(
            k=num_clusters, initSteps=num_clusters, seed=seed, **_CONVERGENCE_PARAMS
        )
        return kmeans.fit(vectors)

    models = map_concurrently(profiles.sparkSession, fit_kmeans, range(num_starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _distance(point: Sequence[float]) -> Column:
    squared_diffs = (
        f"pow(profile[{week}] - {value!r}D, 2)" for week, value in enumerate(point)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    candidates = (
        struct(_distance(centre).alias("distance"), lit(index).alias("centre"))
        for index, centre in enumerate(centres)
    )
    return array_min(array(*candidates))


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect summary statistics for each non-empty cluster."""
    summaries = assignments.groupBy(col("nearest.centre").alias("centre")).agg(
        count("*").alias("size"),
        F.min("recording_id").alias("lowest"),
        array(*(expr(f"avg(profile[{week}])") for week in range(NUM_WEEKS))).alias(
            "mean"
        ),
        F.max(struct("nearest.distance", "profile")).alias("farthest"),
    )
    return summaries.collect()
