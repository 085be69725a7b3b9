"""Entry points for running the network analyses against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.network import communities, distance, influence
from ritornel.sources.catalog_store import open_catalog


def performer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's PageRank centrality to within 1%."""
    return influence.performer_influence(open_catalog(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's distance from the most recorded performer."""
    return distance.collaboration_distance(open_catalog(spark, data_dir))


def performer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each performer to a community of frequent collaborators."""
    return communities.performer_communities(open_catalog(spark, data_dir))


def community_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly popularity for each community."""
    catalog = open_catalog(spark, data_dir)
    return communities.community_trends(
        catalog, communities.performer_communities(catalog)
    )
