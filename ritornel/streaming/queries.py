"""Streaming queries that process all available files in a data folder and return the result."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.reports.charts import RANK_COLUMN
from ritornel.plans.snapshot.queries import NEW_READING_COLUMNS
from ritornel.schemas import POPULARITY_MEASURE
from ritornel.sources.catalog_store import open_catalog, create_temp_store
from ritornel.sources.crawl import stream_crawl
from ritornel.sources.payloads import PAYLOAD_FEED
from ritornel.sources.store import Store
from ritornel.sources.tables import stream_table
from ritornel.streaming import (
    current,
    daily_stats,
    rankings,
    registry,
    retries,
    snapshot,
)


def stream_popularity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that the landed payloads add to the catalog."""
    payloads = PAYLOAD_FEED.stream(spark, data_dir)
    version = snapshot.stream_snapshot(create_temp_store(spark, data_dir), payloads)
    return version.read(POPULARITY_MEASURE.name).select(*NEW_READING_COLUMNS)


def stream_track_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every crawled track with its latest title."""
    crawl = stream_crawl(spark, data_dir)
    version = registry.stream_track_registry(Store.temporary(spark), crawl)
    return registry.REGISTRY_TABLE.read(version).drop("title_from")


def stream_current_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, previous and peak value per recording and measure."""
    readings = stream_table(spark, data_dir, POPULARITY_MEASURE)
    version = current.stream_current_popularity(Store.temporary(spark), readings)
    return current.CURRENT_TABLE.read(version).drop("latest")


def stream_daily_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily statistics for each measure."""
    readings = stream_table(spark, data_dir, POPULARITY_MEASURE)
    version = daily_stats.stream_daily_stats(Store.temporary(spark), readings)
    return version.read(daily_stats.DAILY_MEASURE_STATS)


def stream_daily_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten chart entries per measure and day."""
    readings = stream_table(spark, data_dir, POPULARITY_MEASURE)
    catalog = open_catalog(spark, data_dir)
    version = rankings.stream_daily_charts(Store.temporary(spark), readings, catalog)
    return version.read(rankings.DAILY_CHARTS).select(
        "measure_type",
        "pop_date",
        RANK_COLUMN,
        "popularity_measure_id",
        "title",
        "composer_name",
        "performers",
        "value",
    )


def stream_composer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten composers for each measure."""
    readings = stream_table(spark, data_dir, POPULARITY_MEASURE)
    catalog = open_catalog(spark, data_dir)
    version = rankings.stream_composer_leaderboard(
        Store.temporary(spark), readings, catalog
    )
    return version.read(rankings.COMPOSER_LEADERBOARD)


def stream_fetch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of fetch attempts that contain at least one failure."""
    payloads = PAYLOAD_FEED.stream(spark, data_dir)
    version = retries.stream_fetch_retries(Store.temporary(spark), payloads)
    return version.read(retries.FAILING_BURSTS).drop("last_day")
