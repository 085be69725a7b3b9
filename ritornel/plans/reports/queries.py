"""Entry points that run the reports on a data directory with default arguments."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.operators.series import summarize_series
from ritornel.plans.reports import book, changes, charts, jobs, leaderboards, lookups
from ritornel.plans.reports.sql_functions import register_reports
from ritornel.services import CHART_RANK, PLAYLIST_POPULARITY
from ritornel.sources.catalog_store import open_catalog
from ritornel.sources.store import Store

_LONG_LEADERBOARDS_SQL = """
    SELECT 'top_composers' AS report, pop_measure_type_id, source_rank,
        composer_name AS entity_name, avg_popularity, num_songs AS num_counted
    FROM top_composers(2, 25)
    UNION ALL
    SELECT 'top_performers', pop_measure_type_id, source_rank,
        performer_name, avg_popularity, num_recordings
    FROM top_performers(3, 25)
"""


def top_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recordings per measure on the latest day."""
    return charts.top_recordings(open_catalog(spark, data_dir))


def bottom_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten recordings per measure on the latest day."""
    return charts.bottom_recordings(open_catalog(spark, data_dir))


def daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each reading within its daily chart, from both the top and the bottom."""
    return charts.daily_rank(open_catalog(spark, data_dir))


def top_composers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten composers per measure, among those with multiple songs."""
    return leaderboards.top_composers(open_catalog(spark, data_dir))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten performers per measure, among those with multiple recordings."""
    return leaderboards.top_performers(open_catalog(spark, data_dir))


def song_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings for the default seasonal and evergreen titles."""
    return lookups.song_history(open_catalog(spark, data_dir))


def composer_discography(
    spark: SparkSession, data_dir: str, name: str = "ondrevan tarmolek"
) -> DataFrame:
    """Return all recordings by the named composer, ignoring case and accents."""
    return lookups.composer_discography(open_catalog(spark, data_dir), name)


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last reading for each recording and measure."""
    readings = open_catalog(spark, data_dir).popularity_measure
    return changes.series_endpoints(summarize_series(readings))


def composer_popularity_change(
    spark: SparkSession, data_dir: str, measure: int = PLAYLIST_POPULARITY.type_id
) -> DataFrame:
    """Return each composer's mean popularity change for one measure."""
    return changes.composer_popularity_change(open_catalog(spark, data_dir), measure)


def performer_popularity_change(
    spark: SparkSession, data_dir: str, measure: int = CHART_RANK.type_id
) -> DataFrame:
    """Return each performer's mean popularity change for one measure."""
    return changes.performer_popularity_change(open_catalog(spark, data_dir), measure)


def changes_for_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean popularity change of every composer and performer for all measures."""
    return changes.changes_for_all_measures(open_catalog(spark, data_dir))


def biggest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten composers by mean popularity change per measure."""
    return changes.biggest_movers(open_catalog(spark, data_dir))


def measure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized readings table and read it back."""
    version = jobs.publish_measure_details(
        Store.temporary(spark), open_catalog(spark, data_dir)
    )
    return version.read(jobs.MEASURE_DETAILS)


def publish_report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report book and return a summary of its partitions."""
    version = jobs.publish_report_book(
        Store.temporary(spark), open_catalog(spark, data_dir)
    )
    return book.summarize_reports(
        {name: version.read(name) for name in book.REPORT_SPECS}
    )


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL reports and query both leaderboards with higher minimums and limits."""
    register_reports(open_catalog(spark, data_dir))
    return spark.sql(_LONG_LEADERBOARDS_SQL)
