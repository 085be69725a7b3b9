"""Entry points that run the trend analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.trends import comparisons, curves, movements, repertoire, summaries
from ritornel.sources.catalog_store import open_catalog


def daily_series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' day-over-day change and seven-day rolling mean."""
    return curves.daily_series_trend(open_catalog(spark, data_dir).popularity_measure)


def fill_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the missing days in each series."""
    return curves.fill_daily_series(open_catalog(spark, data_dir).popularity_measure)


def popularity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a series was at least 50% above or 25% below its prior-week median."""
    return curves.popularity_spikes(open_catalog(spark, data_dir).popularity_measure)


def series_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series."""
    return curves.series_trend_lines(open_catalog(spark, data_dir).popularity_measure)


def chart_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 100 per measure, with each entry's rank changes."""
    return movements.chart_movements(open_catalog(spark, data_dir).popularity_measure)


def genre_popularity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily like-for-like popularity index per measure for the whole repertoire."""
    return repertoire.popularity_index(open_catalog(spark, data_dir).popularity_measure)


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's ratio of holiday to non-holiday popularity."""
    return comparisons.holiday_lift(open_catalog(spark, data_dir))


def weekly_composer_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each composer's weekly popularity, share and growth."""
    return comparisons.weekly_composer_trends(open_catalog(spark, data_dir))


def popularity_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current popularity by recording decade."""
    return comparisons.popularity_by_decade(open_catalog(spark, data_dir))


def measure_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank correlation of song popularity for each pair of measures."""
    return comparisons.measure_agreement(open_catalog(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's catalog coverage, per week and overall."""
    return summaries.weekly_reach(open_catalog(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's daily percentiles to put its values in context."""
    return summaries.value_percentiles(open_catalog(spark, data_dir).popularity_measure)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: recordings, songs and composers with at least 1% of all readings."""
    return summaries.heavy_keys(open_catalog(spark, data_dir))
