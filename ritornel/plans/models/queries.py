"""Entry points for running the models against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.models import composers, forecast, imputation, shapes
from ritornel.sources.catalog_store import open_catalog


def predict_missing_composers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict composers for songs without one and for a held-out test set."""
    return composers.predict_missing_composers(open_catalog(spark, data_dir))


def forecast_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily values for the last week."""
    return forecast.forecast_popularity(
        open_catalog(spark, data_dir).popularity_measure
    )


def cluster_trend_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recordings into six clusters by their six-week chart rank trend."""
    return shapes.cluster_trend_shapes(open_catalog(spark, data_dir).popularity_measure)


def impute_missing_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the playlist service score for each recording with a chart rank."""
    return imputation.impute_missing_measure(
        open_catalog(spark, data_dir).popularity_measure
    )
