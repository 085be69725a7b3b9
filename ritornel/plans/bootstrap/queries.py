"""Create a store from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.bootstrap.jobs import create_catalog
from ritornel.sources.catalog_store import open_catalog
from ritornel.sources.store import Store


def create_catalog_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the nine tables' keys, copy them into a new store and profile the stored tables."""
    return create_catalog(
        Store.temporary(spark), open_catalog(spark, data_dir)
    ).profiles
