"""Fetch queue query for a directory that contains both the catalog and the landed responses."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.fetching import jobs
from ritornel.plans.fetching.work_lists import WorkLists
from ritornel.sources.catalog_store import open_catalog
from ritornel.sources.store import Store


def publish_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all pending requests to a temporary store and read them back."""
    work_lists = WorkLists(open_catalog(spark, data_dir), data_dir)
    return jobs.publish_fetch_queue(Store.temporary(spark), work_lists).read(
        jobs.FETCH_QUEUE
    )
