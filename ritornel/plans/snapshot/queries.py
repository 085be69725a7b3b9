"""Entry points that run the snapshot jobs on a data directory, publishing to a temporary store."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.snapshot import jobs, readings
from ritornel.plans.snapshot.daily import DAILY_METRIC_COLUMNS, DAY_KEY
from ritornel.sources.catalog_store import open_catalog, create_temp_store
from ritornel.sources.payloads import PAYLOAD_FEED, read_popularity_payloads
from ritornel.sources.store import Store

NEW_READING_COLUMNS = [
    "popularity_measure_id",
    "recording_id",
    "pop_measure_type_id",
    "date",
    "value",
]


def popularity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a snapshot from the landed payloads and return the appended readings."""
    version = jobs.take_snapshot(create_temp_store(spark, data_dir), data_dir)
    return version.written("popularity_measure").select(*NEW_READING_COLUMNS)


def quarantine_snapshot_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link and payload that produces no reading, with the failure reason."""
    links = open_catalog(spark, data_dir).recording_source
    raw_payloads = PAYLOAD_FEED.read(spark, data_dir)
    version = jobs.quarantine_snapshot_failures(
        Store.temporary(spark), links, raw_payloads
    )
    return version.read(jobs.SNAPSHOT_FAILURES).drop("body")


def fetch_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks to fetch from each service for the next snapshot, stalest first."""
    payloads = read_popularity_payloads(PAYLOAD_FEED.read_responses(spark, data_dir))
    return readings.fetch_work_list(
        open_catalog(spark, data_dir).recording_source, payloads
    )


def upsert_daily_readings(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Build the daily table from all readings in incremental batches and return it."""
    all_readings = open_catalog(spark, data_dir).popularity_measure
    version = jobs.upsert_daily_readings(
        Store.temporary(spark), all_readings, num_loads
    )
    return version.read(jobs.DAILY_READINGS).select(*DAY_KEY, *DAILY_METRIC_COLUMNS)
