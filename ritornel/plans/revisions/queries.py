"""Repair and diff entry points that read a data directory and publish to a temporary store."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.dedupe.jobs import dedupe
from ritornel.plans.revisions import jobs
from ritornel.plans.revisions.differences import (
    COMPARED_TABLES,
    change_log,
    without_shared_files,
)
from ritornel.sources.catalog_store import create_temp_store
from ritornel.sources.store import Store


def repair_catalog_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all dangling references and return the per-table repair report."""
    return jobs.repair_references(create_temp_store(spark, data_dir)).read(
        jobs.REPAIR_REPORT
    )


def catalog_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog and return a change log of all affected rows."""
    store = create_temp_store(spark, data_dir)
    before, after = store.latest(), dedupe(store)
    published = jobs.publish_changes(
        Store.temporary(spark), *without_shared_files(before, after)
    )
    table_names = (table.name for table in COMPARED_TABLES)
    return change_log(
        {name: published.read(jobs.changes_table(name)) for name in table_names}
    )
