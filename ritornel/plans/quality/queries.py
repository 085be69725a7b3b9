"""Entry points for running the data quality audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.quality import coverage, jobs, links
from ritornel.sources.catalog_store import open_catalog
from ritornel.sources.store import Store


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the audit to a temporary store and return the counts per foreign key."""
    version = jobs.audit_catalog(Store.temporary(spark), open_catalog(spark, data_dir))
    return version.read(jobs.INTEGRITY_AUDIT)


def link_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether recordings have multiple or shared track ids on each service."""
    return links.link_ambiguity(open_catalog(spark, data_dir).recording_source)


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title overlap for each pair of services."""
    return links.service_overlap(open_catalog(spark, data_dir))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the linked recordings present in and missing from each daily snapshot."""
    return coverage.snapshot_coverage(open_catalog(spark, data_dir))
