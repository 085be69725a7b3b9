"""Composer backfill queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.backfill import composers, jobs
from ritornel.plans.backfill.documents import render_documents
from ritornel.sources.catalog_store import open_catalog, create_temp_store
from ritornel.sources.searches import SEARCH_FEED
from ritornel.sources.store import Store


def backfill_composers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing composers in a temporary store and return the outcome per song."""
    searches = SEARCH_FEED.read(spark, data_dir)
    return jobs.song_outcomes(
        jobs.backfill_composers(create_temp_store(spark, data_dir), searches)
    )


def backfill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs a backfill would search for, fill and flag as ambiguous."""
    searches = SEARCH_FEED.read_responses(spark, data_dir)
    consensus = composers.composer_consensus(open_catalog(spark, data_dir), searches)
    return composers.backfill_metrics(consensus)


def build_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track searches a backfill needs and whether each has a successful response."""
    searches = SEARCH_FEED.read_responses(spark, data_dir)
    return composers.search_work_list(open_catalog(spark, data_dir), searches)


def song_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every song as a nested document and render the stored documents as text."""
    version = jobs.export_song_documents(
        Store.temporary(spark), open_catalog(spark, data_dir)
    )
    return render_documents(version.read(jobs.SONG_DOCUMENTS))


def song_document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every song in pages of up to 100 recordings and render the stored pages as text."""
    version = jobs.export_song_pages(
        Store.temporary(spark), open_catalog(spark, data_dir)
    )
    return render_documents(version.read(jobs.SONG_PAGES))
