"""Entry points that run the routines on a data directory. Any writes go to a temporary store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ritornel.operators.joins import skew_join, with_child_counts
from ritornel.plans.backfill.composers import FILLED
from ritornel.plans.backfill.jobs import BACKFILL_OUTCOMES
from ritornel.plans.reports.charts import RANK_COLUMN
from ritornel.plans.routines import cleaned, jobs, refresh
from ritornel.plans.routines.maintenance import maintain_catalog
from ritornel.schemas import TRACK_KEY
from ritornel.sources.catalog_store import open_catalog, read_catalog, create_temp_store
from ritornel.sources.crawl import read_crawl
from ritornel.sources.searches import SEARCH_FEED
from ritornel.sources.store import Store


def rebuild_catalog_from_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated catalog from the crawl alone and summarize each song's source tracks."""
    crawl = read_crawl(spark, data_dir)
    version, titles = jobs.rebuild_catalog(Store.temporary(spark), crawl)
    catalog = read_catalog(version)
    track_stats = titles.groupBy("song_id").agg(
        F.min("title").alias("least_title"), count("*").alias("num_tracks")
    )
    link_stats = (
        skew_join(catalog.recording_source, catalog.recording, "recording_id")
        .groupBy("song_id")
        .agg(
            count_distinct(*TRACK_KEY).alias("num_track_ids"),
            count_distinct("source_id").alias("num_services"),
        )
    )
    credit_stats = (
        skew_join(catalog.recording_performer, catalog.recording, "recording_id")
        .groupBy("song_id")
        .agg(
            count_distinct("performer_id").alias("num_performers"),
            count_distinct("recording_id").alias("num_recordings"),
        )
    )
    songs = catalog.song.selectExpr(
        "song_id", "composer_id IS NOT NULL AS has_composer"
    )
    summary = (
        track_stats.join(link_stats, "song_id")
        .join(songs, "song_id")
        .join(credit_stats, "song_id")
    )
    return summary.drop("song_id")


def catalog_maintenance_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the maintenance cycle and return each song's recording, link and reading counts."""
    searches = SEARCH_FEED.read(spark, data_dir)
    version = maintain_catalog(create_temp_store(spark, data_dir), searches)
    catalog = read_catalog(version)
    recordings = with_child_counts(
        catalog.recording,
        "recording_id",
        num_links=catalog.recording_source,
        num_readings=catalog.popularity_measure,
    )
    totals = recordings.groupBy("song_id").agg(
        count("*").alias("num_recordings"),
        F.sum("num_links").alias("num_links"),
        F.sum("num_readings").alias("num_readings"),
    )
    return (
        skew_join(catalog.song, catalog.composer, "composer_id", "left")
        .join(
            version.read(BACKFILL_OUTCOMES).select("song_id", "status"),
            "song_id",
            "left",
        )
        .selectExpr(
            "song_id",
            "title",
            "composer_name",
            f"status <=> '{FILLED}' AS was_backfilled",
        )
        .join(totals, "song_id", "left")
        .fillna(0, ["num_recordings", "num_links", "num_readings"])
    )


def refresh_catalog_and_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, merge, backfill, snapshot and report, then return each song's lineage and counts."""
    result = refresh.refresh_catalog(
        create_temp_store(spark, data_dir), Store.temporary(spark), data_dir
    )
    return refresh.refreshed_songs(result)


def nightly_refresh_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed popularity payloads and return the updated top ten for each measure."""
    version = jobs.nightly_refresh(create_temp_store(spark, data_dir), data_dir)
    return version.read(jobs.LATEST_CHART).select(
        "measure_type",
        RANK_COLUMN,
        "pop_date",
        "service_name",
        "recording_id",
        "title",
        "composer_name",
        "performers",
        "value",
    )


def cleaned_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten composers and performers per measure after deduplication."""
    return cleaned.cleaned_leaderboards(open_catalog(spark, data_dir))


def cleaned_composer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each composer's popularity change per measure after deduplication."""
    return cleaned.cleaned_composer_changes(open_catalog(spark, data_dir))
