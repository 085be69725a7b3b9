"""Ingest queries on a data directory. Loaders write to a temporary store and return the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    get,
    sort_array,
    when,
)

from ritornel.catalog import Catalog
from ritornel.operators.joins import skew_join
from ritornel.plans.ingest import jobs, listings
from ritornel.plans.reports.details import performer_names
from ritornel.schemas import TRACK_KEY
from ritornel.services import CHART_SERVICE, LIST_SERVICE, PLAYLIST_SERVICE, TAG_SERVICE
from ritornel.sources.catalog_store import create_temp_store, read_written_catalog
from ritornel.sources.crawl import read_crawl
from ritornel.sources.store import Store

_LOADED_COLUMNS = ["recording_id", "source_song_id", "title"]


def _ingest(spark: SparkSession, data_dir: str, source_id: int) -> Catalog:
    store = create_temp_store(spark, data_dir)
    return read_written_catalog(
        jobs.ingest_service(store, read_crawl(spark, data_dir), source_id)
    )


def _linked_recordings(inserted: Catalog) -> DataFrame:
    return inserted.recording.join(inserted.song, "song_id").join(
        inserted.recording_source, "recording_id"
    )


def _recordings_with_performers(inserted: Catalog) -> DataFrame:
    return _linked_recordings(inserted).join(
        performer_names(inserted), "recording_id", "left"
    )


def _joined(names_column: str) -> Column:
    return concat_ws("|", names_column).alias("performers")


def ingest_chart_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart service's tracks and return each new recording with its reused performers."""
    inserted = _ingest(spark, data_dir, CHART_SERVICE)
    reused_id = when(col("performer_name").isNull(), col("performer_id"))
    performer_stats = (
        skew_join(
            inserted.recording_performer, inserted.performer, "performer_id", "left"
        )
        .groupBy("recording_id")
        .agg(
            count("*").alias("num_performers"),
            concat_ws(",", sort_array(collect_list(reused_id))).alias(
                "reused_performer_ids"
            ),
        )
    )
    return (
        _linked_recordings(inserted)
        .select(*_LOADED_COLUMNS, "recorded_date")
        .join(performer_stats, "recording_id")
    )


def ingest_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the playlist service's tracks and return new recordings with composer and performers."""
    inserted = _ingest(spark, data_dir, PLAYLIST_SERVICE)
    return skew_join(
        _recordings_with_performers(inserted), inserted.composer, "composer_id", "left"
    ).select(
        *_LOADED_COLUMNS,
        "composer_name",
        _joined("performer_names"),
        "recorded_date",
        "date_precision",
    )


def ingest_tag_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tag service's tracks and return each new recording with its single performer."""
    recordings = _recordings_with_performers(_ingest(spark, data_dir, TAG_SERVICE))
    return recordings.select(
        *_LOADED_COLUMNS, get("performer_names", 0).alias("performer_name")
    )


def ingest_list_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the list service's tracks and return each new recording with its performers."""
    recordings = _recordings_with_performers(_ingest(spark, data_dir, LIST_SERVICE))
    return recordings.select(
        *_LOADED_COLUMNS, _joined("performer_names"), "recorded_date"
    )


def upsert_crawled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new tracks from all services and report whether each id was known or inserted."""
    store = create_temp_store(spark, data_dir)
    version, tracks = jobs.upsert_tracks(store, read_crawl(spark, data_dir))
    return tracks.join(
        version.written("recording_source"), TRACK_KEY, "left"
    ).selectExpr(
        *TRACK_KEY,
        "num_staged",
        "nvl2(known_recording_id, 'known', 'inserted') AS action",
        "known_recording_id",
        "coalesce(known_recording_id, recording_id) AS recording_id",
    )


def resolve_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each spelling of a crawled name to an existing or new performer."""
    store = create_temp_store(spark, data_dir)
    return jobs.resolve_crawled_performers(store, read_crawl(spark, data_dir)).rows


def resolve_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each crawled track with a known title to an existing or new recording."""
    store = create_temp_store(spark, data_dir)
    return jobs.resolve_crawled_recordings(store, read_crawl(spark, data_dir)).rows


def stage_all_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table for all four services and read it back."""
    version = jobs.stage_tracks(Store.temporary(spark), read_crawl(spark, data_dir))
    staged = version.read(jobs.STAGED_TRACKS)
    return staged.select(
        *TRACK_KEY, "title", "composer_name", _joined("performers"), "recorded_date"
    )


def validate_crawl_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the crawl and report whether each request has a valid response."""
    version = jobs.validate_crawl(Store.temporary(spark), read_crawl(spark, data_dir))
    return version.read(jobs.REQUEST_STATUSES)


def missing_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referenced albums, tracks and pages that still need to be fetched."""
    return listings.missing_requests(read_crawl(spark, data_dir))


def find_genre_playlists(
    spark: SparkSession, data_dir: str, word: str = "classical"
) -> DataFrame:
    """Return the playlists to crawl for a genre: those whose name contains ``word``."""
    return listings.find_playlists(read_crawl(spark, data_dir), word)
