"""Normalization of each service's track metadata to a common schema, the *staged track*.

A staged track has the ``kind`` and ``request_key`` of its source response, followed by
``source_id``, ``source_song_id``, ``title``, ``composer_name``, ``performers`` (in credit order),
``recorded_date`` and ``date_precision``. Validation sets a ``reason`` if it cannot be loaded.
Names are never trimmed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, size, when

from ritornel.functions.credits import (
    artist_names,
    assign_roles,
    expand_artists,
    split_credits,
)
from ritornel.functions.dates import parse_release_date
from ritornel.operators.frames import union_all
from ritornel.sources.crawl import get_latest_responses

NO_RESPONSE = "no_response"
NO_TRACK_ID = "no_track_id"
NO_ARTIST = "no_artist"


def _to_staged_tracks(
    responses: DataFrame,
    track_id_path: str,
    title_path: str,
    performers: Column,
    composer_name: Column | None = None,
    recorded_date: Column | None = None,
    date_precision: Column | None = None,
) -> DataFrame:
    staged = responses.select(
        "kind",
        "request_key",
        "source_id",
        col(track_id_path).alias("source_song_id"),
        col(title_path).alias("title"),
        lit(composer_name).cast("string").alias("composer_name"),
        performers.alias("performers"),
        lit(recorded_date).cast("date").alias("recorded_date"),
        lit(date_precision).cast("string").alias("date_precision"),
    )
    return staged.withColumn(
        "date_precision", expr("nvl2(recorded_date, date_precision, NULL)")
    )


def chart_tracks(crawl: DataFrame) -> DataFrame:
    """Stage the chart service's tracks, splitting its single artist field into performers."""
    return _to_staged_tracks(
        get_latest_responses(crawl, "chart_track"),
        "body.id",
        "body.title",
        split_credits(col("body.artist.name")),
        recorded_date=parse_release_date(col("body.release_date")),
    )


def playlist_tracks(crawl: DataFrame) -> DataFrame:
    """Stage the playlist service's tracks. Only this service provides a composer, listed first."""
    names = expand_artists(artist_names(col("body.artists")))
    composer, performers = assign_roles(col("names"))
    precision = col("body.album.release_date_precision")
    return _to_staged_tracks(
        get_latest_responses(crawl, "playlist_track").withColumn("names", names),
        "body.id",
        "body.name",
        performers,
        composer_name=composer,
        recorded_date=parse_release_date(col("body.album.release_date"), precision),
        date_precision=precision,
    )


def tag_tracks(crawl: DataFrame) -> DataFrame:
    """Stage the tag service's page entries, with no date and a single unsplit performer."""
    pages = get_latest_responses(crawl, "tag_page")
    entries = pages.withColumn("entry", explode("body.tracks.track"))
    return _to_staged_tracks(
        entries, "entry.mbid", "entry.name", artist_names(array("entry.artist"))
    )


def list_tracks(crawl: DataFrame) -> DataFrame:
    """Stage the list service's tracks, one per list position, with all artists as performers."""
    return _to_staged_tracks(
        get_latest_responses(crawl, "list_track"),
        "body.id",
        "body.name",
        artist_names(col("body.artists")),
        recorded_date=parse_release_date(col("body.album.release_date")),
    )


def has_track_id() -> Column:
    """Check whether a track has a non-empty ``source_song_id``."""
    return expr("coalesce(source_song_id, '') != ''")


def has_no_artist() -> Column:
    """Check whether a staged track has no performers."""
    return size("performers") == 0


def stage_all_tracks(crawl: DataFrame) -> DataFrame:
    """Stage and validate the tracks of all four services, including those not in any listing."""
    readers = (chart_tracks, playlist_tracks, tag_tracks, list_tracks)
    reason = when(~has_track_id(), NO_TRACK_ID).when(has_no_artist(), NO_ARTIST)
    return union_all(read(crawl) for read in readers).withColumn("reason", reason)
