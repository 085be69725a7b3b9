"""Selection of the tracks to load from each service's charts, playlists and pages.

The ``*_to_load`` functions return one staged track per recording to create, with a rejection
``reason`` on invalid rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from ritornel.functions.json_bodies import is_valid_body
from ritornel.functions.text import contains_ignore_case
from ritornel.operators.frames import union_all
from ritornel.operators.joins import skew_join
from ritornel.plans.ingest import staging
from ritornel.plans.ingest.staging import NO_ARTIST, NO_RESPONSE, NO_TRACK_ID
from ritornel.sources.crawl import get_latest_responses

# Generate a tag's page numbers in batches of this size to bound the array size per row.
_PAGE_BATCH_SIZE = 4096


def find_playlists(crawl: DataFrame, keyword: str) -> DataFrame:
    """Return playlists whose name contains ``keyword`` (ignoring case) and their index position."""
    offset = coalesce(col("body.offset").try_cast("bigint"), lit(0)).alias("offset")
    return (
        get_latest_responses(crawl, "playlist_index")
        .select("request_key", offset, posexplode("body.items").alias("place", "item"))
        .filter(contains_ignore_case(col("item.name"), keyword))
        .selectExpr(
            "request_key", "offset + place + 1 AS position", "item.uri", "item.name"
        )
    )


def _explode_listed_ids(
    responses: DataFrame, ids_path: str, parent_column: str = "request_key"
) -> DataFrame:
    """Explode an id array into ``request_key`` rows, parent as ``listed_by``, dropping nulls."""
    exploded = responses.select(explode(ids_path).alias("id"), parent_column)
    return exploded.toDF("request_key", "listed_by").dropna()


def expand_albums(album_ids: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return the track ids of the given albums, repeated for each occurrence of an album."""
    albums = skew_join(album_ids, get_latest_responses(crawl, "album"), "request_key")
    return _explode_listed_ids(albums, "body.tracks.data.id", "listed_by")


def charted_track_ids(crawl: DataFrame) -> DataFrame:
    """Return the ids of charted tracks and of tracks on charted albums, keeping duplicates."""
    charts = get_latest_responses(crawl, "chart")
    album_track_ids = expand_albums(
        _explode_listed_ids(charts, "body.albums.data.id"), crawl
    )
    return _explode_listed_ids(charts, "body.tracks.data.id").unionByName(
        album_track_ids
    )


def playlist_track_ids(crawl: DataFrame) -> DataFrame:
    """Return the distinct track ids across all playlist pages."""
    track_ids = _explode_listed_ids(
        get_latest_responses(crawl, "playlist_page"), "body.items.track.id"
    )
    return track_ids.select("request_key").distinct()


def _next_page_requests(crawl: DataFrame, kind: str) -> DataFrame:
    """Return the request keys in the ``next`` pagination links."""
    next_pages = get_latest_responses(crawl, kind).selectExpr(
        "body.next AS request_key"
    )
    return next_pages.filter("request_key != ''")


def _expected_tag_pages(crawl: DataFrame) -> DataFrame:
    """Generate a request key for every page of each tag, up to its highest reported page count."""
    total_pages = F.max(col("body.tracks.`@attr`.totalPages").try_cast("int")).cast(
        "long"
    )
    page_batch_expr = f"sequence(first, least(first + {_PAGE_BATCH_SIZE - 1}, total))"
    return (
        get_latest_responses(crawl, "tag_page")
        .groupBy(regexp_replace("request_key", r"@[^@]*\z", "").alias("tag"))
        .agg(total_pages.alias("total"))
        .filter("total > 0")
        .selectExpr("*", f"explode(sequence(1L, total, {_PAGE_BATCH_SIZE})) AS first")
        .repartition("tag", "first")
        .selectExpr("tag", f"explode({page_batch_expr}) AS page")
        .selectExpr("concat(tag, '@', page) AS request_key")
    )


def missing_requests(crawl: DataFrame) -> DataFrame:
    """Return referenced albums, tracks and pages with no valid response, attempted or not."""
    keys_by_kind = {
        "album": _explode_listed_ids(
            get_latest_responses(crawl, "chart"), "body.albums.data.id"
        ),
        "chart_track": charted_track_ids(crawl),
        "playlist_track": playlist_track_ids(crawl),
        "playlist_index": _next_page_requests(crawl, "playlist_index"),
        "playlist_page": _next_page_requests(crawl, "playlist_page"),
        "tag_page": _expected_tag_pages(crawl),
    }
    expected = union_all(
        keys.withColumn("kind", lit(kind)) for kind, keys in keys_by_kind.items()
    )
    responses_by_request = crawl.filter(col("kind").isin(*keys_by_kind)).groupBy(
        "kind", "request_key"
    )
    attempted = responses_by_request.agg(
        bool_or(is_valid_body(col("body"))).alias("usable")
    )
    return (
        expected.select("kind", "request_key")
        .distinct()
        .join(attempted, ["kind", "request_key"], "left")
        .filter("usable IS NOT TRUE")
        .selectExpr(
            "kind", "request_key", "nvl2(usable, 'failed', 'never_fetched') AS status"
        )
    )


def _join_track_details(track_ids: DataFrame, tracks: DataFrame) -> DataFrame:
    """Left join listed ids to their fetched tracks, setting a ``reason`` on invalid rows."""
    reason = (
        when(col("kind").isNull(), NO_RESPONSE)
        .when(~col("source_song_id").eqNullSafe(col("request_key")), NO_TRACK_ID)
        .when(staging.has_no_artist(), NO_ARTIST)
    )
    return skew_join(track_ids, tracks, "request_key", "left").withColumn(
        "reason", reason
    )


def chart_tracks_to_load(crawl: DataFrame) -> DataFrame:
    """Return one track per chart appearance, whether listed directly or through an album."""
    return _join_track_details(charted_track_ids(crawl), staging.chart_tracks(crawl))


def playlist_tracks_to_load(crawl: DataFrame) -> DataFrame:
    """Return one track per distinct id across all playlists."""
    return _join_track_details(
        playlist_track_ids(crawl), staging.playlist_tracks(crawl)
    )


def tag_tracks_to_load(crawl: DataFrame) -> DataFrame:
    """Return one track per page entry. Entries without an id are common and silently dropped."""
    tracks_with_id = staging.tag_tracks(crawl).filter(staging.has_track_id())
    return tracks_with_id.withColumn("reason", when(staging.has_no_artist(), NO_ARTIST))


def list_tracks_to_load(crawl: DataFrame) -> DataFrame:
    """Return one track per list position. Tracks without an artist are accepted."""
    reason = when(col("source_song_id").isNull(), NO_TRACK_ID)
    return staging.list_tracks(crawl).withColumn("reason", reason)
