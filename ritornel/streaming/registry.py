"""Maintain the registry of every track seen on any service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    max_by,
    struct,
    transform,
    when,
)

from ritornel.functions.json_bodies import parse_body
from ritornel.operators.frames import quarantine_failures
from ritornel.plans.ingest.staging import has_track_id
from ritornel.schemas import TRACK_KEY
from ritornel.sources.crawl import BODY_SCHEMAS, with_failure_reason
from ritornel.sources.ledger import Ledger
from ritornel.sources.store import Append, Store, Version
from ritornel.streaming.runner import run_stream
from ritornel.streaming.running import RunningAggregateTable

TRACK_REGISTRY = "track_registry"
REGISTRY_REJECTS = "registry_rejected_responses"
REGISTRY_LEDGER = Ledger("registry_response_ids", "response_id")

# Track ID and title field names for each response kind that contains tracks.
_TRACK_FIELDS = {
    "chart_track": ("id", "title"),
    "playlist_track": ("id", "name"),
    "tag_page": ("mbid", "name"),
    "list_track": ("id", "name"),
}


def _extract_tracks(kind: str) -> Column:
    id_field, title_field = _TRACK_FIELDS[kind]
    body = parse_body(col("body"), BODY_SCHEMAS[kind])
    entries = body["tracks"]["track"] if kind == "tag_page" else array(body)

    def to_track(entry: Column) -> Column:
        return struct(
            entry[id_field].alias("source_song_id"), entry[title_field].alias("title")
        )

    return when(
        col("reason").isNull() & (col("kind") == kind), transform(entries, to_track)
    )


def parse_response_tracks(crawl: DataFrame) -> DataFrame:
    """Parse each response's ``tracks``. Failed responses get a ``reason`` and keep the raw body."""
    return with_failure_reason(crawl).withColumns(
        {
            "tracks": coalesce(*map(_extract_tracks, _TRACK_FIELDS)),
            "body": expr("nvl2(reason, body, NULL)"),
        }
    )


def _explode_track_observations(responses: DataFrame) -> DataFrame:
    return (
        responses.selectExpr("*", "posexplode(tracks) AS (place, track)")
        .selectExpr(
            "source_id",
            "track.*",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "1L AS num_sightings",
            "struct(fetched_at, response_id, place) AS title_from",
        )
        .filter(has_track_id())
    )


def _merge_registry_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*TRACK_KEY).agg(
        max_by("title", "title_from").alias("title"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("num_sightings").alias("num_sightings"),
        F.max("title_from").alias("title_from"),
    )


REGISTRY_TABLE = RunningAggregateTable(TRACK_REGISTRY, _merge_registry_entries)


def stream_track_registry(
    store: Store, crawl: DataFrame, interval: str | None = None
) -> Version:
    """Maintain each track's latest title, first and last seen times, and observation count.

    Each row records the response its title came from, so an older response that arrives late
    never overwrites it. Read the result through ``REGISTRY_TABLE``.
    """

    def apply_batch(version: Version, batch: DataFrame) -> Version:
        responses = REGISTRY_LEDGER.unseen(version, batch.distinct())
        valid, rejected = quarantine_failures(responses)
        upsert = REGISTRY_TABLE.upsert(version, _explode_track_observations(valid))
        writes = {
            **REGISTRY_LEDGER.record(responses),
            **upsert.writes,
            REGISTRY_REJECTS: Append(rejected.drop("tracks")),
        }
        return version.publish(TRACK_REGISTRY, writes, **upsert.notes)

    return run_stream(
        store, TRACK_REGISTRY, parse_response_tracks(crawl), apply_batch, interval
    )
