"""Crawl ingestion jobs. Each job publishes all of its tables atomically."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from ritornel.catalog import Catalog
from ritornel.operators.frames import quarantine_failures, union_all
from ritornel.operators.ranking import assign_ids
from ritornel.plans.bootstrap.seeds import register_sources
from ritornel.plans.ingest import listings, resolving, staging, validation
from ritornel.plans.ingest.loading import TRACK_NO, load_tracks, with_last_ids
from ritornel.services import CHART_SERVICE, LIST_SERVICE, PLAYLIST_SERVICE, TAG_SERVICE
from ritornel.session import run_concurrently
from ritornel.sources.catalog_store import read_catalog, write_catalog
from ritornel.sources.crawl import get_failed_responses, get_unknown_kind_rejects
from ritornel.sources.scratch import materialize
from ritornel.sources.store import Append, Replace, Store, Version, Write

STAGED_TRACKS = "staged_tracks"
REJECTED_TRACKS = "rejected_tracks"
REJECTED_RESPONSES = "rejected_responses"
REQUEST_STATUSES = "request_statuses"
REQUESTS_TO_REFETCH = "requests_to_refetch"
REJECTED_LINES = "rejected_lines"

TRACKS_TO_LOAD: dict[int, Callable[[DataFrame], DataFrame]] = {
    CHART_SERVICE: listings.chart_tracks_to_load,
    PLAYLIST_SERVICE: listings.playlist_tracks_to_load,
    TAG_SERVICE: listings.tag_tracks_to_load,
    LIST_SERVICE: listings.list_tracks_to_load,
}


class ResolutionResult(NamedTuple):
    """A published version and the lookup result for each name or track."""

    version: Version
    rows: DataFrame


def validate_tracks(
    crawl: DataFrame, tracks: DataFrame
) -> tuple[DataFrame, dict[str, Write]]:
    """Return the valid tracks, and a write that quarantines invalid tracks and unknown kinds."""
    valid_tracks, invalid_tracks = quarantine_failures(tracks)
    rejects = union_all(
        [invalid_tracks.drop(TRACK_NO), get_unknown_kind_rejects(crawl)]
    )
    return valid_tracks, {REJECTED_TRACKS: Append(rejects)}


def ingest_service(store: Store, crawl: DataFrame, source_id: int) -> Version:
    """Append all tracks listed by one service, including those already in the catalog."""
    version = store.latest()

    def read_tracks() -> tuple[DataFrame, int]:
        listed_tracks = TRACKS_TO_LOAD[source_id](crawl)
        return assign_ids(
            listed_tracks.withColumn("source_id", lit(source_id).cast("long")), TRACK_NO
        )

    def prepare_catalog() -> Catalog:
        return with_last_ids(register_sources(read_catalog(version), [source_id]))

    catalog, (numbered, last_track_no) = run_concurrently(
        store.spark, prepare_catalog, read_tracks
    )
    tracks, reject_writes = validate_tracks(crawl, numbered)
    catalog = load_tracks(
        catalog, tracks, last_track_no, reuse_performers=source_id == CHART_SERVICE
    )
    return write_catalog(version, "ingest", catalog, reject_writes)


def upsert_tracks(store: Store, crawl: DataFrame) -> ResolutionResult:
    """Insert only tracks whose service id is not in the catalog, so a crawl is safe to reload."""
    version = store.latest()
    catalog = register_sources(read_catalog(version))
    tracks, reject_writes = validate_tracks(
        crawl, materialize(staging.stage_all_tracks(crawl))
    )
    resolved, last_track_no = assign_ids(
        resolving.resolve_tracks(catalog, tracks), TRACK_NO
    )
    catalog = load_tracks(
        catalog, resolved.filter("known_recording_id IS NULL"), last_track_no
    )
    return ResolutionResult(
        write_catalog(version, "upsert", catalog, reject_writes),
        resolved.drop(TRACK_NO),
    )


def resolve_crawled_performers(store: Store, crawl: DataFrame) -> ResolutionResult:
    """Insert one performer for each crawled name that is not in the catalog."""
    version = store.latest()
    tracks, _ = quarantine_failures(staging.stage_all_tracks(crawl))
    names = tracks.select(explode("performers").alias("performer_name"))
    catalog, resolved = resolving.resolve_performers(read_catalog(version), names)
    return ResolutionResult(
        write_catalog(version, "resolve_performers", catalog), resolved
    )


def resolve_crawled_recordings(store: Store, crawl: DataFrame) -> ResolutionResult:
    """Insert the crawl's new recordings of songs that are already in the catalog."""
    version = store.latest()
    catalog = read_catalog(version)
    tracks, _ = quarantine_failures(staging.stage_all_tracks(crawl))
    matched_tracks = resolving.with_known_songs(catalog, tracks)
    catalog, resolved = resolving.resolve_recordings(catalog, matched_tracks)
    return ResolutionResult(
        write_catalog(version, "resolve_recordings", catalog), resolved
    )


def stage_tracks(store: Store, crawl: DataFrame) -> Version:
    """Overwrite the staging table with all services' tracks, without loading the catalog."""
    version = store.latest()
    tracks, reject_writes = validate_tracks(
        crawl, materialize(staging.stage_all_tracks(crawl))
    )
    return version.publish(
        "stage_tracks", {STAGED_TRACKS: Replace(tracks), **reject_writes}
    )


def validate_crawl(store: Store, crawl: DataFrame) -> Version:
    """Publish the request statuses, the rejected responses and the requests to retry."""
    version = store.latest()
    responses = materialize(validation.classify_responses(crawl))
    statuses = validation.request_statuses(responses)
    failed_requests = statuses.filter("status = 'failed'").select("kind", "request_key")
    writes = {
        REQUEST_STATUSES: Replace(statuses),
        REJECTED_RESPONSES: Replace(quarantine_failures(responses)[1]),
        REQUESTS_TO_REFETCH: Replace(failed_requests),
    }
    return version.publish("validate_crawl", writes)


def import_crawl_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Publish JSON lines as one typed ``crawl_<kind>`` table per kind, quarantining invalid lines.

    Returns the ``line_counts`` of the published tables.
    """
    parsed_by_kind = validation.parse_lines_by_kind(lines)
    writes = {f"crawl_{kind}": Replace(df) for kind, df in parsed_by_kind.items()}
    writes[REJECTED_LINES] = Replace(get_failed_responses(lines))
    version = store.latest().publish("import_crawl_lines", writes)
    published_by_kind = {kind: version.read(f"crawl_{kind}") for kind in parsed_by_kind}
    return validation.line_counts(published_by_kind, version.read(REJECTED_LINES))
