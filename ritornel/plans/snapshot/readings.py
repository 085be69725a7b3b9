"""The popularity snapshot: one reading per link row, valid payload and measure of its service.

``payloads`` is always the output of ``read_popularity_payloads``. A failed payload is skipped
without affecting the others, and multiple readings per day are allowed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    localtimestamp,
    when,
)

from ritornel.catalog import Catalog
from ritornel.operators.frames import quarantine_failures
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import assign_ids, rank_in_groups
from ritornel.schemas import TRACK_KEY
from ritornel.services import MEASURES, SERVICE_NAMES
from ritornel.sources.payloads import UNKNOWN_SERVICE

NO_PAYLOAD = "no_payload"

_ID_COLUMN = "popularity_measure_id"


def match_payloads(links: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payloads to links on the track key, including duplicate and orphaned links."""
    return skew_join(payloads, links, TRACK_KEY)


def unpivot_measures(matched_payloads: DataFrame) -> DataFrame:
    """Unpivot each payload to one row per measure of its service, dated by the fetch time."""
    stack_args = ", ".join(
        f"{measure.source_id}, {measure.type_id}L, {measure.type_name}"
        for measure in MEASURES
    )
    unpivoted = matched_payloads.selectExpr(
        "source_id",
        "recording_id",
        "fetched_at AS date",
        f"stack({len(MEASURES)}, {stack_args}) AS (measured_by, pop_measure_type_id, value)",
    )
    return unpivoted.filter("source_id = measured_by").drop("source_id", "measured_by")


def append_measures(catalog: Catalog, readings: DataFrame) -> Catalog:
    """Append readings with new IDs. A missing ``date`` column defaults to the current timestamp."""
    if "date" not in readings.columns:
        readings = readings.withColumn("date", localtimestamp())
    catalog = catalog.with_last_ids(_ID_COLUMN)
    readings_with_ids, last_id = assign_ids(
        readings, _ID_COLUMN, catalog.last_ids[_ID_COLUMN]
    )
    return catalog.append(popularity_measure=readings_with_ids).issued(
        popularity_measure_id=last_id
    )


def popularity_snapshot(catalog: Catalog, payloads: DataFrame) -> Catalog:
    """Append the readings from valid payloads to the catalog."""
    valid_payloads, _ = quarantine_failures(payloads)
    readings = unpivot_measures(
        match_payloads(catalog.recording_source, valid_payloads)
    )
    return append_measures(catalog, readings)


def failed_links(links: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join each link to every failed payload for its track, even if a retry succeeded."""
    matched = match_payloads(links, payloads.filter(col("reason") != UNKNOWN_SERVICE))
    return matched.select("recording_id", *TRACK_KEY, "payload_id", "reason", "body")


def unanswered_links(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the links that reference an unknown service or a track with no response."""
    is_known_service = col("source_id").isin(*SERVICE_NAMES)
    fetched_tracks = responses.filter(is_known_service).select(*TRACK_KEY).distinct()
    reason = when(is_known_service, NO_PAYLOAD).otherwise(UNKNOWN_SERVICE)
    return skew_join(links, fetched_tracks, TRACK_KEY, "anti").withColumn(
        "reason", reason
    )


def linked_tracks(links: DataFrame) -> DataFrame:
    """Return the distinct linked tracks on known services, each with its ``num_links``."""
    known_service_links = links.filter(col("source_id").isin(*SERVICE_NAMES))
    return known_service_links.groupBy(*TRACK_KEY).agg(count("*").alias("num_links"))


def fetch_work_list(links: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rank each service's distinct linked tracks by fetch priority.

    Tracks that never had a valid response come first, then those with the oldest last valid
    response, so that a run cut short by a rate limit skips only the freshest tracks.
    """
    last_read_at = expr("max(if(reason IS NULL, fetched_at, NULL))").alias(
        "last_read_at"
    )
    tracks = linked_tracks(links).join(
        payloads.groupBy(*TRACK_KEY).agg(last_read_at), TRACK_KEY, "left"
    )
    order_by = [asc_nulls_first("last_read_at"), "source_song_id"]
    return rank_in_groups(tracks, ["source_id"], order_by, "position").drop(
        "group_size"
    )
