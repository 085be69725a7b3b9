"""Idempotent jobs that append readings and maintain the derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ritornel.catalog import Catalog
from ritornel.operators.frames import quarantine_failures, union_all
from ritornel.plans.snapshot import daily, readings
from ritornel.schemas import POPULARITY_MEASURE, SERIES_KEY, TRACK_KEY
from ritornel.session import run_concurrently
from ritornel.sources.catalog_store import read_catalog, write_catalog
from ritornel.sources.ledger import (
    FileLedger,
    Ledger,
    distinct_days,
    build_bad_line_writes,
)
from ritornel.sources.payloads import PAYLOAD_FEED, read_popularity_payloads
from ritornel.sources.scratch import materialize
from ritornel.sources.store import (
    Append,
    Replace,
    ReplacePartitions,
    Store,
    Version,
    Write,
)

FAILED_LINKS = "failed_links"
ANSWERED_TRACKS = "answered_tracks"
UNANSWERED_LINKS = "unanswered_links"
REJECTED_PAYLOADS = "rejected_payloads"
BAD_PAYLOAD_LINES = "bad_payload_lines"
SNAPSHOT_FAILURES = "snapshot_failures"
DAILY_READINGS = "daily_readings"

# Shared by the batch and the streaming snapshot, so that either can take over from the other.
SNAPSHOT_LEDGER = Ledger("snapshot_payload_ids", "payload_id")

SNAPSHOT_FILES = FileLedger("snapshot_files", PAYLOAD_FEED)

_DAILY_WATERMARK_KEY = "daily_readings_up_to"


def apply_payloads(
    version: Version, raw_payloads: DataFrame
) -> tuple[Catalog, dict[str, Write]]:
    """Append readings from unprocessed payloads and return the catalog and side-table writes."""
    parsed = read_popularity_payloads(PAYLOAD_FEED.responses(raw_payloads))
    catalog, new_payloads, bad_line_writes = run_concurrently(
        version.store.spark,
        lambda: read_catalog(version).with_last_ids("popularity_measure_id"),
        lambda: SNAPSHOT_LEDGER.unseen(version, parsed),
        lambda: build_bad_line_writes(version, BAD_PAYLOAD_LINES, raw_payloads),
    )
    side_writes = {
        **bad_line_writes,
        **SNAPSHOT_LEDGER.record(new_payloads),
        REJECTED_PAYLOADS: Append(quarantine_failures(new_payloads)[1]),
        FAILED_LINKS: Append(
            readings.failed_links(catalog.recording_source, new_payloads)
        ),
    }
    return readings.popularity_snapshot(catalog, new_payloads), side_writes


def take_snapshot(store: Store, landing: str) -> Version:
    """Append readings from newly landed payloads and record the links that never got a response.

    Only new files are read, and tracks with a response so far are kept in a table, so the cost of
    a run does not grow with the history in the landing directory.
    """
    version = store.latest()
    raw_payloads, file_ledger_writes = SNAPSHOT_FILES.unread(version, landing)
    catalog, side_writes = apply_payloads(version, raw_payloads)
    new_tracks = PAYLOAD_FEED.responses(raw_payloads).select(*TRACK_KEY).distinct()
    fetched_tracks = version.union_stored(ANSWERED_TRACKS, new_tracks)
    if ANSWERED_TRACKS in version.tables:
        new_tracks = new_tracks.join(version.read(ANSWERED_TRACKS), TRACK_KEY, "anti")
    side_writes |= {
        **file_ledger_writes,
        ANSWERED_TRACKS: Append(new_tracks),
        UNANSWERED_LINKS: Replace(
            readings.unanswered_links(catalog.recording_source, fetched_tracks)
        ),
    }
    return write_catalog(version, "snapshot", catalog, side_writes)


def snapshot_outcomes(version: Version) -> DataFrame:
    """Return the readings and rejects from all of the store's snapshots, labeled by ``outcome``.

    The outcome is ``reading`` for each reading in the store's own directories, and the rejection
    reason for each quarantined payload or line.
    """
    reading_cols = [*SERIES_KEY, "date", "value"]
    outcome_dfs = [
        version.read(REJECTED_PAYLOADS).selectExpr("reason AS outcome", "payload_id"),
        version.read(POPULARITY_MEASURE.name).selectExpr(
            "'reading' AS outcome", *reading_cols
        ),
    ]
    if BAD_PAYLOAD_LINES in version.tables:
        outcome_dfs.append(
            version.read(BAD_PAYLOAD_LINES).selectExpr("reason AS outcome")
        )
    return union_all(outcome_dfs)


def quarantine_snapshot_failures(
    store: Store, links: DataFrame, raw_payloads: DataFrame
) -> Version:
    """Overwrite the table of links and payloads that produce no reading, including raw bodies."""
    version = store.latest()
    payloads = materialize(
        read_popularity_payloads(PAYLOAD_FEED.responses(raw_payloads))
    )
    failed_links = readings.failed_links(links, payloads)
    failures = union_all([failed_links, readings.unanswered_links(links, payloads)])
    bad_line_writes = build_bad_line_writes(version, BAD_PAYLOAD_LINES, raw_payloads)
    return version.publish(
        "quarantine", {SNAPSHOT_FAILURES: Replace(failures), **bad_line_writes}
    )


def upsert_daily_readings(
    store: Store, all_readings: DataFrame, num_loads: int = 1
) -> Version:
    """Upsert the readings added since the last run into the daily table, in ID order.

    Only the affected date partitions are rewritten. A large backlog can be split into ``num_loads``
    ID ranges, each published separately, so that an interruption loses at most one batch of work.
    """
    if num_loads < 1:
        raise ValueError("There must be at least one load.")
    version = store.latest()
    reading_id = col("popularity_measure_id")
    watermark = version.notes.get(_DAILY_WATERMARK_KEY)
    pending = (
        all_readings
        if watermark is None
        else all_readings.filter(reading_id > watermark)
    )
    min_id, max_id = pending.agg(F.min(reading_id), F.max(reading_id)).first()
    if min_id is None:
        return (
            version
            if DAILY_READINGS in version.tables
            else _merge_load(version, pending, watermark)
        )
    range_size = (max_id - min_id) // num_loads + 1
    for start_id in range(min_id, max_id + 1, range_size):
        end_id = min(start_id + range_size - 1, max_id)
        version = _merge_load(
            version, pending.filter(reading_id.between(start_id, end_id)), end_id
        )
    return version


def _merge_load(
    version: Version, batch_df: DataFrame, watermark: int | None
) -> Version:
    days = distinct_days(batch_df, "pop_date")
    partial_aggs = daily.readings_to_partial_aggs(batch_df)
    if DAILY_READINGS in version.tables:
        partial_aggs = partial_aggs.unionByName(
            daily.daily_rows_to_partial_aggs(version.read(DAILY_READINGS, days))
        )
    write = ReplacePartitions(
        daily.merge_partial_aggs(partial_aggs), "pop_date", days, rebalance=False
    )
    return version.publish(
        "daily_readings", {DAILY_READINGS: write}, **{_DAILY_WATERMARK_KEY: watermark}
    )
