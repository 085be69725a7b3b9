"""Sessionize each track's popularity fetches into bursts to show which recovered on retry."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from ritornel.functions.dates import day_of
from ritornel.functions.json_bodies import is_valid_body
from ritornel.operators.intervals import sessionise_intervals
from ritornel.schemas import TRACK_KEY
from ritornel.sources.ledger import Ledger, build_bad_line_writes
from ritornel.sources.payloads import PAYLOAD_FEED
from ritornel.sources.scratch import materialize
from ritornel.sources.store import ReplacePartitions, Store, Version
from ritornel.streaming.runner import run_stream

FETCH_BURSTS = "fetch_bursts"
FAILING_BURSTS = "failing_bursts"
BAD_ATTEMPT_LINES = "bad_attempt_lines"
ATTEMPT_LEDGER = Ledger("attempt_payload_ids", "payload_id")

# A gap longer than this between consecutive attempts starts a new burst.
BURST_GAP = timedelta(minutes=5)


def _merge_bursts(partial_bursts: DataFrame, group_key: Column) -> DataFrame:
    merged = partial_bursts.groupBy(*TRACK_KEY, group_key.alias("by")).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("num_attempts").alias("num_attempts"),
        F.sum("num_failed").alias("num_failed"),
        F.max("last_attempt").alias("last_attempt"),
    )
    return merged.drop("by")


def _bucket_attempts(attempts: DataFrame) -> DataFrame:
    """Pre-aggregate attempts into ``BURST_GAP`` tumbling windows, which never span two bursts."""
    single_attempt_bursts = attempts.selectExpr(
        *TRACK_KEY,
        "fetched_at AS first_at",
        "fetched_at AS last_at",
        "1L AS num_attempts",
        "bigint(failed) AS num_failed",
        "struct(fetched_at, payload_id, failed) AS last_attempt",
    )
    return _merge_bursts(
        single_attempt_bursts,
        window("first_at", f"{BURST_GAP.total_seconds():.0f} seconds"),
    )


def _affected_days(version: Version, attempts: DataFrame) -> list[str]:
    """Return the end-date partitions of stored bursts that new attempts could extend or merge."""
    stored_days = version.partitions(FETCH_BURSTS)
    min_fetched_at = (
        attempts.agg(F.min("fetched_at")).first()[0] if stored_days else None
    )
    if min_fetched_at is None:
        return []
    return [
        day
        for day in stored_days
        if day >= (min_fetched_at - BURST_GAP).date().isoformat()
    ]


def stream_fetch_retries(
    store: Store, payloads: DataFrame, interval: str | None = None
) -> Version:
    """Maintain the bursts with a failure, flagged as ``recovered`` if the last attempt succeeded.

    Bursts without failures are also stored, since a late attempt may merge one into a failing burst.
    """

    def apply_batch(version: Version, batch: DataFrame) -> Version:
        attempts = ATTEMPT_LEDGER.unseen(
            version, PAYLOAD_FEED.responses(batch).distinct()
        )
        days = _affected_days(version, attempts)
        partial_bursts = version.union_stored(
            FETCH_BURSTS, _bucket_attempts(attempts), days
        )
        merged = _merge_bursts(
            sessionise_intervals(partial_bursts, TRACK_KEY, BURST_GAP), col("run_no")
        )
        bursts = materialize(merged.withColumn("last_day", day_of("last_at")))
        recovered = ~col("last_attempt.failed")
        failing = bursts.filter("num_failed > 0").withColumn("recovered", recovered)
        writes = {
            **ATTEMPT_LEDGER.record(attempts),
            **build_bad_line_writes(version, BAD_ATTEMPT_LINES, batch),
            FETCH_BURSTS: ReplacePartitions(bursts, "last_day", days),
            FAILING_BURSTS: ReplacePartitions(
                failing.drop("last_attempt"), "last_day", days
            ),
        }
        return version.publish(FAILING_BURSTS, writes)

    attempts = payloads.withColumn("failed", ~is_valid_body(col("body"))).drop("body")
    return run_stream(store, FAILING_BURSTS, attempts, apply_batch, interval)
