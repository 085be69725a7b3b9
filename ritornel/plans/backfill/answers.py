"""Load landed search responses into typed tables and report which ones a backfill uses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, max_by, struct

from ritornel.functions.dates import day_of
from ritornel.operators.frames import union_all
from ritornel.operators.joins import skew_join
from ritornel.sources.ledger import FileLedger, Ledger
from ritornel.sources.searches import (
    SEARCH_FEED,
    get_successful_searches,
    extract_top_hit,
    get_rejected_searches,
)
from ritornel.sources.store import Append, Store, Version

SEARCH_RESPONSES = "search_answers"
INVALID_SEARCHES = "unusable_searches"

SEARCH_LEDGER = Ledger("search_ids", "search_id")
SEARCH_FILES = FileLedger("search_files", SEARCH_FEED)

_SEARCH_COLUMNS = ["search_id", "query", "fetched_at"]


def load_searches(store: Store, landing: str) -> Version:
    """Append new search responses to a typed table and invalid records to a quarantine table.

    Each response retains all its hits and artists, in order. Only new files are read, and searches
    are deduplicated across late and repeated deliveries, so retries and reruns are idempotent.
    """
    version = store.latest()
    landed, file_ledger_writes = SEARCH_FILES.unread(version, landing)
    searches = SEARCH_LEDGER.unseen(version, SEARCH_FEED.responses(landed).distinct())
    responses = get_successful_searches(searches).withColumn(
        "fetch_date", day_of("fetched_at")
    )
    rejected = get_rejected_searches(landed)
    new_failures = rejected.join(searches.filter("tracks IS NULL"), "search_id", "semi")
    writes = {
        **file_ledger_writes,
        **SEARCH_LEDGER.record(searches),
        SEARCH_RESPONSES: Append(responses, "fetch_date"),
        INVALID_SEARCHES: Append(
            rejected.filter("search_id IS NULL").union(new_failures)
        ),
    }
    return version.publish("load_searches", writes)


def read_searches(spark: SparkSession, location: str) -> DataFrame:
    """Read the searches loaded into a store, or fall back to reading a landing directory."""
    version = Store(spark, location).latest()
    if SEARCH_RESPONSES in version.tables:
        return version.read(SEARCH_RESPONSES).select(*SEARCH_FEED.table.columns)
    return SEARCH_FEED.read(spark, location)


def search_statuses(version: Version) -> DataFrame:
    """Return the ``status``, hit count and top hit for each loaded search or malformed line.

    The latest response to a query is ``used`` and older ones are ``superseded``. Invalid records
    have their rejection reason as their status.
    """
    responses = version.read(SEARCH_RESPONSES).select(
        *_SEARCH_COLUMNS,
        array_size("tracks.items").alias("num_items"),
        extract_top_hit().alias("hit")
    )
    recency = struct("fetched_at", "search_id")
    latest = responses.groupBy("query").agg(
        max_by("search_id", recency).alias("newest_id")
    )
    classified = skew_join(responses, latest, "query").selectExpr(
        "*", "if(search_id = newest_id, 'used', 'superseded') AS status"
    )
    invalid = version.read(INVALID_SEARCHES).selectExpr(
        *_SEARCH_COLUMNS, "reason AS status"
    )
    return union_all([classified, invalid]).selectExpr(
        *_SEARCH_COLUMNS,
        "status",
        "nvl2(search_id, nvl(num_items, 0L), NULL) AS num_items",
        "hit.*"
    )
