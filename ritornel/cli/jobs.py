"""CLI commands that publish data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.backfill import answers, composers
from ritornel.plans.backfill import jobs as backfill
from ritornel.plans.bootstrap.jobs import create_catalog
from ritornel.plans.compaction.jobs import (
    TARGET_FILE_BYTES,
    compact_fragmented_partitions,
    compact_store,
    plan_compaction,
)
from ritornel.plans.dedupe.approved import REJECTED_PAIRS, merge_approved
from ritornel.plans.dedupe.jobs import MERGE_REPORT, dedupe
from ritornel.plans.dedupe.stages import STAGES, dedupe_catalog
from ritornel.plans.fetching import jobs as fetching
from ritornel.plans.fetching.work_lists import DEFAULT_GENRE, WorkLists
from ritornel.plans.ingest import jobs as ingest
from ritornel.plans.quality.jobs import INTEGRITY_AUDIT, audit_catalog
from ritornel.plans.reports.jobs import publish_measure_details, publish_report_book
from ritornel.plans.reports.lookups import FOLLOWED_TITLES
from ritornel.plans.revisions.differences import without_shared_files
from ritornel.plans.revisions.jobs import (
    REPAIR_REPORT,
    publish_changes,
    repair_references,
)
from ritornel.plans.routines.jobs import nightly_refresh, rebuild_catalog
from ritornel.plans.routines.maintenance import maintain_catalog
from ritornel.plans.routines.refresh import refresh_catalog
from ritornel.plans.snapshot.jobs import take_snapshot, upsert_daily_readings
from ritornel.schemas import POPULARITY_MEASURE
from ritornel.services import SERVICE_NAMES
from ritornel.sources.catalog_store import attach_folder, open_catalog
from ritornel.sources.crawl import read_crawl, read_crawl_lines, stream_crawl
from ritornel.sources.payloads import PAYLOAD_FEED
from ritornel.sources.store import Store, Version
from ritornel.sources.tables import stream_table
from ritornel.streaming import (
    current,
    daily_stats,
    rankings,
    registry,
    retries,
    snapshot,
)
from ritornel.streaming.state import compact_running_tables

SERVICE_IDS = {name: source_id for source_id, name in SERVICE_NAMES.items()}

_stream_popularity_measures = partial(stream_table, table=POPULARITY_MEASURE)

# Stream name -> (streaming job, source reader, whether the job needs catalog lookups).
STREAMS = {
    "registry": (registry.stream_track_registry, stream_crawl, False),
    "retries": (retries.stream_fetch_retries, PAYLOAD_FEED.stream, False),
    "current": (current.stream_current_popularity, _stream_popularity_measures, False),
    "daily-stats": (daily_stats.stream_daily_stats, _stream_popularity_measures, False),
    "charts": (rankings.stream_daily_charts, _stream_popularity_measures, True),
    "leaderboard": (
        rankings.stream_composer_leaderboard,
        _stream_popularity_measures,
        True,
    ),
}


def _show_summaries(version: Version, *summary_tables: str) -> None:
    print(f"{version.store.root} is at version {version.number}")
    for table in summary_tables:
        summary_df = version.read(table)
        summary_df.orderBy(*summary_df.columns).show(truncate=False)


def _print_table_folders(version: Version, table: str) -> None:
    print("\n".join(version.folders(table)))


def run_create(spark: SparkSession, catalog: str, source: str | None = None) -> None:
    """Create an empty catalog or a validated copy of an existing one."""
    source_catalog = open_catalog(spark, source) if source else None
    _show_summaries(create_catalog(Store(spark, catalog), source_catalog).version)


def run_attach(spark: SparkSession, catalog: str, source: str) -> None:
    """Create a catalog backed by a folder of existing tables, without copying them."""
    _show_summaries(attach_folder(Store(spark, catalog), source))


def run_rebuild(spark: SparkSession, catalog: str, landing: str) -> None:
    """Build a deduplicated catalog from the crawl data alone."""
    crawl = read_crawl(spark, landing)
    _show_summaries(rebuild_catalog(Store(spark, catalog), crawl).version)


def run_ingest(spark: SparkSession, catalog: str, landing: str, service: str) -> None:
    """Ingest all tracks listed by one service."""
    crawl = read_crawl(spark, landing)
    _show_summaries(
        ingest.ingest_service(
            Store.existing(spark, catalog), crawl, SERVICE_IDS[service]
        )
    )


def run_upsert(spark: SparkSession, catalog: str, landing: str) -> None:
    """Ingest tracks that are not yet in the catalog, across all services."""
    crawl = read_crawl(spark, landing)
    _show_summaries(ingest.upsert_tracks(Store.existing(spark, catalog), crawl).version)


def run_validate(spark: SparkSession, landing: str, output: str) -> None:
    """Validate the crawl data and list the requests to retry."""
    crawl = read_crawl(spark, landing)
    _show_summaries(ingest.validate_crawl(Store(spark, output), crawl))


def run_stage(spark: SparkSession, landing: str, output: str) -> None:
    """Write tracks from all services to a single staging table."""
    _show_summaries(
        ingest.stage_tracks(Store(spark, output), read_crawl(spark, landing))
    )


def run_import_lines(spark: SparkSession, landing: str, output: str) -> None:
    """Convert JSON Lines files in kind=<kind> partitions to typed tables."""
    ingest.import_crawl_lines(
        Store(spark, output), read_crawl_lines(spark, landing)
    ).show()


def run_load_searches(spark: SparkSession, landing: str, output: str) -> None:
    """Append new search responses to a typed table, quarantining invalid ones."""
    _show_summaries(answers.load_searches(Store(spark, output), landing))


def run_dedupe(
    spark: SparkSession,
    catalog: str,
    stages: Sequence[str] = STAGES,
    preview: bool = False,
) -> None:
    """Merge duplicate records in the catalog."""
    if preview:
        dedupe_catalog(open_catalog(spark, catalog), stages).report().show()
    else:
        _show_summaries(dedupe(Store.existing(spark, catalog), stages), MERGE_REPORT)


def run_merge_approved(
    spark: SparkSession,
    catalog: str,
    performer_pairs: str | None = None,
    recording_pairs: str | None = None,
) -> None:
    """Merge manually approved duplicate pairs."""
    if not (performer_pairs or recording_pairs):
        raise SystemExit("Give --performer-pairs, --recording-pairs or both.")

    def read_pairs(path: str) -> DataFrame:
        is_csv = path.endswith(".csv")
        return spark.read.csv(path, header=True) if is_csv else spark.read.parquet(path)

    pair_dfs = (
        read_pairs(path) if path else None
        for path in (performer_pairs, recording_pairs)
    )
    _show_summaries(
        merge_approved(Store.existing(spark, catalog), *pair_dfs), REJECTED_PAIRS
    )


def run_backfill(
    spark: SparkSession, catalog: str, landing: str, preview: bool = False
) -> None:
    """Backfill missing composers from search responses in the landing folder."""
    searches = answers.read_searches(spark, landing)
    if preview:
        consensus = composers.composer_consensus(open_catalog(spark, catalog), searches)
        composers.backfill_metrics(consensus).show()
    else:
        version = backfill.backfill_composers(Store.existing(spark, catalog), searches)
        _show_summaries(version, backfill.BACKFILL_METRICS)


def run_maintain(spark: SparkSession, catalog: str, landing: str) -> None:
    """Deduplicate, backfill composers and deduplicate again; resumes an interrupted run."""
    searches = answers.read_searches(spark, landing)
    version = maintain_catalog(Store.existing(spark, catalog), searches)
    _show_summaries(version, MERGE_REPORT, backfill.BACKFILL_METRICS)


def run_snapshot(spark: SparkSession, catalog: str, landing: str) -> None:
    """Append readings from unprocessed popularity responses."""
    store = Store.existing(spark, catalog)
    _show_summaries(
        compact_fragmented_partitions(store.latest(), take_snapshot(store, landing))
    )


def run_nightly(
    spark: SparkSession, catalog: str, landing: str, limit: int = 10
) -> None:
    """Take a popularity snapshot and publish the updated chart."""
    store = Store.existing(spark, catalog)
    _show_summaries(
        compact_fragmented_partitions(
            store.latest(), nightly_refresh(store, landing, limit)
        )
    )


def run_refresh(spark: SparkSession, catalog: str, landing: str, output: str) -> None:
    """Ingest, deduplicate, backfill, snapshot and publish reports; resumes an interrupted run."""
    result = refresh_catalog(
        Store.existing(spark, catalog), Store(spark, output), landing
    )
    _show_summaries(result.steps["backfill"], MERGE_REPORT, backfill.BACKFILL_METRICS)
    _show_summaries(result.book)


def run_queue(
    spark: SparkSession,
    catalog: str,
    landing: str,
    output: str,
    genre: str = DEFAULT_GENRE,
) -> None:
    """Publish the queue of pending fetch requests and print each service's folder."""
    work_lists = WorkLists(open_catalog(spark, catalog), landing, genre)
    _print_table_folders(
        fetching.publish_fetch_queue(Store(spark, output), work_lists),
        fetching.FETCH_QUEUE,
    )


def run_due(
    spark: SparkSession,
    work_list: str,
    catalog: str,
    landing: str,
    output: str,
    genre: str = DEFAULT_GENRE,
) -> None:
    """Publish a single fetcher work list and print its folder."""
    work_lists = WorkLists(open_catalog(spark, catalog), landing, genre)
    version = fetching.publish_work_list(Store(spark, output), work_lists, work_list)
    _print_table_folders(version, version.job)


def run_repair(spark: SparkSession, catalog: str) -> None:
    """Repair dangling foreign keys, quarantining invalid rows."""
    _show_summaries(repair_references(Store.existing(spark, catalog)), REPAIR_REPORT)


def run_compact(
    spark: SparkSession,
    catalog: str,
    tables: Sequence[str] | None = None,
    file_megabytes: int = TARGET_FILE_BYTES >> 20,
    preview: bool = False,
    compare_contents: bool = False,
) -> None:
    """Compact the small files created by appends in the catalog or any other store."""
    store = Store.existing(spark, catalog)
    file_bytes = file_megabytes << 20
    if preview:
        for table, rewrites in plan_compaction(
            store.latest(), tables, file_bytes
        ).items():
            _, *file_stats = zip(*rewrites)
            print(
                "{}: {:,} bytes in {} files, to become {}".format(
                    table, *map(sum, file_stats)
                )
            )
    else:
        compact_running_tables(store.latest())
        _show_summaries(
            compact_store(store, tables, file_bytes, compare_contents=compare_contents)
        )


def run_diff(
    spark: SparkSession,
    catalog: str,
    output: str,
    since: int,
    version: int | None = None,
) -> None:
    """Publish each table's changes between two versions of the catalog."""
    store = Store.existing(spark, catalog)
    versions = store.version(since), (
        store.latest() if version is None else store.version(version)
    )
    _show_summaries(
        publish_changes(Store(spark, output), *without_shared_files(*versions))
    )


def run_stream_snapshot(
    spark: SparkSession,
    catalog: str,
    landing: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Take a popularity snapshot by streaming the files that landed since the last run."""
    payloads_df = PAYLOAD_FEED.stream(spark, landing, max_files)
    _show_summaries(
        snapshot.stream_snapshot(Store.existing(spark, catalog), payloads_df, interval)
    )


def run_stream(
    spark: SparkSession,
    stream: str,
    landing: str,
    output: str,
    catalog: str | None = None,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Incrementally update a streaming table from the files that landed since the last run."""
    job, reader, needs_catalog = STREAMS[stream]
    if needs_catalog and not catalog:
        raise SystemExit(f"The stream {stream} needs --catalog.")
    options = {"catalog": open_catalog(spark, catalog)} if needs_catalog else {}
    stream_df = reader(spark, landing, max_files_per_batch=max_files)
    _show_summaries(job(Store(spark, output), stream_df, interval=interval, **options))


def run_daily(spark: SparkSession, catalog: str, output: str, loads: int = 1) -> None:
    """Upsert new readings into the daily table (one row per series and day)."""
    readings_df = open_catalog(spark, catalog).popularity_measure
    _show_summaries(upsert_daily_readings(Store(spark, output), readings_df, loads))


def run_book(
    spark: SparkSession,
    catalog: str,
    output: str,
    titles: Sequence[str] = FOLLOWED_TITLES,
) -> None:
    """Publish all standard reports, each partitioned by measure."""
    _show_summaries(
        publish_report_book(Store(spark, output), open_catalog(spark, catalog), titles)
    )


def run_details(spark: SparkSession, catalog: str, output: str) -> None:
    """Publish a denormalized table of readings with their titles and names."""
    _show_summaries(
        publish_measure_details(Store(spark, output), open_catalog(spark, catalog))
    )


def run_documents(
    spark: SparkSession, catalog: str, output: str, page_size: int | None = None
) -> None:
    """Publish each song as a nested document, optionally paginated."""
    store = Store(spark, output)
    source_catalog = open_catalog(spark, catalog)
    if page_size is None:
        _show_summaries(backfill.export_song_documents(store, source_catalog))
    else:
        _show_summaries(backfill.export_song_pages(store, source_catalog, page_size))


def run_audit(spark: SparkSession, catalog: str, output: str) -> None:
    """Audit the catalog for dangling foreign keys and unreferenced rows."""
    _show_summaries(
        audit_catalog(Store(spark, output), open_catalog(spark, catalog)),
        INTEGRITY_AUDIT,
    )


COMMANDS = (
    run_create,
    run_attach,
    run_rebuild,
    run_ingest,
    run_upsert,
    run_validate,
    run_stage,
    run_import_lines,
    run_load_searches,
    run_dedupe,
    run_merge_approved,
    run_backfill,
    run_maintain,
    run_snapshot,
    run_nightly,
    run_refresh,
    run_queue,
    run_due,
    run_repair,
    run_compact,
    run_diff,
    run_stream_snapshot,
    run_stream,
    run_daily,
    run_book,
    run_details,
    run_documents,
    run_audit,
)
