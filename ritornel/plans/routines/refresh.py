"""End-to-end refresh: ingest crawls, merge, backfill composers, append readings, publish reports.

Every step publishes a catalog version together with the run's progress, so an interrupted run
resumes at the first unpublished step without duplicating tracks or readings.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnull

from ritornel.operators.joins import skew_join
from ritornel.operators.merging import remap_foreign_key
from ritornel.plans.backfill.jobs import backfill_composers
from ritornel.plans.dedupe.jobs import dedupe, merged_ids_table
from ritornel.plans.ingest.jobs import ingest_service
from ritornel.plans.reports.details import named_credits
from ritornel.plans.reports.jobs import publish_report_book
from ritornel.plans.snapshot.jobs import take_snapshot
from ritornel.services import SERVICE_NAMES
from ritornel.sources.catalog_store import read_catalog, read_written_catalog
from ritornel.sources.crawl import read_crawl
from ritornel.sources.scratch import scratch_scope
from ritornel.sources.searches import SEARCH_FEED
from ritornel.sources.store import Store, Version

# Records the version published by each completed step of the current run; empty between runs.
_PROGRESS_KEY = "refresh_progress"


class RefreshResult(NamedTuple):
    """The catalog versions keyed by step name, and the version of the report book."""

    steps: dict[str, Version]
    book: Version


def refresh_catalog(store: Store, report_store: Store, landing: str) -> RefreshResult:
    """Run all refresh steps, or resume an interrupted run.

    As with the ingest jobs, rerunning after a completed run loads the crawl again.
    """
    progress = store.latest().notes.get(_PROGRESS_KEY, {})
    for name, step in _build_steps(store.spark, landing).items():
        if name not in progress:
            progress = {**progress, name: store.latest().number + 1}
            with scratch_scope(store.spark):
                step(store.noting(**{_PROGRESS_KEY: progress}))
    step_versions = {name: store.version(number) for name, number in progress.items()}
    report_version = publish_report_book(
        report_store, read_catalog(step_versions["snapshot"])
    )
    store.latest().publish("refresh", {}, **{_PROGRESS_KEY: {}})
    return RefreshResult(step_versions, report_version)


def _build_steps(
    spark: SparkSession, landing: str
) -> dict[str, Callable[[Store], Version]]:
    ingest = partial(ingest_service, crawl=read_crawl(spark, landing))
    searches = SEARCH_FEED.read(spark, landing)
    return {
        **{
            name: partial(ingest, source_id=source_id)
            for source_id, name in SERVICE_NAMES.items()
        },
        "merge": dedupe,
        "backfill": partial(backfill_composers, searches=searches),
        "second_merge": partial(dedupe, stages=("composer", "recording_source")),
        "snapshot": partial(take_snapshot, landing=landing),
    }


def refreshed_songs(result: RefreshResult) -> DataFrame:
    """Return each final song's merge lineage and its recording, performer and reading counts."""
    merge_version = result.steps["merge"]
    first_version_no = min(step.number for step in result.steps.values())
    initial, ingested = (
        read_catalog(merge_version.store.version(n - 1))
        for n in (first_version_no, merge_version.number)
    )
    final = read_catalog(result.steps["snapshot"])

    existing_ids = initial.song.selectExpr("song_id", "song_id AS stored_id")
    pre_merge_songs = ingested.song.join(existing_ids, "song_id", "left")
    summary = (
        remap_foreign_key(
            pre_merge_songs, "song_id", merge_version.written(merged_ids_table("song"))
        )
        .groupBy("song_id")
        .agg(
            F.min("stored_id").alias("first_stored_id"),
            F.min("title").alias("least_title"),
            count_if(isnull("stored_id")).alias("num_loaded"),
        )
    )

    def aggregate_by_song(df: DataFrame, agg_expr: str) -> DataFrame:
        joined = skew_join(df, final.recording, "recording_id")
        return joined.groupBy("song_id").agg(expr(agg_expr))

    def count_readings(readings: DataFrame) -> DataFrame:
        return aggregate_by_song(readings.groupBy("recording_id").count(), "sum(count)")

    counts = {
        "num_recordings": final.recording.groupBy("song_id").count(),
        "num_performers": aggregate_by_song(
            named_credits(final), "count(DISTINCT performer_id)"
        ),
        "num_old_readings": count_readings(
            read_catalog(merge_version).popularity_measure
        ),
        "num_new_readings": count_readings(
            read_written_catalog(result.steps["snapshot"]).popularity_measure
        ),
    }
    for name, count_df in counts.items():
        summary = summary.join(count_df.toDF("song_id", name), "song_id", "left")
    composer_flags = final.song.selectExpr(
        "song_id", "composer_id IS NOT NULL AS has_composer"
    )
    return summary.fillna(0, list(counts)).join(composer_flags, "song_id")
