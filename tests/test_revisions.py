"""Tests for foreign key repair, version diffs and the end-to-end catalog refresh."""

import pytest

from ritornel import Store
from ritornel.plans.bootstrap.jobs import create_catalog
from ritornel.plans.quality.integrity import key_findings
from ritornel.plans.revisions import differences, jobs
from ritornel.plans.routines.refresh import refresh_catalog, refreshed_songs
from ritornel.schemas import POPULARITY_MEASURE
from ritornel.sources.catalog_store import attach_folder, read_catalog
from tests.comparison import collect_sorted_rows
from tests.effort import measured
from tests.stopping import stopped_at_commit
from tests.tables import LOOKUP_TABLES, make_timestamp, make_response


def test_repair_nullifies_quarantines_and_cascades_idempotently(store, catalog_of):
    source = catalog_of(
        music_service=[(1, "Known")],
        pop_measure_type=[(1, "rank", 404)],
        performer=[(1, "P")],
        song=[(1, 404, "T"), (2, None, "U")],
        recording=[(1, 1), (2, 404)],
        recording_performer=[(1, 1), (2, 1), (2, 404), (404, 404)],
        recording_source=[(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (2, 1, "b")],
        popularity_measure=[
            (1, 1, make_timestamp(1), 5, 1),
            (2, 1, make_timestamp(2), 5, 1),
            (3, 1, make_timestamp(2), 5, 2),
        ],
    )
    initial = create_catalog(store, source).version
    with stopped_at_commit():
        jobs.repair_references(store)
    assert store.latest() == initial
    repaired = jobs.repair_references(store)
    assert collect_sorted_rows(repaired.read(jobs.REPAIR_REPORT)) == [
        ("composer", 0, 0, 0, 0, 0),
        ("music_service", 1, 0, 0, 0, 1),
        ("performer", 1, 0, 0, 0, 1),
        ("pop_measure_type", 1, 1, 0, 0, 1),
        ("popularity_measure", 3, 0, 0, 1, 2),
        ("recording", 2, 0, 1, 0, 1),
        ("recording_performer", 4, 0, 2, 1, 1),
        ("recording_source", 4, 0, 0, 2, 2),
        ("song", 2, 1, 0, 0, 2),
    ]
    assert collect_sorted_rows(repaired.read(jobs.faulty_rows_table("song"))) == [
        (1, 404, "T", None, "nulled", "composer_id")
    ]
    assert collect_sorted_rows(repaired.read("song"), "song_id", "composer_id") == [
        (1, None),
        (2, None),
    ]
    assert collect_sorted_rows(repaired.read("recording_source")) == [(1, 1, "a")] * 2
    assert collect_sorted_rows(
        repaired.written("popularity_measure"), "popularity_measure_id"
    ) == [(2,)]
    assert key_findings(read_catalog(repaired)).dropna(subset="missing_id").isEmpty()

    pruned_catalogs = differences.without_shared_files(initial, repaired)
    assert [catalog.popularity_measure.count() for catalog in pruned_catalogs] == [2, 1]
    rerun = jobs.repair_references(store)
    rewritten_tables = [
        name for name, table in rerun.tables.items() if table != repaired.tables[name]
    ]
    assert rewritten_tables == [jobs.REPAIR_REPORT]


def test_changes_are_exact_and_reproduce_new_version_when_applied(store, catalog_of):
    old = catalog_of(
        composer=[(1, "Ré"), (2, "Gone")],
        song=[(1, None, None, None), (2, 1, "Air", None)],
        recording_source=[(1, 1, "a"), (1, 1, "a"), (1, 1, "b")],
    )
    new = catalog_of(
        composer=[(1, "Re"), (3, "New")],
        song=[(1, None, None, None), (2, None, "Air", 1901)],
        recording_source=[(1, 1, "a"), (1, 1, "b"), (1, 1, "B"), (1, 1, "B")],
    )
    published = jobs.publish_changes(store, old, new)
    changes = {}
    for table in differences.COMPARED_TABLES:
        changes[table.name] = published.read(jobs.changes_table(table.name))
        patched = differences.apply_changes(
            table, old.table(table.name), changes[table.name]
        )
        assert collect_sorted_rows(patched) == collect_sorted_rows(
            new.table(table.name), *patched.columns
        )
    assert collect_sorted_rows(differences.change_log(changes)) == [
        ("composer", "1", 1, 1, "updated", "composer_name"),
        ("composer", "2", 1, 0, "deleted", None),
        ("composer", "3", 0, 1, "inserted", None),
        ("recording_source", "1:1:B", 0, 2, "inserted", None),
        ("recording_source", "1:1:a", 2, 1, "updated", ""),
        ("song", "2", 1, 1, "updated", "composer_id,year"),
    ]


@pytest.fixture
def small_landing(folder_of) -> str:
    def make_track_response(track_id: int, title: str) -> tuple:
        body = {"id": track_id, "name": title, "artists": [{"name": "p"}]}
        return make_response(track_id, "list_track", f"list@{track_id}", body)

    search_result = {"items": [{"id": "found", "artists": [{"name": "Composer"}]}]}
    return folder_of(
        **LOOKUP_TABLES,
        performer=[(1, "P")],
        song=[(5, None, "Air"), (6, None, None)],
        recording=[(7, 5)],
        recording_performer=[(7, 1)],
        recording_source=[(7, 1, "old")],
        popularity_measure=[(1, 1, make_timestamp(1), 10, 7)],
        crawl_response=[
            make_track_response(1, "AIR"),
            make_track_response(2, "Novelty"),
        ],
        search_response=[(1, "track:Air artist:P", make_timestamp(40), search_result)],
        popularity_payload=[
            (1, 4, "1", make_timestamp(41), '{"popularity": 3}'),
            (2, 2, "found", make_timestamp(41), '{"popularity": 4}'),
            (3, 4, "2", make_timestamp(41), '{"popularity": 5}'),
        ],
    )


def test_refresh_resumes_after_interruptions_without_duplicates(
    spark, store, small_landing
):
    attach_folder(store, small_landing)
    report_store = Store.temporary(spark)
    for job, after_commit in [
        ("ingest", True),
        ("backfill", False),
        ("snapshot", True),
    ]:
        with stopped_at_commit(job, after_commit):
            refresh_catalog(store, report_store, small_landing)
    run = refresh_catalog(store, report_store, small_landing)

    assert [step.number for step in run.steps.values()] == list(range(2, 10))
    assert collect_sorted_rows(refreshed_songs(run).drop("song_id")) == [
        (5, "AIR", 1, 1, 1, 1, 2, True),
        (6, None, 0, 0, 0, 0, 0, False),
        (None, "Novelty", 1, 1, 1, 0, 1, False),
    ]
    chart = collect_sorted_rows(
        run.book.read("top_recordings"), "title", "composer_name", "value"
    )
    assert chart == [("Air", "Composer", 3), ("Air", "Composer", 4)]
    assert store.latest().notes["refresh_progress"] == {}


def test_table_diff_task_memory_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "ritornel.operators.frames.ROWS_PER_TASK", 20_000, raising=False
    )

    def measure_task_memory(num_rows: int) -> int:
        old = spark.range(num_rows, numPartitions=1).selectExpr(
            "id AS popularity_measure_id",
            "1L AS pop_measure_type_id",
            "TIMESTAMP_NTZ '2023-12-01' AS date",
            "id AS value",
            "id AS recording_id",
        )
        with measured(spark) as metrics:
            changes = differences.table_changes(
                POPULARITY_MEASURE, old, old.replace(7, 8, "value")
            )
            assert collect_sorted_rows(changes, "old_row.value", "new_row.value") == [
                (7, 8)
            ]
        return metrics.task_memory

    assert measure_task_memory(640_000) < 1.5 * measure_task_memory(80_000)
