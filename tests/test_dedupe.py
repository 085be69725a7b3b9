"""Tests for catalog deduplication, composer backfill and the maintenance cycle that runs both."""

from datetime import date

import pytest

from ritornel.plans.backfill import jobs as backfill
from ritornel.plans.backfill.documents import song_documents, song_pages
from ritornel.plans.bootstrap.jobs import create_catalog
from ritornel.plans.dedupe.jobs import MERGE_REPORT, dedupe
from ritornel.plans.dedupe.stages import dedupe_catalog
from ritornel.plans.quality.integrity import key_findings
from ritornel.plans.quality.jobs import DANGLING_ROWS, audit_catalog
from ritornel.plans.routines import maintenance
from ritornel.schemas import CATALOG_TABLES, SEARCH_RESPONSE
from ritornel.sources.catalog_store import (
    attach_folder,
    read_catalog,
    create_temp_store,
)
from ritornel.sources.tables import scan_table
from tests.comparison import collect_sorted_rows
from tests.stopping import stopped_at_commit
from tests.tables import make_timestamp


def collect_catalog_rows(version) -> dict:
    catalog = read_catalog(version)
    return {name: collect_sorted_rows(catalog.table(name)) for name in CATALOG_TABLES}


def test_dedupe_applies_name_and_title_matching_rules(catalog_of):
    catalog = catalog_of(
        composer=[(1, "Dvořák"), (2, "dvorak"), (3, "Dvorak ")],
        performer=[(1, "P"), (2, "p")],
        song=[
            (1, None, "Air"),
            (2, 2, "AIR"),
            (3, 3, "air"),
            (4, None, None),
            (5, None, None),
        ],
        recording=[(1, 1), (2, 3), (3, 77)],
        recording_performer=[(1, 1), (1, 2), (1, 77)],
    )
    deduped = dedupe_catalog(catalog, ["composer", "performer", "song"]).catalog
    assert collect_sorted_rows(deduped.composer) == [(1, "Dvořák"), (3, "Dvorak ")]
    assert collect_sorted_rows(deduped.song, "song_id", "composer_id") == [
        (2, 1),
        (4, None),
        (5, None),
    ]
    assert collect_sorted_rows(deduped.recording, "recording_id", "song_id") == [
        (1, 2),
        (2, 2),
        (3, 77),
    ]
    assert collect_sorted_rows(deduped.recording_performer) == [(1, 1), (1, 77)]


def test_recording_dedupe_is_not_transitive_and_ignores_dates(catalog_of):
    performers = {1: "A", 2: "AB", 3: "AC", 4: "AB", 5: "", 6: "A"}
    catalog = catalog_of(
        performer=[(ord(name), name) for name in "ABC"],
        recording=[
            (recording_id, 1, date(1950, 1, 1) if recording_id == 4 else None)
            for recording_id in performers
        ],
        recording_performer=[
            (recording_id, ord(name))
            for recording_id in performers
            for name in performers[recording_id]
        ],
        recording_source=[(recording_id, 1, "x") for recording_id in range(1, 6)],
    )
    result = dedupe_catalog(catalog, ["recording"])
    assert collect_sorted_rows(result.mappings["recording"]) == [(1, 2), (4, 2)]
    assert result.catalog.recording.dropna(subset="recorded_date").isEmpty()


def test_dedupe_rejects_unknown_stage(catalog_of):
    with pytest.raises(ValueError, match="albums"):
        dedupe_catalog(catalog_of(), ["albums"])


def test_dedupe_is_atomic_lossless_and_idempotent(awkward_store):
    initial_version = awkward_store.latest()
    with stopped_at_commit():
        dedupe(awkward_store)
    assert awkward_store.latest() == initial_version

    first_run = dedupe(awkward_store)
    second_run = dedupe(awkward_store)
    catalogs = read_catalog(initial_version), read_catalog(first_run)
    readings = [
        collect_sorted_rows(catalog.popularity_measure.drop("recording_id"))
        for catalog in catalogs
    ]
    dangling_keys = [
        collect_sorted_rows(key_findings(catalog), "key_no", "missing_id")
        for catalog in catalogs
    ]
    assert readings[1] == readings[0] and set(dangling_keys[1]) <= set(dangling_keys[0])
    assert all(
        stage.rows_after < stage.rows_before
        for stage in first_run.read(MERGE_REPORT).collect()
    )
    assert collect_catalog_rows(second_run) == collect_catalog_rows(first_run)
    assert (
        second_run.tables["popularity_measure"]
        == first_run.tables["popularity_measure"]
    )


def test_dedupe_rewrites_only_affected_partitions_and_keeps_id_high_water_mark(
    store, catalog_of
):
    readings = [
        (1, make_timestamp(1)),
        (1, make_timestamp(2)),
        (2, make_timestamp(2)),
        (2, None),
        *((1, make_timestamp(n)) for n in range(3, 31)),
    ]
    source = catalog_of(
        performer=[(1, "P")],
        recording=[(1, 1), (2, 1)],
        recording_performer=[(1, 1), (2, 1)],
        recording_source=[(1, 1, "a"), (2, 2, "b")],
        popularity_measure=[
            (n, 1, timestamp, 5, recording_id)
            for n, (recording_id, timestamp) in enumerate(readings)
        ],
    )
    create_catalog(store, source)
    version = dedupe(store, ["recording"])
    deduped = read_catalog(version)
    assert collect_sorted_rows(deduped.popularity_measure, "recording_id") == [
        (1,)
    ] * len(readings)
    rewritten = collect_sorted_rows(
        version.written("popularity_measure"), "popularity_measure_id"
    )
    assert rewritten == [(1,), (2,), (3,)]
    assert deduped.last_ids["recording_id"] == 2


def test_backfill_sets_composer_only_when_search_hits_agree(spark, store, folder_of):
    artists_by_song = {1: ["X", "X"], 2: ["X", "Y"], 3: [None], 4: [None, "X"]}
    search_hits = [
        (10 * song_id + position, song_id, artist)
        for song_id, artists in artists_by_song.items()
        for position, artist in enumerate(artists)
    ]
    folder = folder_of(
        composer=[(1, "X")],
        performer=[
            (recording_id, f"P{recording_id}") for recording_id, _, _ in search_hits
        ],
        song=[
            *((song_id, None, f"S{song_id}") for song_id in artists_by_song),
            (5, 7, "Dangling"),
        ],
        recording=[(recording_id, song_id) for recording_id, song_id, _ in search_hits],
        recording_performer=[
            (recording_id, recording_id) for recording_id, _, _ in search_hits
        ],
        search_response=[
            (
                recording_id,
                f"track:S{song_id} artist:P{recording_id}",
                make_timestamp(1),
                {"items": [{"id": f"t{recording_id}", "artists": [{"name": artist}]}]},
            )
            for recording_id, song_id, artist in search_hits
        ],
    )
    attach_folder(store, folder)
    version = backfill.backfill_composers(
        store, scan_table(spark, folder, SEARCH_RESPONSE)
    )
    backfilled = read_catalog(version)
    assert collect_sorted_rows(backfilled.composer) == [(1, "X"), (8, "X"), (9, "X")]
    composer_by_song = dict(
        collect_sorted_rows(backfilled.song, "song_id", "composer_id")
    )
    assert composer_by_song == {1: 8, 2: None, 3: None, 4: 9, 5: 7}
    assert collect_sorted_rows(backfilled.recording_source) == [
        (10, 2, "t10"),
        (41, 2, "t41"),
    ]
    assert collect_sorted_rows(version.read(backfill.BACKFILL_METRICS)) == [(4, 2, 1)]


def test_interrupted_maintenance_resumes_and_matches_sequential_jobs(
    spark, awkward_store, awkward_dir, monkeypatch
):
    searches_df = scan_table(spark, awkward_dir, SEARCH_RESPONSE)
    for step in ("backfill", "maintain"):
        with stopped_at_commit(step):
            maintenance.maintain_catalog(awkward_store, searches_df)
    assert awkward_store.version_numbers() == [1]
    monkeypatch.setattr(
        maintenance, "fill_composers", lambda *_: pytest.fail("filled again")
    )
    resumed_version = maintenance.maintain_catalog(awkward_store, searches_df)

    sequential_store = create_temp_store(spark, awkward_dir)
    dedupe(sequential_store)
    backfill.backfill_composers(sequential_store, searches_df)
    assert collect_catalog_rows(resumed_version) == collect_catalog_rows(
        dedupe(sequential_store)
    )
    assert awkward_store.work_area(1).root in awkward_store.unused_folders()
    assert resumed_version.read(backfill.BACKFILL_METRICS).first().found_composer > 0


def test_song_documents_preserve_empty_nested_arrays(catalog_of):
    catalog = catalog_of(
        performer=[(1, "b"), (2, "A")],
        song=[(1, None, "Played"), (2, None, None)],
        recording=[(8, 1), (7, 1)],
        recording_performer=[(8, 1), (8, 2)],
    )
    documents = collect_sorted_rows(song_documents(catalog))
    assert documents == [(1, "Played", [(7, []), (8, ["A", "b"])]), (2, None, [])]


def test_long_documents_are_paginated_without_data_loss(catalog_of, spread_out):
    catalog = catalog_of(
        performer=[(1, "A")],
        song=[(1, None, "Played"), (2, None, None)],
        recording=[(recording_id, 1) for recording_id in (50, 10, 40, 20, 30)]
        + [(60, 404)],
        recording_performer=[(30, 1)],
    )
    assert collect_sorted_rows(song_pages(catalog, page_size=2)) == [
        (1, "Played", 1, 3, [(10, []), (20, [])]),
        (1, "Played", 2, 3, [(30, ["A"]), (40, [])]),
        (1, "Played", 3, 3, [(50, [])]),
        (2, None, 1, 1, []),
    ]


def test_audit_records_each_dangling_row(store, catalog_of):
    catalog = catalog_of(song=[(1, 9, "T"), (2, None, "U")], recording=[(1, 1)])
    dangling_rows = collect_sorted_rows(
        audit_catalog(store, catalog).read(DANGLING_ROWS)
    )
    assert dangling_rows == [
        ("song", "composer_id", 9, '{"song_id":1,"composer_id":9,"title":"T"}')
    ]
