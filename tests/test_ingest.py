"""Tests for which records the ingestion jobs load, reject and leave unchanged."""

import json
import os
from datetime import date

import pytest

from ritornel import open_catalog
from ritornel.plans.ingest import jobs, listings
from ritornel.plans.quality.integrity import key_findings
from ritornel.plans.routines.jobs import rebuild_catalog
from ritornel.schemas import CRAWL_RESPONSE
from ritornel.services import (
    CHART_SERVICE,
    PLAYLIST_SERVICE,
    SERVICE_NAMES,
    TAG_SERVICE,
)
from ritornel.sources.catalog_store import attach_folder, read_catalog
from ritornel.sources.crawl import read_crawl, read_crawl_lines
from ritornel.sources.tables import scan_table
from tests.comparison import collect_sorted_rows
from tests.stopping import stopped_at_commit
from tests.tables import make_response


@pytest.fixture
def ingest(spark, store, folder_of):
    def run_ingest(source_id, **tables):
        folder = folder_of(**tables)
        attach_folder(store, folder)
        version = jobs.ingest_service(
            store, scan_table(spark, folder, CRAWL_RESPONSE), source_id
        )
        rejected = collect_sorted_rows(
            version.read(jobs.REJECTED_TRACKS), "request_key", "reason"
        )
        return read_catalog(version), rejected

    return run_ingest


@pytest.fixture
def crawl(spark, awkward_dir):
    return scan_table(spark, awkward_dir, CRAWL_RESPONSE)


def test_chart_ingest_reuses_performers_and_reloads_tracks_listed_in_albums(ingest):
    chart_tracks = {"data": [{"id": 1}, {"id": 2}, {"id": 3}]}
    track = {"id": 1, "title": "T", "artist": {"name": "DVORAK and Nova/NOVÁ"}}
    catalog, rejected = ingest(
        CHART_SERVICE,
        performer=[(4, "Dvořák"), (5, "dvorak")],
        recording_performer=[(70, 8)],
        music_service=[(1, "Stored name")],
        crawl_response=[
            make_response(
                1, "chart", 0, {"tracks": chart_tracks, "albums": {"data": [{"id": 9}]}}
            ),
            make_response(2, "album", 9, {"tracks": {"data": [{"id": 1}]}}),
            make_response(3, "chart_track", 1, {**track, "title": "Outdated"}),
            make_response(4, "chart_track", 1, track),
            make_response(5, "chart_track", 1, {"error": "busy"}, minute=1),
            make_response(6, "chart_track", 2, {"id": 2}),
        ],
    )
    assert collect_sorted_rows(catalog.song, "title") == [("T",), ("T",)]
    assert collect_sorted_rows(catalog.performer) == [
        (4, "Dvořák"),
        (5, "dvorak"),
        (9, "NOVÁ"),
    ]
    (first_id,), (second_id,) = collect_sorted_rows(catalog.recording, "recording_id")
    assert 70 < first_id < second_id
    assert collect_sorted_rows(catalog.recording_performer) == [
        (70, 8),
        (first_id, 4),
        (first_id, 9),
        (second_id, 4),
        (second_id, 9),
    ]
    assert collect_sorted_rows(catalog.recording_source) == [
        (first_id, 1, "1"),
        (second_id, 1, "1"),
    ]
    assert collect_sorted_rows(catalog.music_service) == [(1, "Stored name")]
    assert rejected == [("2", "no_artist"), ("3", "no_response")]


def test_playlist_ingest_loads_composer_and_date_precision(ingest):
    track = {
        "id": "a",
        "name": "T",
        "artists": [{"name": "B/A"}, {"name": "A"}],
        "album": {"release_date": "1999-05", "release_date_precision": "month"},
    }
    items = [{"track": {"id": "a"}}, {"track": None}, {"track": {"id": "a"}}]
    catalog, rejected = ingest(
        PLAYLIST_SERVICE,
        crawl_response=[
            make_response(1, "playlist_page", "p@0", {"items": items}),
            make_response(2, "playlist_track", "a", track),
            make_response(3, "playlist_track", "unlisted", {**track, "id": "unlisted"}),
        ],
    )
    assert (
        collect_sorted_rows(catalog.composer),
        collect_sorted_rows(catalog.performer),
    ) == ([(1, "B")], [(1, "A")])
    assert collect_sorted_rows(catalog.song) == [(1, 1, "T", None)]
    assert collect_sorted_rows(catalog.recording) == [(1, 1, date(1999, 5, 1), "month")]
    assert collect_sorted_rows(catalog.music_service) == [(2, "playlists")]
    assert rejected == []


def test_tag_ingest_deduplicates_pages(ingest):
    def make_page(page_number, *entries):
        return make_response(
            page_number, "tag_page", f"t@{page_number}", {"tracks": {"track": entries}}
        )

    artist = {"name": "A and B"}
    first_page = make_page(
        1, {"mbid": "a", "artist": artist}, {"mbid": "", "artist": artist}
    )
    second_page = make_page(2, {"mbid": "b", "artist": artist}, {"mbid": "c"})
    catalog, rejected = ingest(
        TAG_SERVICE, crawl_response=[first_page, first_page, second_page]
    )
    joined_df = catalog.recording_source.join(catalog.recording, "recording_id")
    assert collect_sorted_rows(joined_df, "source_id", "source_song_id") == [
        (3, "a"),
        (3, "b"),
    ]
    assert collect_sorted_rows(catalog.performer) == [(1, "A and B"), (2, "A and B")]
    assert rejected == [("t@2", "no_artist")]


def test_sequential_loads_assign_unique_ids(awkward_store, crawl):
    for source_id in SERVICE_NAMES:
        catalog = read_catalog(jobs.ingest_service(awkward_store, crawl, source_id))
    for name in ("composer", "performer", "song", "recording"):
        ids = collect_sorted_rows(catalog.table(name), f"{name}_id")
        assert (
            len(ids) == len(set(ids)) and max(ids)[0] <= catalog.last_ids[f"{name}_id"]
        )


def test_upsert_is_idempotent_after_interrupted_commit(spark, awkward_store, crawl):
    initial_count = open_catalog(spark, awkward_store.root).recording.count()
    with stopped_at_commit():
        jobs.upsert_tracks(awkward_store, crawl)
    inserted_df = jobs.upsert_tracks(awkward_store, crawl).rows.filter(
        "known_recording_id IS NULL"
    )
    rerun = jobs.upsert_tracks(awkward_store, crawl)
    assert rerun.rows.filter("known_recording_id IS NULL").isEmpty()
    assert (
        read_catalog(rerun.version).recording.count()
        == initial_count + inserted_df.count()
        > initial_count
    )


def test_performer_resolution_reuses_ids_on_rerun(awkward_store, crawl):
    first_run = jobs.resolve_crawled_performers(awkward_store, crawl)
    second_run = jobs.resolve_crawled_performers(awkward_store, crawl)
    assert not first_run.version.written("performer").isEmpty()
    assert second_run.version.written("performer").isEmpty()
    matched = collect_sorted_rows(second_run.rows, "performer_name", "existing_id")
    assert matched == collect_sorted_rows(
        first_run.rows, "performer_name", "performer_id"
    )


def test_recording_resolution_reinserts_only_undated_tracks_on_rerun(
    awkward_store, crawl
):
    jobs.resolve_crawled_recordings(awkward_store, crawl)
    rerun = jobs.resolve_crawled_recordings(awkward_store, crawl)
    assert set(
        collect_sorted_rows(rerun.version.written("recording"), "recorded_date")
    ) == {(None,)}


def test_rebuilt_catalog_has_no_dangling_foreign_keys(store, crawl):
    version = rebuild_catalog(store, crawl).version
    assert key_findings(read_catalog(version)).dropna(subset="missing_id").isEmpty()
    assert not version.read("recording").isEmpty()
    assert not version.read(jobs.REJECTED_TRACKS).isEmpty()


def test_failed_requests_are_listed_for_refetch(spark, store, folder_of):
    # The truncated body is synthetic test data.
    responses = [
        make_response(1, "album", "stale", {}),
        make_response(2, "album", "stale", {"error": 1}, minute=1),
        make_response(3, "album", "failed", '{"id'),
        make_response(3, "album", "failed", '{"id'),
    ]
    crawl = scan_table(spark, folder_of(crawl_response=responses), CRAWL_RESPONSE)
    version = jobs.validate_crawl(store, crawl)
    assert collect_sorted_rows(version.read(jobs.REQUESTS_TO_REFETCH)) == [
        ("album", "failed")
    ]
    rejected = collect_sorted_rows(
        version.read(jobs.REJECTED_RESPONSES), "response_id", "reason", "body"
    )
    assert rejected == [(2, "error_body", '{"error": 1}'), (3, "malformed", '{"id')]


def test_expected_pages_are_missing_until_fetched_successfully(spark, folder_of):
    def make_tag_page(total_pages):
        return {"tracks": {"@attr": {"totalPages": total_pages}}}

    responses = [
        make_response(1, "playlist_index", "o@0", {"next": "o@50"}),
        make_response(2, "playlist_index", "o@50", {"next": "o@100"}),
        make_response(3, "playlist_index", "p@0", {"next": None}),
        make_response(4, "playlist_page", "list@0", {"next": "list@100"}),
        make_response(5, "tag_page", "a@b@2", make_tag_page("4")),
        make_response(6, "tag_page", "a@b@3", {"error": 8}),
        make_response(7, "tag_page", "c@1", make_tag_page("many")),
        make_response(8, "tag_page", "d@1", make_tag_page(5000)),
    ]
    crawl = scan_table(spark, folder_of(crawl_response=responses), CRAWL_RESPONSE)
    assert collect_sorted_rows(listings.missing_requests(crawl)) == [
        ("playlist_index", "o@100", "never_fetched"),
        ("playlist_page", "list@100", "never_fetched"),
        ("tag_page", "a@b@1", "never_fetched"),
        ("tag_page", "a@b@3", "failed"),
        ("tag_page", "a@b@4", "never_fetched"),
        *sorted(("tag_page", f"d@{page}", "never_fetched") for page in range(2, 5001)),
    ]


@pytest.fixture
def land_lines(spark, tmp_path):
    """Return a helper that writes a file backdated by `age_seconds` and reads the full crawl."""

    def write_and_read_crawl(kind, age_seconds, *bodies):
        path = tmp_path / "landing" / f"kind={kind}" / f"{age_seconds}.jsonl"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(map(json.dumps, bodies)))
        os.utime(path, (1e9 - age_seconds, 1e9 - age_seconds))
        return read_crawl(spark, str(tmp_path / "landing"))

    return write_and_read_crawl


def test_ingest_deduplicates_json_lines_and_prefers_latest_file(store, land_lines):
    chart = {"tracks": {"data": [{"id": 1}]}}
    land_lines(
        "chart", 0, chart, chart, {"error": 1}, {"request_key": "other", "body": chart}
    )
    land_lines("chart_track", 0, {"id": 1, "title": "New", "artist": {"name": "A"}})
    crawl = land_lines(
        "chart_track", 60, {"id": 1, "title": "Old", "artist": {"name": "A"}}
    )
    catalog = read_catalog(jobs.ingest_service(store, crawl, CHART_SERVICE))
    assert collect_sorted_rows(catalog.song, "title") == [("New",), ("New",)]
    assert collect_sorted_rows(catalog.recording_source) == [(1, 1, "1"), (2, 1, "1")]


def test_ingest_deduplicates_redelivered_pages_and_rejects_unknown_kinds(
    store, land_lines
):
    def make_page(title, **page_attrs):
        entry = {"name": title, "mbid": title, "artist": {"name": "A"}}
        return {"tracks": {"@attr": {"page": "1", **page_attrs}, "track": [entry]}}

    def make_envelope(day, body):
        return {
            "request_key": "piano@1",
            "fetched_at": f"2024-01-0{day}T10:00:00",
            "body": body,
        }

    land_lines(
        "tag_page",
        60,
        make_page("Old"),
        make_envelope(2, json.dumps(make_page("Fetched later"))),
    )
    land_lines(
        "tag_page",
        0,
        make_page("New"),
        make_page("Opera", tag="opera"),
        make_envelope(1, make_page("Earlier")),
    )
    land_lines("tag_page", 30, make_envelope(3, {"error": 1}))
    crawl = land_lines("radio", 0, {"request_key": "station", "body": {}})
    version = jobs.ingest_service(store, crawl, TAG_SERVICE)
    assert collect_sorted_rows(version.read("song"), "title") == [
        ("Fetched later",),
        ("New",),
        ("Opera",),
    ]
    rejection_columns = ["kind", "request_key", "reason"]
    unknown_kind_row = ("radio", "station", "unknown_kind")
    assert collect_sorted_rows(
        version.read(jobs.REJECTED_TRACKS), *rejection_columns
    ) == [unknown_kind_row]
    rejected_df = jobs.validate_crawl(store, crawl).read(jobs.REJECTED_RESPONSES)
    assert collect_sorted_rows(rejected_df, *rejection_columns) == [
        unknown_kind_row,
        ("tag_page", "piano@1", "error_body"),
    ]


def test_json_lines_import_writes_typed_tables_and_quarantines_bad_lines(
    spark, store, tmp_path
):
    # The truncated line is synthetic test data.
    albums = '{"id": 4, "tracks": {"data": [{"id": 1}, null]}}\n{"id": 5, "tr\n'
    for kind, content in {"album": albums, "radio": "{}"}.items():
        (tmp_path / "landing" / f"kind={kind}").mkdir(parents=True)
        (tmp_path / "landing" / f"kind={kind}" / "part.jsonl").write_text(content)
    counts_df = jobs.import_crawl_lines(
        store, read_crawl_lines(spark, str(tmp_path / "landing"))
    )
    assert collect_sorted_rows(counts_df) == [
        ("album", 2, 1, 0, 1, 2),
        ("radio", 1, 0, 0, 1, 1),
    ]
    version = store.latest()
    assert collect_sorted_rows(version.read("crawl_album"), "id", "tracks.data.id") == [
        ("4", ["1", None])
    ]
    assert collect_sorted_rows(version.read(jobs.REJECTED_LINES)) == [
        ("album", '{"id": 5, "tr', "malformed")
    ]
