"""Tests that JSON Lines and table inputs give the same results. Malformed lines are synthetic."""

import gzip
import json
import os
from collections import defaultdict
from pathlib import Path

import pytest

from ritornel import Store, open_catalog
from ritornel.crosscheck import expand_placeholders, load_statement
from ritornel.plans.backfill import answers
from ritornel.plans.backfill import jobs as backfill
from ritornel.plans.backfill import queries as backfill_queries
from ritornel.plans.fetching.queries import publish_fetch_queue
from ritornel.plans.fetching.work_lists import WorkLists
from ritornel.plans.ingest.queries import validate_crawl_responses
from ritornel.plans.routines import queries as routines
from ritornel.plans.snapshot import jobs as snapshot
from ritornel.plans.snapshot import queries as snapshot_queries
from ritornel.session import map_concurrently
from ritornel.sources.catalog_store import attach_folder
from ritornel.sources.crawl import read_crawl
from ritornel.sources.landing import extract_errors
from ritornel.sources.payloads import PAYLOAD_FEED
from ritornel.streaming import retries
from ritornel.streaming.queries import stream_fetch_retries, stream_track_registry
from ritornel.streaming.snapshot import stream_snapshot
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.stopping import stopped_at_commit
from tests.tables import (
    make_timestamp,
    to_json_line,
    land_rows,
    land_lines,
    make_response,
    write_tables,
)
from tests.test_crosschecks import SQL_NAMES_BY_QUERY
from tests.test_plans import explain_plan

PAYLOAD = "popularity_payload"
SEARCH = "search_response"
CRAWL = "crawl_response"
TRUNCATED_LINE = '{"payload_id": 1, "search_id": 1, "source_id": 1'


def land_crawl_lines(
    folder: Path | str, responses: list[tuple], file_name: str = "part"
) -> None:
    lines_by_kind = defaultdict(list)
    for row in responses:
        lines_by_kind[row[2]].append(to_json_line(CRAWL, row))
    for kind, lines in lines_by_kind.items():
        (Path(folder) / f"kind={kind}").mkdir(exist_ok=True)
        (Path(folder) / f"kind={kind}" / file_name).write_text(
            "\n".join(lines), encoding="utf-8"
        )


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory) -> str:
    """Write the edge-case tables: two thirds of responses as JSON Lines, the rest as Parquet."""
    folder = tmp_path_factory.mktemp("lines")
    tables = generate_edge_case_tables()
    jsonl_rows = {
        name: tables[name][::3] + tables[name][1::3]
        for name in (PAYLOAD, SEARCH, CRAWL)
    }
    land_crawl_lines(folder, jsonl_rows[CRAWL])
    for name in (PAYLOAD, SEARCH):
        land_lines(folder, name, [TRUNCATED_LINE, *jsonl_rows[name]])
    return write_tables(
        folder, **tables | {name: tables[name][2::3] for name in jsonl_rows}
    )


def test_query_results_match_for_json_lines_and_tables(spark, lines_dir, awkward_dir):
    def check_query(query) -> None:
        assert_matches_sql(
            query(spark, lines_dir),
            awkward_dir,
            load_statement(SQL_NAMES_BY_QUERY[query]),
        )

    queries = [
        routines.catalog_maintenance_cycle,
        routines.nightly_refresh_chart,
        publish_fetch_queue,
        validate_crawl_responses,
        backfill_queries.backfill_composers,
        backfill_queries.build_search_queries,
        snapshot_queries.quarantine_snapshot_failures,
        snapshot_queries.fetch_work_list,
        stream_fetch_retries,
        stream_track_registry,
    ]
    map_concurrently(spark, check_query, queries)


def test_full_refresh_results_match_for_json_lines_and_tables(
    spark, lines_dir, awkward_dir
):
    def run_refresh(folder: str) -> list[tuple]:
        # Drop song_id: new IDs are nondeterministic, and existing IDs also appear in another column.
        return collect_sorted_rows(
            routines.refresh_catalog_and_reports(spark, folder).drop("song_id")
        )

    from_lines, from_tables = map_concurrently(
        spark, run_refresh, [lines_dir, awkward_dir]
    )
    assert from_lines == from_tables != []


def test_parsing_preserves_text_and_microseconds_and_reports_rejection_reasons(
    spark, tmp_path
):
    edge_case_row = (
        -(2**63),
        1,
        ' a"\\ \x85🎻\r\n',
        make_timestamp(1).replace(microsecond=1),
        '{"rank":\n 5}',
    )
    valid_line = to_json_line(PAYLOAD, (2, 1, "b", make_timestamp(1), None))
    inline_body_line = (
        '{"payload_id": "3", "source_id": 1, "source_song_id": 77, "error": "ignored", '
    )
    inline_body_line += (
        '"fetched_at": "2023-12-01 00:00:00", "body": {"rank":9007199254740993}}'
    )
    bad_lines = dict.fromkeys(
        [valid_line[:-1], valid_line + valid_line, f"[{valid_line}]", "null", "<html>"],
        "bad_line",
    )
    for field, value in (
        ("payload_id", 1.5),
        ("fetched_at", "noon"),
        ("source_song_id", None),
    ):
        bad_lines[json.dumps(json.loads(valid_line) | {field: value})] = "bad_member"
    land_lines(tmp_path, PAYLOAD, [edge_case_row, "", " \t", valid_line, *bad_lines])
    nested_dir = tmp_path / f"{PAYLOAD}.jsonl" / "day=2" / "late"
    nested_dir.mkdir(parents=True)
    (nested_dir / "[1].jsonl.gz").write_bytes(
        gzip.compress(f"{inline_body_line}\r\n".encode())
    )

    paths = [file.path for file in PAYLOAD_FEED.files(spark, str(tmp_path)).collect()]
    for landed_df in (
        PAYLOAD_FEED.read(spark, str(tmp_path)),
        PAYLOAD_FEED.read_files(spark, paths),
    ):
        assert collect_sorted_rows(PAYLOAD_FEED.responses(landed_df)) == [
            edge_case_row,
            (2, 1, "b", make_timestamp(1), None),
            (3, 1, "77", make_timestamp(1), '{"rank":9007199254740993}'),
        ]
        assert collect_sorted_rows(
            extract_errors(landed_df), "line", "reason"
        ) == sorted(bad_lines.items())


def test_lines_are_parsed_once_without_shuffle(spark, lines_dir):
    plan = explain_plan(PAYLOAD_FEED.stream(spark, lines_dir))
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_feed_accepts_single_file_and_raises_when_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PAYLOAD_FEED.read(spark, str(tmp_path))
    row = (1, 1, "a", make_timestamp(1), "{}")
    (tmp_path / f"{PAYLOAD}.jsonl").write_text(to_json_line(PAYLOAD, row))
    (file,) = PAYLOAD_FEED.files(spark, str(tmp_path)).collect()
    assert collect_sorted_rows(
        PAYLOAD_FEED.responses(PAYLOAD_FEED.read_files(spark, [file.path]))
    ) == [row]


def test_json_lines_stream_handles_restarts_and_late_files(
    spark, awkward_store, awkward_dir, tmp_path
):
    payloads = sorted(
        generate_edge_case_tables()[PAYLOAD], key=lambda row: row[3], reverse=True
    )
    batch_size = len(payloads) // 3

    def run_stream():
        return stream_snapshot(
            awkward_store, PAYLOAD_FEED.stream(spark, str(tmp_path), 1)
        )

    for batch_index, after_commit in enumerate([True, False]):
        land_lines(
            tmp_path,
            PAYLOAD,
            [
                TRUNCATED_LINE,
                *payloads[batch_index * batch_size :][:batch_size],
                TRUNCATED_LINE,
            ],
        )
        with stopped_at_commit(after=after_commit):
            run_stream()
    land_lines(tmp_path, PAYLOAD, payloads[2 * batch_size :] + payloads[:9])
    version = run_stream()
    assert version.number == 4 and run_stream() == version

    readings_df = version.read("popularity_measure")
    sql = expand_placeholders(
        "SELECT * EXCLUDE (popularity_measure_id) FROM (${popularity_snapshot})"
    )
    outcomes_df = snapshot.snapshot_outcomes(version)
    new_readings_df = outcomes_df.filter("outcome = 'reading'").drop(
        "outcome", "payload_id"
    )
    assert_matches_sql(new_readings_df, awkward_dir, sql)
    assert outcomes_df.filter("outcome = 'bad_line'").count() == 4
    assert readings_df.filter("pop_date != date(date)").isEmpty()
    ids = [
        reading_id
        for (reading_id,) in collect_sorted_rows(readings_df, "popularity_measure_id")
    ]
    existing_ids = [row[0] for row in generate_edge_case_tables()["popularity_measure"]]
    assert len(set(ids)) == len(ids) and ids[0] > max(existing_ids)


def test_batch_and_stream_quarantine_each_truncated_line_once(
    store, folder_of, tmp_path, command_line
):
    attach_folder(store, folder_of(recording_source=[(7, 1, "a"), (8, 1, "b")]))
    path_args = f"--catalog {store.root} --landing {tmp_path}"
    for n, command in enumerate(["stream-snapshot", "snapshot", "stream-snapshot"]):
        land_lines(
            tmp_path,
            PAYLOAD,
            [
                (n, 1, "a", make_timestamp(1), f'{{"rank": {n}}}'),
                TRUNCATED_LINE,
                TRUNCATED_LINE,
            ],
        )
        command_line(f"{command} {path_args}")
    version = store.latest()
    assert collect_sorted_rows(version.read("popularity_measure"), "value") == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        collect_sorted_rows(version.read(snapshot.BAD_PAYLOAD_LINES), "line")
        == [(TRUNCATED_LINE,)] * 6
    )
    assert collect_sorted_rows(version.read(snapshot.UNANSWERED_LINKS)) == [
        (8, 1, "b", "no_payload")
    ]

    output_store = Store(store.spark, str(tmp_path / "output"))
    command_line(f"stream retries --landing {tmp_path} --output {output_store.root}")
    assert output_store.latest().read(retries.BAD_ATTEMPT_LINES).count() == 6


def test_load_searches_is_idempotent_and_preserves_all_hits_in_order(
    store, tmp_path, command_line
):
    hits = [{"id": "x", "artists": [{"name": "B"}, None, {"name": "A"}]}, None]
    hits += [{"id": None, "artists": []}]
    old = (9, "q", make_timestamp(1), {"items": hits})
    new = (1, "q", make_timestamp(2), {"items": None})
    failed = (2, "q", make_timestamp(3), None)

    def make_raw_line(search_id, body):
        return json.dumps(
            dict(search_id=search_id, query="r", fetched_at="2024-01-08", body=body)
        )

    land_lines(
        tmp_path,
        SEARCH,
        [
            new,
            failed,
            failed,
            TRUNCATED_LINE,
            make_raw_line(3, '{"tracks": {'),
            make_raw_line(4, {}),
        ],
    )
    with stopped_at_commit():
        answers.load_searches(store, str(tmp_path))
    answers.load_searches(store, str(tmp_path))
    land_lines(tmp_path, SEARCH, [old, old, new, failed, TRUNCATED_LINE])
    land_rows(tmp_path, SEARCH, [old, (5, "r", make_timestamp(1), None)])
    for _ in range(2):
        command_line(f"load-searches --landing {tmp_path} --output {store.root}")

    version = store.latest()
    stored_rows = version.read(answers.SEARCH_RESPONSES).orderBy("search_id").collect()
    assert [row.tracks.asDict(True) for row in stored_rows] == [new[3], old[3]]
    assert collect_sorted_rows(
        answers.search_statuses(version).drop("query", "fetched_at")
    ) == [
        (1, "used", 0, None, None),
        (2, "error_body", 0, None, None),
        (3, "malformed", 0, None, None),
        (4, "bad_field", 0, None, None),
        (5, "error_body", 0, None, None),
        (9, "superseded", 3, "x", "B"),
        *[(None, "bad_line", None, None, None)] * 2,
    ]
    quarantined = dict(
        collect_sorted_rows(version.read(answers.INVALID_SEARCHES), "search_id", "line")
    )
    assert (quarantined[None], quarantined[2], quarantined[5]) == (
        TRUNCATED_LINE,
        to_json_line(SEARCH, failed),
        None,
    )


@pytest.mark.parametrize("loaded_first", [False, True])
def test_backfill_accepts_json_lines_or_preloaded_responses(
    store, folder_of, command_line, loaded_first
):
    folder = folder_of(song=[(1, None, "Air")], recording=[(5, 1)])
    attach_folder(store, folder)
    valid_response = (
        1,
        "track:Air",
        make_timestamp(1),
        {"items": [{"id": "x", "artists": [{"name": "Mira"}]}]},
    )
    land_lines(
        folder,
        SEARCH,
        [valid_response, (2, "track:Air", make_timestamp(2), None), TRUNCATED_LINE],
    )
    landing_dir = folder
    quarantine_table = backfill.REJECTED_SEARCHES
    if loaded_first:
        answers.load_searches(store, folder)
        landing_dir = store.root
        quarantine_table = answers.INVALID_SEARCHES
    command_line(f"backfill --catalog {store.root} --landing {landing_dir}")
    version = store.latest()
    assert collect_sorted_rows(version.read("composer"), "composer_name") == [("Mira",)]
    rejected = collect_sorted_rows(
        version.read(quarantine_table), "search_id", "reason"
    )
    assert rejected == [(2, "error_body"), (None, "bad_line")]


def test_redelivered_crawl_line_is_deduplicated_and_keeps_earliest_timestamp(
    spark, folder_of
):
    folder = folder_of(
        crawl_response=[make_response(1, "chart", 0, {"tracks": {"data": [{"id": 5}]}})]
    )
    failed = {
        "request_key": "5",
        "fetched_at": "2024-01-08T10:00:00",
        "body": {"error": 1},
    }
    old, new = ({"id": 6, "title": title} for title in ("Old", "New"))
    (Path(folder) / "kind=chart_track").mkdir()
    for mtime, bodies in enumerate([[failed, old], [new], [failed, old]], 10**9):
        file = Path(folder) / "kind=chart_track" / f"{mtime}.jsonl"
        file.write_text("\n".join(map(json.dumps, bodies)))
        os.utime(file, (mtime, mtime))

    statuses_df = validate_crawl_responses(spark, folder).filter("kind = 'chart_track'")
    counts = collect_sorted_rows(
        statuses_df, "request_key", "num_responses", "num_redelivered"
    )
    assert counts == [("5", 1, 1), ("6", 2, 1)]
    crawl = read_crawl(spark, folder)
    used_responses_df = crawl.join(
        statuses_df.selectExpr("used_response_id AS response_id"), "response_id"
    )
    assert collect_sorted_rows(used_responses_df, "body") == [(json.dumps(new),)]
    queue_df = WorkLists(open_catalog(spark, folder), folder).queue()
    assert collect_sorted_rows(queue_df, "kind", "request_key", "num_attempts") == [
        ("chart_track", "5", 1)
    ]
