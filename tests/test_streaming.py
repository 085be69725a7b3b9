"""Streams give the batch result whatever the batches, the order of arrival and the stops."""

from concurrent.futures import ThreadPoolExecutor
from time import sleep

import pytest

from ritornel import open_catalog
from ritornel.crosscheck import expand_placeholders
from ritornel.schemas import CRAWL_RESPONSE, POPULARITY_MEASURE, POPULARITY_PAYLOAD
from ritornel.sources.tables import stream_table
from ritornel.streaming import (
    current,
    daily_stats,
    rankings,
    registry,
    retries,
    snapshot,
)
from ritornel.streaming.state import RUNNING_TABLES
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql, connect, collect_sorted_rows
from tests.stopping import stopped_at_commit
from tests.tables import make_timestamp, land_rows, make_response

# Per stored table: the job that keeps it and the landed table that the job follows.
STREAMS = {
    "popularity_measure": (snapshot.stream_snapshot, POPULARITY_PAYLOAD),
    registry.TRACK_REGISTRY: (registry.stream_track_registry, CRAWL_RESPONSE),
    retries.FAILING_BURSTS: (retries.stream_fetch_retries, POPULARITY_PAYLOAD),
    current.CURRENT_POPULARITY: (current.stream_current_popularity, POPULARITY_MEASURE),
    daily_stats.DAILY_MEASURE_STATS: (
        daily_stats.stream_daily_stats,
        POPULARITY_MEASURE,
    ),
    rankings.DAILY_CHARTS: (rankings.stream_daily_charts, POPULARITY_MEASURE),
    rankings.COMPOSER_LEADERBOARD: (
        rankings.stream_composer_leaderboard,
        POPULARITY_MEASURE,
    ),
}
NEW_READINGS_SQL = (
    "SELECT * EXCLUDE (popularity_measure_id) FROM (${popularity_snapshot})"
)


def read_table(version, name):
    return (
        RUNNING_TABLES[name].read(version)
        if name in RUNNING_TABLES
        else version.read(name)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_lateness_and_stops_do_not_matter(
    spark, awkward_store, awkward_dir, tmp_path, name
):
    job, table = STREAMS[name]
    lookups = (
        [open_catalog(spark, awkward_dir)]
        if job.__module__ == rankings.__name__
        else []
    )
    shuffled = generate_edge_case_tables()[table.name]

    def run():
        landed = stream_table(spark, str(tmp_path), table, max_files_per_batch=1)
        return job(awkward_store, landed, *lookups)

    for part, after in enumerate([True, False]):
        land_rows(tmp_path, table.name, shuffled[part::3])
        with stopped_at_commit(after=after):
            run()
    land_rows(tmp_path, table.name, shuffled[2::3])
    version = run()
    assert version.number == 4 and run() == version

    sql = expand_placeholders(
        NEW_READINGS_SQL if name == "popularity_measure" else f"${{{name}}}"
    )
    stored = read_table(version, name)
    assert_matches_sql(
        stored.select(*connect(awkward_dir).sql(sql).columns), awkward_dir, sql
    )
    assert stored.distinct().count() == stored.count() > 0


@pytest.mark.parametrize(
    "name, state",
    [
        (registry.TRACK_REGISTRY, [registry.TRACK_REGISTRY]),
        (current.CURRENT_POPULARITY, [current.CURRENT_POPULARITY]),
        (
            rankings.COMPOSER_LEADERBOARD,
            [rankings.SONGS_READ, rankings.COMPOSER_TOTALS],
        ),
    ],
)
def test_a_batch_writes_rows_in_proportion_to_itself(
    spark, store, folder_of, name, state
):
    job, table = STREAMS[name]
    size = 20_000
    folder = folder_of(
        composer=[(n, f"C{n}") for n in range(size // 2)],
        song=[(n, n // 2, "T") for n in range(size)],
        recording=[(n, n) for n in range(size)],
    )
    lookups = (
        [open_catalog(spark, folder)] if job.__module__ == rankings.__name__ else []
    )
    sql = expand_placeholders(f"${{{name}}}")

    def run(ids):
        readings = [
            (n, 1, make_timestamp(1, n % 977), n * n % 10_007, n % size) for n in ids
        ]
        responses = [
            make_response(n, "chart_track", n, {"id": n % size, "title": str(n)})
            for n in ids
        ]
        land_rows(
            folder, table.name, responses if table is CRAWL_RESPONSE else readings
        )
        version = job(store, stream_table(spark, folder, table), *lookups)
        stored = read_table(version, name).select(*connect(folder).sql(sql).columns)
        assert_matches_sql(stored, folder, sql)
        return version

    before = run(range(size - 250))
    after = run(range(size - 250, size + 250))
    for kept in state:
        assert set(before.folders(kept)) < set(after.folders(kept))
        assert 0 < after.written(kept).count() <= 500


def test_appended_rows_are_folded_once_they_double_a_table_or_on_request(
    spark, store, tmp_path, command_line, capsys
):
    def run(first_id, num_series):
        readings = [
            (first_id + n, 1, make_timestamp(1, first_id), first_id, n)
            for n in range(num_series)
        ]
        land_rows(tmp_path, POPULARITY_MEASURE.name, readings)
        landed = stream_table(spark, str(tmp_path), POPULARITY_MEASURE)
        return current.stream_current_popularity(store, landed).read(
            current.CURRENT_POPULARITY
        )

    batches = [(100, 10), (200, 6), (300, 4), (400, 1)]
    assert [run(*batch).count() for batch in batches] == [10, 16, 10, 11]
    command_line(f"show current_popularity --store {store.root}")
    assert capsys.readouterr().out.count("[{") == 10
    command_line(f"compact --catalog {store.root}")
    stored = store.latest().read(current.CURRENT_POPULARITY).filter("recording_id = 0")
    assert collect_sorted_rows(
        stored, "current_value", "previous_value", "num_readings"
    ) == [(400, 300, 4)]
    assert run(500, 2).count() == 12


def test_a_late_attempt_joins_two_bursts_across_midnight(spark, store, tmp_path):
    def run(*attempts):
        land_rows(tmp_path, POPULARITY_PAYLOAD.name, list(attempts))
        landed = stream_table(spark, str(tmp_path), POPULARITY_PAYLOAD)
        bursts = retries.stream_fetch_retries(store, landed).read(
            retries.FAILING_BURSTS
        )
        return collect_sorted_rows(
            bursts, "first_at", "last_at", "num_attempts", "num_failed", "recovered"
        )

    failure = (1, 1, "a", make_timestamp(2, -4), None)
    success = (2, 1, "a", make_timestamp(2, 6), "{}")
    assert run(failure, success) == [
        (make_timestamp(2, -4), make_timestamp(2, -4), 1, 1, False)
    ]
    assert run(failure, (3, 1, "a", make_timestamp(2, 1), "{}")) == [
        (make_timestamp(2, -4), make_timestamp(2, 6), 3, 1, True)
    ]


def test_with_an_interval_a_stream_keeps_taking_new_files(spark, store, tmp_path):
    land_rows(tmp_path, POPULARITY_MEASURE.name, [(1, 1, make_timestamp(1), 10, 7)])
    landed = stream_table(spark, str(tmp_path), POPULARITY_MEASURE)
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            current.stream_current_popularity, store, landed, "0.2 seconds"
        )
        while not (spark.streams.active or running.done()):
            sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                land_rows(
                    tmp_path,
                    POPULARITY_MEASURE.name,
                    [(2, 1, make_timestamp(2), 30, 7)],
                )
                # The first wait may end with a look at the folder that began before the landing.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    table = running.result().read(current.CURRENT_POPULARITY)
    assert collect_sorted_rows(table, "current_value", "previous_value") == [(30, 10)]


def test_the_tables_exist_before_anything_lands_and_bad_responses_are_kept(
    spark, store, tmp_path
):
    (tmp_path / "crawl_response.parquet").mkdir()
    landed = stream_table(spark, str(tmp_path), CRAWL_RESPONSE)
    assert (
        registry.stream_track_registry(store, landed)
        .read(registry.TRACK_REGISTRY)
        .isEmpty()
    )
    land_rows(
        tmp_path, CRAWL_RESPONSE.name, [make_response(1, "chart", 1, {"error": 5})] * 2
    )
    rejected = registry.stream_track_registry(store, landed).read(
        registry.REGISTRY_REJECTS
    )
    assert collect_sorted_rows(rejected, "response_id", "reason", "body") == [
        (1, "error_body", '{"error": 5}')
    ]
