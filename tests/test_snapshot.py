"""Tests for exactly-once processing in the snapshot job and the daily table upsert."""

import os
from pathlib import Path

from ritornel import open_catalog
from ritornel.crosscheck import load_statement
from ritornel.plans.snapshot import jobs
from ritornel.plans.snapshot.daily import DAILY_METRIC_COLUMNS, DAY_KEY
from ritornel.plans.snapshot.readings import append_measures
from ritornel.schemas import POPULARITY_PAYLOAD
from ritornel.sources.catalog_store import attach_folder, read_catalog
from ritornel.sources.tables import stream_table
from ritornel.streaming.snapshot import stream_snapshot
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.effort import measured
from tests.stopping import stopped_at_commit
from tests.tables import make_timestamp, land_rows

READING_COLUMNS = [
    "popularity_measure_id",
    "recording_id",
    "pop_measure_type_id",
    "value",
]


def test_failed_link_does_not_affect_other_links(store, folder_of):
    data_dir = folder_of(
        recording_source=[
            (1, 3, "a"),
            (2, 2, "b"),
            (3, 1, "c"),
            (4, 9, "d"),
            (5, 2, "B"),
        ],
        popularity_measure=[(50, 1, None, 1, 1)],
        popularity_payload=[
            (
                1,
                3,
                "a",
                make_timestamp(1),
                '{"track": {"playcount": "30", "listeners": null}}',
            ),
            (2, 2, "b", make_timestamp(2), '{"popularity": 7}'),
            (3, 1, "c", make_timestamp(2), '{"error": "quota"}'),
            (4, 9, "d", make_timestamp(2), '{"popularity": 7}'),
        ],
    )
    attach_folder(store, data_dir)
    version = jobs.take_snapshot(store, data_dir)
    readings = collect_sorted_rows(
        read_catalog(version).popularity_measure, *READING_COLUMNS
    )
    assert readings[0] == (50, 1, 1, 1) and [row[0] for row in readings] == [
        50,
        51,
        52,
        53,
    ]
    assert {row[1:] for row in readings[1:]} == {(1, 3, 30), (1, 4, None), (2, 2, 7)}
    assert version.partitions("popularity_measure") == ["2023-12-01", "2023-12-02"]
    failed_links = collect_sorted_rows(version.read(jobs.FAILED_LINKS))
    assert failed_links == [(3, 1, "c", 3, "error_body", '{"error": "quota"}')]
    unanswered_links = collect_sorted_rows(version.read(jobs.UNANSWERED_LINKS))
    assert unanswered_links == [
        (4, 9, "d", "unknown_service"),
        (5, 2, "B", "no_payload"),
    ]


def test_missing_date_column_defaults_to_current_timestamp(spark, catalog_of):
    undated = spark.sql(
        "SELECT 7 AS recording_id, 1 AS pop_measure_type_id, 5 AS value"
    )
    readings = append_measures(catalog_of(), undated).popularity_measure
    recent = readings.filter(
        "date BETWEEN localtimestamp() - INTERVAL 2 HOURS AND localtimestamp()"
    )
    assert collect_sorted_rows(recent, *READING_COLUMNS) == [(1, 7, 1, 5)]


def test_alternating_batch_and_streaming_runs_process_each_payload_once(
    spark, store, folder_of
):
    first_payload = (1, 1, "a", make_timestamp(5), '{"rank": 10}')
    late_payload = (2, 1, "a", make_timestamp(1), '{"rank": 20}')
    data_dir = folder_of(
        recording_source=[(7, 1, "a")], popularity_payload=[first_payload]
    )
    attach_folder(store, data_dir)
    for after_commit in (False, True):
        with stopped_at_commit(after=after_commit):
            jobs.take_snapshot(store, data_dir)
    land_rows(data_dir, "popularity_payload", [first_payload, late_payload])
    stream_snapshot(store, stream_table(spark, data_dir, POPULARITY_PAYLOAD))
    version = jobs.take_snapshot(store, data_dir)
    readings = collect_sorted_rows(
        read_catalog(version).popularity_measure, *READING_COLUMNS
    )
    assert readings == [(1, 7, 1, 10), (2, 7, 1, 20)]


def test_incremental_run_processes_only_late_arriving_payloads(store, folder_of):
    payloads = [
        (day, 1, "a", make_timestamp(day), f'{{"rank": {day}}}') for day in (1, 3, 2)
    ]
    data_dir = folder_of(recording_source=[(7, 1, "a")])
    attach_folder(store, data_dir)
    for batch in (payloads[:2], payloads[2:]):
        land_rows(data_dir, "popularity_payload", batch)
        version = jobs.take_snapshot(store, data_dir)
    assert collect_sorted_rows(
        version.written("popularity_measure"), *READING_COLUMNS
    ) == [(3, 7, 1, 2)]


def test_processed_files_are_not_read_again(store, folder_of, tmp_path):
    attach_folder(
        store, folder_of(recording_source=[(7, 1, "a"), (8, 1, "b"), (9, 1, "c")])
    )
    landing_dir = tmp_path / "100% new answers"
    land_rows(
        landing_dir,
        "popularity_payload",
        [(1, 1, "a", make_timestamp(1), '{"rank": 1}')],
    )
    jobs.take_snapshot(store, str(landing_dir))

    # Corrupt the file, preserving its size and timestamps, so that any attempt to read it fails.
    (processed_file,) = Path(landing_dir).glob("*/*.parquet")
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    land_rows(
        landing_dir,
        "popularity_payload",
        [(2, 1, "b", make_timestamp(1), '{"rank": 2}')],
    )
    for expected_new_rows in ([(2, 8, 1, 2)], []):
        version = jobs.take_snapshot(store, str(landing_dir))
        assert (
            collect_sorted_rows(version.written("popularity_measure"), *READING_COLUMNS)
            == expected_new_rows
        )
        assert collect_sorted_rows(version.read(jobs.UNANSWERED_LINKS)) == [
            (9, 1, "c", "no_payload")
        ]


def test_daily_upsert_is_independent_of_batching_and_interruptions(
    spark, store, awkward_dir
):
    readings = open_catalog(spark, awkward_dir).popularity_measure
    with stopped_at_commit(after=True):
        jobs.upsert_daily_readings(store, readings, num_loads=5)
    version = jobs.upsert_daily_readings(store, readings, num_loads=3)
    assert version.number == 4
    assert jobs.upsert_daily_readings(store, readings) == version
    daily_readings = version.read(jobs.DAILY_READINGS).select(
        *DAY_KEY, *DAILY_METRIC_COLUMNS
    )
    assert_matches_sql(
        daily_readings, awkward_dir, load_statement("upsert_daily_readings")
    )


def test_late_reading_rewrites_only_its_date_partition(store, catalog_of):
    initial_rows = [
        (1, 1, make_timestamp(1, 60), 10, 1),
        (2, 1, make_timestamp(2), 20, 1),
    ]
    jobs.upsert_daily_readings(
        store, catalog_of(popularity_measure=initial_rows).popularity_measure
    )
    updated_catalog = catalog_of(
        popularity_measure=[*initial_rows, (3, 1, make_timestamp(1), 30, 1)]
    )
    version = jobs.upsert_daily_readings(store, updated_catalog.popularity_measure)
    assert collect_sorted_rows(
        version.written(jobs.DAILY_READINGS), *DAILY_METRIC_COLUMNS
    ) == [(2, 10, 30, 20.0, 10)]
    assert version.read(jobs.DAILY_READINGS).count() == 2


def test_daily_upsert_shuffles_once_and_writes_few_files(
    spark, store, catalog_of, spread_out
):
    rows = [(n, 1, make_timestamp(1 + n % 10), n, n // 10) for n in range(2000)]
    readings = catalog_of(popularity_measure=rows).popularity_measure
    with measured(spark) as metrics:
        daily_readings = jobs.upsert_daily_readings(store, readings).read(
            jobs.DAILY_READINGS
        )
    assert len(rows) <= metrics.shuffled_rows < 1.1 * len(rows)
    assert daily_readings.count() == len(rows) and len(daily_readings.inputFiles()) < 20
