"""Test that compaction reduces file counts, preserves rows, and lets incremental jobs resume."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from ritornel.plans.compaction.jobs import compact_store
from ritornel.plans.compaction.layout import daily_compaction_report
from ritornel.plans.snapshot import jobs as snapshot
from ritornel.sources.catalog_store import attach_folder, read_catalog, write_catalog
from ritornel.sources.payloads import PAYLOAD_FEED
from ritornel.sources.store import Append, Version
from ritornel.streaming.snapshot import stream_snapshot
from tests.comparison import collect_sorted_rows
from tests.stopping import stopped_at_commit
from tests.tables import make_timestamp, land_rows, land_lines

READINGS_TABLE = "popularity_measure"


def append(
    store, ids: range, day: str = "id % 2", recording: str = "id % 3"
) -> Version:
    """Append one reading per id. `day` is a SQL expression for the day offset from 2023-12-01."""
    readings = store.spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        "id AS popularity_measure_id",
        "1 AS pop_measure_type_id",
        f"timestampadd(DAY, {day}, TIMESTAMP_NTZ '2023-12-01 23:59:59.999999') AS date",
        "nullif(xxhash64(id) >> 40, xxhash64(0L) >> 40) AS value",
        f"{recording} AS recording_id",
    )
    version = store.latest()
    return write_catalog(
        version, "load", read_catalog(version).append(**{READINGS_TABLE: readings})
    )


def files_per_folder(version: Version, name: str = READINGS_TABLE) -> list[list[Path]]:
    folders = sorted(
        version.folders(name), key=lambda folder: folder.rpartition("=")[2]
    )
    return [sorted(Path(folder).glob("*.parquet")) for folder in folders]


def test_compacts_fifty_appends_into_one_file_per_partition_and_preserves_rows(store):
    for start in range(0, 150, 3):
        before = append(store, range(start, start + 3), day="nullif(id % 3, 2)")
    after = compact_store(store)
    assert len(before.folders(READINGS_TABLE)) == 150
    assert list(map(len, files_per_folder(after))) == [1, 1, 1]
    assert collect_sorted_rows(after.read(READINGS_TABLE)) == collect_sorted_rows(
        before.read(READINGS_TABLE)
    )
    assert after.read(READINGS_TABLE).schema == before.read(READINGS_TABLE).schema
    assert after.notes == before.notes
    report_rows = collect_sorted_rows(
        daily_compaction_report(before, after).drop("avg_value")
    )
    assert report_rows == [
        ("2023-12-01", 50, 50, 1, 50, 1, 0, 147, 49),
        ("2023-12-02", 50, 50, 1, 50, 1, 1, 148, 50),
        ("undated", 50, 50, 1, 50, 1, 2, 149, 50),
    ]


def test_skips_compacted_partitions_and_rerun_is_noop(store):
    append(store, range(9), day="id % 3")
    fragmented = append(store, range(9, 12), day="0")
    first = compact_store(store)
    assert (
        len(
            set(first.folders(READINGS_TABLE)) & set(fragmented.folders(READINGS_TABLE))
        )
        == 2
    )
    assert compact_store(store) == first

    append(store, range(12, 14), day="1")
    assert compact_store(store, min_appends=3).job == "load"
    second = compact_store(store)
    assert collect_sorted_rows(
        second.written(READINGS_TABLE), "popularity_measure_id"
    ) == [(n,) for n in (1, 4, 7, 12, 13)]
    assert (
        len(second.folders(READINGS_TABLE)) == 3
        and second.read(READINGS_TABLE).count() == 14
    )


def test_splits_large_skewed_partition_into_balanced_sorted_files(store, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    for ids in (range(20_000), range(20_000, 40_000)):
        append(
            store,
            ids,
            day="if(id % 1000 = 0, 1, 0)",
            recording="if(id % 2 = 0, 7, id % 5000)",
        )
    version = compact_store(store, file_bytes=100_000)
    large_partition, small_partition = (
        [pq.read_table(file) for file in files] for files in files_per_folder(version)
    )
    row_counts = [table.num_rows for table in large_partition]
    assert (
        len(small_partition) == 1
        and len(large_partition) > 2
        and sum(row_counts) == 39_960
    )
    assert max(row_counts) < 1.1 * min(row_counts)
    assert all(
        table["recording_id"].equals(table["recording_id"].sort())
        for table in large_partition
    )
    assert compact_store(store, file_bytes=100_000) == version


def test_compacts_single_folder_partition_with_many_small_files(store, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    assert list(map(len, files_per_folder(append(store, range(9), day="0")))) == [5]
    assert list(map(len, files_per_folder(compact_store(store)))) == [5]
    assert compact_store(store).number == 2
    append(store, range(9, 18), day="1")
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    assert list(map(len, files_per_folder(compact_store(store)))) == [5, 1]


def test_interrupted_or_lossy_run_commits_nothing_and_can_be_retried(
    store, monkeypatch
):
    append(store, range(4))
    before = append(store, range(4, 8))
    rows = collect_sorted_rows(before.read(READINGS_TABLE))
    with stopped_at_commit():
        compact_store(store)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="other rows"
    ):
        patch.setattr(
            Version, "written", lambda version, name: version.read(name).limit(1)
        )
        compact_store(store)
    assert store.latest() == before
    after = compact_store(store)
    assert (
        collect_sorted_rows(after.read(READINGS_TABLE))
        == collect_sorted_rows(before.read(READINGS_TABLE))
        == rows
    )
    assert {str(Path(folder).parent) for folder in before.folders(READINGS_TABLE)} <= {
        *store.unused_folders()
    }


def test_compare_contents_detects_one_microsecond_change(store, monkeypatch):
    append(store, range(4))
    before = append(store, range(4, 8))
    original_written = Version.written
    shifted_date = expr(
        "timestampadd(MICROSECOND, int(popularity_measure_id = 5), date)"
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="other rows"
    ):
        patch.setattr(
            Version,
            "written",
            lambda *args: original_written(*args).withColumn("date", shifted_date),
        )
        compact_store(store, compare_contents=True)
    assert store.latest() == before
    assert compact_store(store, compare_contents=True).job == "compact"


def test_compacts_only_small_folders_of_unpartitioned_table(spark, store):
    def append_log(start, end):
        df = spark.range(start, end, numPartitions=1).selectExpr(
            "map('id', xxhash64(id)) AS m"
        )
        return store.latest().publish("log", {"log": Append(df)})

    (large_folder,) = append_log(0, 20_000).folders("log")
    for start, end in ((0, 2), (2, 2), (2, 5)):
        append_log(start, end)
    version = compact_store(store, ["log"], file_bytes=200_000, compare_contents=True)
    assert large_folder in version.folders("log") and len(version.folders("log")) == 2
    assert (version.written("log").count(), version.read("log").count()) == (5, 20_005)
    with pytest.raises(ValueError, match="no tables"):
        compact_store(store, ["lag"])


def test_snapshot_resumes_after_all_tables_are_compacted(
    store, folder_of, command_line, capsys
):
    folder = folder_of(
        recording_source=[(7, 1, "a")],
        popularity_measure=[(50, 1, make_timestamp(1), 0, 7)],
    )
    attach_folder(store, folder)
    valid_payloads = [
        (n, 1, "a", make_timestamp(1, n), f'{{"rank": {n}}}') for n in range(1, 5)
    ]
    for n in range(3):
        land_lines(
            folder,
            "popularity_payload",
            [valid_payloads[n], (-n, 1, "a", make_timestamp(1), "<html>"), "{torn"],
        )
        before = snapshot.take_snapshot(store, folder)
    command_line(f"compact --preview --catalog {store.root}")
    assert (
        "in 3 files, to become 1" in capsys.readouterr().out
        and store.latest() == before
    )
    command_line(f"compact --compare-contents --catalog {store.root}")
    after = store.latest()
    for name in before.tables:
        assert list(map(len, files_per_folder(after, name))) == [1], name
        assert collect_sorted_rows(after.read(name)) == collect_sorted_rows(
            before.read(name)
        ), name

    land_rows(folder, "popularity_payload", valid_payloads)
    readings = read_catalog(snapshot.take_snapshot(store, folder)).popularity_measure
    assert collect_sorted_rows(readings, "popularity_measure_id", "value") == [
        (50 + n, n) for n in range(5)
    ]


def test_stream_compacts_accumulated_micro_batch_output(
    spark, store, folder_of, monkeypatch
):
    monkeypatch.setattr("ritornel.plans.compaction.jobs.CROWDED_APPENDS", 2)
    folder = folder_of(recording_source=[(7, 1, "a")])
    attach_folder(store, folder)
    for n in range(4):
        land_lines(
            folder,
            "popularity_payload",
            [(n % 3, 1, "a", make_timestamp(1), f'{{"rank": {n % 3}}}')],
        )
    version = stream_snapshot(
        store, PAYLOAD_FEED.stream(spark, folder, max_files_per_batch=1)
    )
    assert max(len(version.folders(name)) for name in version.tables) == 2
    assert collect_sorted_rows(version.read(READINGS_TABLE), "value") == [
        (0,),
        (1,),
        (2,),
    ]
    assert stream_snapshot(store, PAYLOAD_FEED.stream(spark, folder)) == version


def test_scheduled_snapshot_compacts_partition_at_append_threshold(
    store, folder_of, command_line, monkeypatch
):
    monkeypatch.setattr("ritornel.plans.compaction.jobs.CROWDED_APPENDS", 2)
    folder = folder_of(recording_source=[(7, 1, "a")])
    attach_folder(store, folder)
    for n in range(2):
        land_rows(
            folder,
            "popularity_payload",
            [(n, 1, "a", make_timestamp(1), f'{{"rank": {n}}}')],
        )
        command_line(f"snapshot --catalog {store.root} --landing {folder}")
    jobs = [store.version(number).job for number in store.version_numbers()]
    assert jobs == ["attach", "snapshot", "snapshot", "compact"]
    assert list(map(len, files_per_folder(store.latest()))) == [1]
