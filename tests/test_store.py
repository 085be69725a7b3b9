"""Tests for store versioning, intermediate tables and catalog creation."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ritornel import Store, open_catalog
from ritornel.plans.bootstrap.constraints import KeyViolation
from ritornel.plans.bootstrap.jobs import REJECTED_ROWS, create_catalog
from ritornel.schemas import CATALOG_TABLES
from ritornel.sources import files
from ritornel.sources.catalog_store import attach_folder, read_catalog, write_catalog
from ritornel.sources.scratch import (
    materialize,
    release_materialized,
    scratch_scope,
    get_checkpoint_dir,
)
from ritornel.sources.store import (
    Append,
    ConcurrentUpdateError,
    Replace,
    ReplacePartitions,
)
from tests.comparison import collect_sorted_rows
from tests.stopping import stopped_at_commit
from tests.tables import make_timestamp


def test_every_version_stays_readable(spark, store):
    writes = {"t": Append(spark.range(2)), "u": Append(spark.range(1))}
    first = store.latest().publish("one", writes)
    second = first.publish("two", {"t": Append(spark.range(5, 6))}, progress=7)
    second.publish("three", {"t": Replace(spark.range(9, 10))})
    contents = [
        collect_sorted_rows(store.version(number).read("t"))
        for number in store.version_numbers()
    ]
    assert contents == [[(0,), (1,)], [(0,), (1,), (5,)], [(9,)]]
    assert collect_sorted_rows(second.written("t")) == [(5,)]
    assert collect_sorted_rows(store.latest().read("u")) == [(0,)]
    assert store.latest().notes == {"progress": 7}


def test_partition_overwrite_preserves_other_partitions(spark, store):
    def make_df(*days):
        rows = [(day and date(2024, 1, day), len(days)) for day in days]
        return spark.createDataFrame(rows, "d date, n int")

    first = store.latest().publish("one", {"t": Append(make_df(1, 2, 3, None), "d")})
    replaced_dates = [date(2024, 1, 2), date(2024, 1, 3)]
    second = first.publish(
        "two", {"t": ReplacePartitions(make_df(2), "d", replaced_dates)}
    )
    assert collect_sorted_rows(second.read("t")) == [
        (date(2024, 1, 1), 4),
        (date(2024, 1, 2), 1),
        (None, 4),
    ]
    unchanged_dates = [date(2024, 1, 1)]
    assert (
        second.read("t", unchanged_dates).inputFiles()
        == first.read("t", unchanged_dates).inputFiles()
    )
    assert store.unused_folders(keep=2) == []
    assert store.unused_folders() == [
        f"{store.root}/t/{first.segment}/d={day}" for day in replaced_dates
    ]


def test_publish_commits_nothing_when_one_table_write_fails(spark, store):
    failing_df = spark.range(1).selectExpr("int(raise_error('broken on purpose')) AS n")
    with pytest.raises(Exception, match="broken on purpose"):
        store.latest().publish(
            "job", {"good": Append(spark.range(3)), "bad": Append(failing_df)}
        )
    assert store.version_numbers() == []
    assert any("/good/" in folder for folder in store.unused_folders())


def test_publish_from_stale_version_raises_concurrent_update_error(spark, store):
    base_version = store.latest()
    base_version.publish("first", {"t": Append(spark.range(1))})
    with pytest.raises(ConcurrentUpdateError):
        base_version.publish("second", {"t": Append(spark.range(5))})
    assert store.latest().read("t").count() == 1


def test_exactly_one_concurrent_commit_succeeds(store, monkeypatch):
    jobs = list("abcdefgh")
    write_bytes = files.write_bytes
    write_barrier = Barrier(len(jobs))

    def write_and_wait(*args):
        write_bytes(*args)
        write_barrier.wait(60)

    monkeypatch.setattr(files, "write_bytes", write_and_wait)
    for _ in range(25):
        base_version = store.latest()
        with ThreadPoolExecutor(len(jobs)) as pool:
            futures = {job: pool.submit(base_version.publish, job, {}) for job in jobs}
        assert (
            futures.pop(store.latest().job).result().number == base_version.number + 1
        )
        assert all(
            isinstance(future.exception(), ConcurrentUpdateError)
            for future in futures.values()
        )


def test_release_materialized_deletes_only_intermediate_tables(spark, catalog_of):
    source_df = catalog_of(composer=[(1, "A")]).composer
    materialized_df = materialize(spark.range(3))
    materialized_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    release_materialized(source_df, materialized_df, materialized_df)
    assert not materialized_file.exists() and source_df.count() == 1


def test_opening_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.existing(spark, str(tmp_path / "nowhere"))


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not scoped_file.exists() and outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"


def test_catalog_append_writes_only_new_rows(spark, awkward_store):
    version = awkward_store.latest()
    before = read_catalog(version)
    new_song_df = spark.sql("SELECT 99 AS song_id, 'Encore' AS title")
    published = write_catalog(version, "job", before.append(song=new_song_df))
    assert list(published.tables) == ["song"]
    assert collect_sorted_rows(published.read("song")) == [(99, None, "Encore", None)]
    assert read_catalog(published).song.count() == before.song.count() + 1


def test_last_ids_include_dangling_foreign_keys_and_appended_rows(spark, catalog_of):
    catalog = catalog_of(
        recording=[(5, 1)], popularity_measure=[(1, 1, make_timestamp(1), 1, 8)]
    )
    catalog_with_ids = catalog.with_last_ids("recording_id", "composer_id")
    assert catalog_with_ids.last_ids == {"recording_id": 8, "composer_id": 0}
    updated_catalog = catalog_with_ids.append(
        recording=spark.sql("SELECT 20 AS recording_id, 1 AS song_id")
    )
    assert updated_catalog.with_last_ids("recording_id").last_ids["recording_id"] == 20


def test_create_catalog_copies_source_and_partitions_readings_by_day(
    spark, store, awkward_dir
):
    source = open_catalog(spark, awkward_dir)
    create_catalog(store, source)
    target = open_catalog(spark, store.root)
    for name in CATALOG_TABLES:
        assert target.table(name).dtypes == source.table(name).dtypes
        assert collect_sorted_rows(target.table(name)) == collect_sorted_rows(
            source.table(name)
        )
    assert "2023-12-24" in store.latest().partitions("popularity_measure")
    with pytest.raises(FileExistsError):
        attach_folder(store, awkward_dir)


def test_create_catalog_seeds_lookup_tables_after_interrupted_commit(store):
    with stopped_at_commit():
        create_catalog(store)
    assert store.version_numbers() == []
    catalog = read_catalog(create_catalog(store).version)
    assert (catalog.music_service.count(), catalog.pop_measure_type.count()) == (4, 5)


def test_load_fails_on_null_or_conflicting_primary_keys(store, catalog_of):
    source = catalog_of(composer=[(1, "A"), (1, "A"), (1, "a")], song=[(None, 1, "T")])
    with pytest.raises(
        KeyViolation, match="composer has 1 .* repeat.*song has 1 .* null"
    ):
        create_catalog(store, source)
    assert store.version_numbers() == []


def test_load_removes_exact_duplicates_except_in_recording_source(store, catalog_of):
    source = catalog_of(
        song=[(1, None, "T")] * 2,
        recording_performer=[(1, 1), (1, 1), (1, 1), (1, 2)],
        recording_source=[(1, 1, "a")] * 2,
    )
    version, profiles = create_catalog(store, source)
    assert collect_sorted_rows(version.read("recording_performer")) == [(1, 1), (1, 2)]
    counts = collect_sorted_rows(
        profiles.filter("num_rows > 0"), "table_name", "num_rows", "num_refused"
    )
    assert counts == [
        ("recording_performer", 2, 2),
        ("recording_source", 2, 0),
        ("song", 1, 1),
    ]
    assert collect_sorted_rows(version.read(REJECTED_ROWS)) == [
        ("recording_performer", '{"recording_id":1,"performer_id":1}', 2, "exact_copy"),
        ("song", '{"song_id":1,"title":"T"}', 1, "exact_copy"),
    ]
