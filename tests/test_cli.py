"""End-to-end CLI tests, from catalog creation to report output."""

import pyarrow.parquet as pq
import pytest

from ritornel import Store, open_catalog
from ritornel.cli import main, scheduled_snapshot
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("command_line")


@pytest.fixture
def locations(monkeypatch, store, awkward_dir, tmp_path):
    monkeypatch.setenv("RITORNEL_CATALOG", store.root)
    monkeypatch.setenv("RITORNEL_LANDING", awkward_dir)
    monkeypatch.setenv("RITORNEL_OUTPUT", str(tmp_path / "output"))


def test_pipeline_runs_end_to_end(spark, locations, store, tmp_path, capsys):
    for command in (
        "create",
        "ingest --service playlists",
        "upsert",
        "dedupe --stages song",
    ):
        main(command.split())
    scheduled_snapshot({"source": "timer"}, None)
    main(
        [
            "report",
            "top_recordings",
            "--limit",
            "1",
            "--save-to",
            str(tmp_path / "chart"),
        ]
    )
    chart = spark.read.parquet(str(tmp_path / "chart")).collect()
    assert chart and {row.service_rank_noties for row in chart} == {1}

    capsys.readouterr()
    main(["versions", "--store", store.root])
    jobs = capsys.readouterr().out.split()[1::2]
    assert jobs == ["create", "ingest", "upsert", "dedupe", "snapshot"]
    main(["sql", "SELECT concat(count(*), ' readings') FROM popularity_measure"])
    num_readings = open_catalog(spark, store.root).popularity_measure.count()
    assert f"{num_readings} readings" in capsys.readouterr().out


def test_auxiliary_jobs_publish_to_output_store_and_previews_do_not_publish(
    spark, locations, awkward_store, tmp_path, capsys
):
    for command in (
        "validate",
        "stage",
        "documents",
        "daily",
        "audit",
        "stream leaderboard",
    ):
        main(command.split())
    main(["backfill", "--preview"])
    main(["dedupe", "--preview", "--stages", "composer"])
    output_store = Store(spark, str(tmp_path / "output"))
    assert (awkward_store.latest().number, output_store.latest().number) == (1, 6)
    capsys.readouterr()
    main(
        ["show", "composer_leaderboard", "--store", output_store.root, "--measure", "2"]
    )
    assert "avg_popularity" in capsys.readouterr().out


def test_fetch_queue_and_work_lists_are_readable_without_spark(
    locations, awkward_store, capsys
):
    main(["queue"])
    partition_dirs = capsys.readouterr().out.split()
    assert [path[-11:] for path in partition_dirs] == [
        f"source_id={n}" for n in (1, 2, 3, 4)
    ]
    assert all(
        "popularity" in pq.read_table(path)["kind"].to_pylist()
        for path in partition_dirs
    )
    for name in ("popularity", "crawl", "searches", "playlists"):
        main(["due", name])
        assert pq.read_table(capsys.readouterr().out.strip()).num_rows


def test_diff_reports_repaired_rows_and_song_export_is_paginated(
    spark, locations, awkward_store, tmp_path
):
    for command in ("repair", "diff --since 1", "documents --page-size 2"):
        main(command.split())
    published = Store(spark, str(tmp_path / "output")).latest()
    quarantined_ids = collect_sorted_rows(
        awkward_store.latest().read("faulty_recording_rows"), "recording_id"
    )
    assert (
        collect_sorted_rows(published.read("recording_changes"), "recording_id")
        == quarantined_ids
        != []
    )
    assert (
        max(len(page.recordings) for page in published.read("song_pages").collect())
        == 2
    )


@pytest.mark.parametrize(
    "command",
    [
        "snapshot --landing somewhere",
        "report composer_popularity_change --catalog somewhere",
        "report holiday_lift --limit 3 --catalog somewhere",
        "stream charts --landing somewhere --output elsewhere",
        "merge-approved --catalog somewhere",
    ],
)
def test_missing_or_invalid_options_exit_with_error(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code
