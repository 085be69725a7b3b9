"""Test merging of approved duplicate pairs against hand-computed results."""

from datetime import date
from random import Random

import pytest

from ritornel import open_catalog
from ritornel.plans.bootstrap.jobs import create_catalog
from ritornel.plans.dedupe.approved import REJECTED_PAIRS, merge_approved
from ritornel.plans.dedupe.jobs import merged_ids_table
from ritornel.schemas import CATALOG_TABLES
from ritornel.sources.catalog_store import attach_folder, read_catalog
from tests.comparison import collect_sorted_rows
from tests.stopping import stopped_at_commit
from tests.tables import make_timestamp

TABLES = {
    "performer": [(1, "Ann"), (2, "Anne"), (3, "Anna"), (4, "Bo"), (5, "Boe")],
    "recording": [
        (10, 7, None),
        (11, 8, date(1999, 1, 1)),
        (12, 8, None),
        (13, 8, None),
    ],
    "recording_performer": [
        (10, 3),
        (11, 2),
        (11, 99),
        (12, 4),
        (13, 5),
        (13, 5),
        (98, 2),
    ],
    "recording_source": [
        (10, 1, "a"),
        (11, 1, "a"),
        (12, 1, "A"),
        (13, 2, "b"),
        (13, 2, "b"),
    ],
    "popularity_measure": [
        (1, 1, make_timestamp(1), 5, 13),
        (2, 1, make_timestamp(2), 5, 12),
        (3, 1, make_timestamp(2), 5, 98),
    ],
}


def pairs(spark, rows):
    return spark.createDataFrame(rows, "kept BIGINT, duplicate BIGINT")


def collect_catalog_rows(version) -> dict:
    return {
        name: collect_sorted_rows(read_catalog(version).table(name))
        for name in CATALOG_TABLES
    }


def test_merges_transitively_into_lowest_id_and_preserves_other_rows(
    spark, store, folder_of
):
    before = create_catalog(store, open_catalog(spark, folder_of(**TABLES))).version
    performer_pairs = pairs(
        spark, [(3, 2), (2, 3), (1, 2), (4, 99), (99, 5), (4, 4), (None, 1)]
    )
    recording_pairs = pairs(spark, [(12, 11), (10, 11), (12, 11), (98, 13)])
    with stopped_at_commit():
        merge_approved(store, performer_pairs, recording_pairs)
    assert store.latest() == before

    version = merge_approved(store, performer_pairs, recording_pairs)
    merged = collect_catalog_rows(version)
    assert merged["performer"] == [(1, "Ann"), (4, "Bo"), (5, "Boe")]
    assert merged["recording"] == [(10, 7, None, None), (13, 8, None, None)]
    assert merged["recording_performer"] == [
        (10, 1),
        (10, 4),
        (10, 99),
        (13, 5),
        (98, 1),
    ]
    assert merged["recording_source"] == [(10, 1, "A"), (10, 1, "a"), (13, 2, "b")]
    assert [reading[4] for reading in merged["popularity_measure"]] == [13, 10, 98]
    assert version.written("popularity_measure").count() == 2
    assert collect_sorted_rows(version.read(merged_ids_table("performer"))) == [
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(version.read(merged_ids_table("recording"))) == [
        (11, 10),
        (12, 10),
    ]
    assert collect_sorted_rows(version.read(REJECTED_PAIRS)) == [
        ("performer", "4", "99", "unknown_id"),
        ("performer", "99", "5", "unknown_id"),
        ("performer", None, "1", "unknown_id"),
        ("recording", "98", "13", "unknown_id"),
    ]

    rerun_version = merge_approved(store, performer_pairs, recording_pairs)
    assert collect_catalog_rows(rerun_version) == merged
    assert rerun_version.read(merged_ids_table("recording")).count() == 2
    assert (
        rerun_version.read(REJECTED_PAIRS).filter("reason = 'merged_id'").count() == 5
    )


def test_long_unordered_chain_merges_into_one_row(spark, store, folder_of):
    ids = Random(1).sample(range(-500, 500), 300)
    attach_folder(store, folder_of(performer=[(n, str(n)) for n in ids]))
    version = merge_approved(store, pairs(spark, list(zip(ids, ids[1:]))))
    assert collect_sorted_rows(read_catalog(version).performer) == [
        (min(ids), str(min(ids)))
    ]


def test_cli_accepts_pairs_from_saved_report_and_csv(
    store, folder_of, tmp_path, command_line
):
    attach_folder(store, folder_of(**TABLES))
    (tmp_path / "names.csv").write_text("keep,drop,note\n4,5,typo\n1,two,\n")
    catalog_option = f"--catalog {store.root}"
    command_line(
        f"report linked_recording_groups {catalog_option} --save-to {tmp_path}/linked"
    )
    pair_options = (
        f"--performer-pairs {tmp_path}/names.csv --recording-pairs {tmp_path}/linked"
    )
    command_line(f"merge-approved {catalog_option} {pair_options}")
    version = store.latest()
    assert collect_sorted_rows(version.read(merged_ids_table("performer"))) == [(5, 4)]
    assert collect_sorted_rows(version.read(merged_ids_table("recording"))) == [
        (11, 10)
    ]
    assert collect_sorted_rows(version.read(REJECTED_PAIRS)) == [
        ("performer", "1", "two", "unknown_id")
    ]
    with pytest.raises(ValueError):
        merge_approved(store)
