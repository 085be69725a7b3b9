"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ritornel import open_catalog
from ritornel.operators.joins import skew_join
from ritornel.operators.merging import build_survivor_mapping
from ritornel.plans.bootstrap.jobs import create_catalog
from ritornel.plans.dedupe import review, stages
from ritornel.plans.quality import integrity, links
from ritornel.plans.reports import changes, charts, details, leaderboards
from ritornel.plans.reports.sql_functions import register_reports
from ritornel.plans.snapshot.readings import append_measures
from ritornel.plans.trends import comparisons, summaries
from ritornel.schemas import POPULARITY_PAYLOAD
from ritornel.sources.catalog_store import read_catalog
from ritornel.sources.payloads import read_popularity_payloads
from ritornel.sources.tables import scan_table
from tests.comparison import collect_sorted_rows


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def catalog(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return open_catalog(spark, awkward_dir)


@pytest.fixture
def hot_rows(spark, spread_out, configure):
    """Lower the AQE skew thresholds and return a DataFrame with a third of its rows on one key."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS k")


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(hot_rows, how):
    def get_final_plan(join_fn) -> str:
        joined = join_fn(
            hot_rows, hot_rows.groupBy("k").count().where("count > 0"), "k", how
        )
        result = joined.groupBy("k").agg(F.max(F.hash("*")))
        result.collect()
        return explain_plan(result)

    assert "skew=true" in get_final_plan(skew_join)
    assert "skew=true" not in get_final_plan(lambda df, *args: df.join(*args))


def test_survivor_mapping_uses_skew_join_for_hot_key(hot_rows):
    mapping = build_survivor_mapping(hot_rows, "id", col("k").cast("string"))
    assert len(mapping.collect()) == 19_999
    assert "skew=true" in explain_plan(mapping)


def test_identical_readings_are_assigned_ids_by_multiple_tasks(
    spark, catalog_of, spread_out
):
    df = spark.range(400, numPartitions=8)
    duplicates = df.selectExpr("1 recording_id", "1 pop_measure_type_id", "5 value")
    appended = append_measures(catalog_of(), duplicates).appended["popularity_measure"]
    assert len(appended.inputFiles()) > 6
    assert collect_sorted_rows(appended, "popularity_measure_id") == [
        (i + 1,) for i in range(400)
    ]


@pytest.mark.parametrize(
    "plan",
    [
        charts.top_recordings,
        details.measure_details,
        leaderboards.top_composers,
        leaderboards.top_performers,
        changes.changes_for_all_measures,
        comparisons.holiday_lift,
        summaries.heavy_keys,
        review.duplicate_groups,
        review.title_merge_conflicts,
        integrity.key_findings,
        links.service_overlap,
    ],
)
def test_plan_has_no_cartesian_joins_or_python_udfs(catalog, spread_out, plan):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", explain_plan(plan(catalog))
    )


def test_chart_prunes_partitions_and_applies_limit_before_shuffle(catalog, store):
    plan = explain_plan(
        charts.top_recordings(read_catalog(create_catalog(store, catalog).version))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*pop_date#\d+ = ", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_latest_day_lookup_scans_only_latest_partition(catalog, store):
    version = create_catalog(store, catalog).version
    last_day = version.partitions("popularity_measure")[-1]
    plan = explain_plan(charts.top_recordings(read_catalog(version)))
    assert set(re.findall(r"/pop_date=([\w-]+)", plan)) == {last_day}


def test_sql_song_history_filters_readings_before_shuffle(spark, catalog, spread_out):
    register_reports(catalog)
    plan = explain_plan(spark.sql("SELECT * FROM song_history('Frostbell Carol')"))
    plan_above_scan = plan[: plan.index("popularity_measure.parquet")]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_above_scan.rpartition(" Exchange ")[2]
    )


def test_changes_for_all_measures_scans_readings_once(catalog):
    plan = explain_plan(changes.changes_for_all_measures(catalog))
    assert plan.count("popularity_measure.parquet") == 1


def test_sql_arguments_are_pushed_down_to_scan_and_limit(spark, catalog):
    register_reports(catalog)
    change_plan = explain_plan(spark.sql("SELECT * FROM composer_popularity_change(2)"))
    assert "EqualTo(pop_measure_type_id,2)" in change_plan
    leaderboard_plan = explain_plan(spark.sql("SELECT * FROM top_composers(1, 7)"))
    assert re.search("WindowGroupLimit.* 7, Partial", leaderboard_plan)
    assert (
        "struct<pop_measure_type_id:bigint,value:bigint,recording_id:bigint>"
        in leaderboard_plan
    )


def test_each_payload_is_parsed_once(spark, awkward_dir):
    payloads = read_popularity_payloads(
        scan_table(spark, awkward_dir, POPULARITY_PAYLOAD)
    )
    assert explain_plan(payloads).count("from_json") == 1


def test_small_merge_remaps_readings_without_shuffle(catalog_of, spread_out):
    catalog = catalog_of(
        performer=[(1, "P")],
        recording=[(1, 1), (2, 1)],
        recording_performer=[(1, 1), (2, 1)],
        recording_source=[(1, 1, "a"), (2, 1, "b")],
        popularity_measure=[(1, 1, None, 5, 2)],
    )
    readings = stages.dedupe_catalog(catalog, ["recording"]).catalog.popularity_measure
    assert "hashpartitioning" not in explain_plan(readings)
    assert collect_sorted_rows(readings, "recording_id") == [(1,)]
