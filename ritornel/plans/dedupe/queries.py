"""Deduplicate a directory of tables in a temporary store and list duplicates for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, sort_array

from ritornel.catalog import Catalog
from ritornel.operators.joins import skew_join, with_child_counts
from ritornel.operators.merging import remap_foreign_key
from ritornel.plans.dedupe import approved, jobs, review, stages, variants
from ritornel.schemas import RECORDING_SOURCE
from ritornel.session import run_concurrently
from ritornel.sources.catalog_store import open_catalog, read_catalog, create_temp_store


def _merge_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Catalog, DataFrame]:
    version = jobs.dedupe(create_temp_store(spark, data_dir), [table])
    return read_catalog(version), version.read(jobs.merged_ids_table(table))


def _map_ids_to_survivors(
    survivors: DataFrame, id_column: str, mapping: DataFrame
) -> DataFrame:
    """Join every pre-merge id to its surviving row, whose id is returned as ``kept_id``."""
    survivor_rows = survivors.withColumnRenamed(id_column, "kept_id")
    id_map = survivor_rows.selectExpr(
        "kept_id AS old_id", "kept_id AS new_id"
    ).unionByName(mapping)
    return skew_join(id_map.toDF(id_column, "kept_id"), survivor_rows, "kept_id")


def _performers_by_recording(catalog: Catalog) -> DataFrame:
    performer_ids = sort_array(collect_set("performer_id")).alias("members")
    return catalog.recording_performer.groupBy("recording_id").agg(performer_ids)


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five merge stages; return surviving recordings with performers and child counts."""
    merged = read_catalog(jobs.dedupe(create_temp_store(spark, data_dir)))
    recordings = (
        skew_join(merged.recording, merged.song, "song_id", "left")
        .join(_performers_by_recording(merged), "recording_id", "left")
        .selectExpr(
            "recording_id",
            "song_id",
            "composer_id",
            "recorded_date",
            "concat_ws(',', members) AS performer_ids",
        )
    )
    return with_child_counts(
        recordings,
        "recording_id",
        num_links=merged.recording_source,
        num_readings=merged.popularity_measure,
    )


def dedupe_composers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate composers by name; return each composer's survivor and its song count."""
    merged, mapping = _merge_table(spark, data_dir, "composer")
    survivors = merged.composer.withColumnRenamed("composer_name", "kept_name")
    with_counts = with_child_counts(survivors, "composer_id", num_songs=merged.song)
    return _map_ids_to_survivors(with_counts, "composer_id", mapping)


def dedupe_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate performers by name; return each remaining credit and its pre-merge row count."""
    merged, mapping = _merge_table(spark, data_dir, "performer")
    original_credits = open_catalog(spark, data_dir).recording_performer
    credits = (
        remap_foreign_key(original_credits, "performer_id", mapping)
        .groupBy("recording_id", "performer_id")
        .agg(count("*").alias("num_credits"))
    )
    with_names = skew_join(credits, merged.performer, "performer_id", "left")
    return with_names.select(
        "recording_id", "performer_id", "performer_name", "num_credits"
    )


def dedupe_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate songs by title; return each song's survivor and its recording count."""
    merged, mapping = _merge_table(spark, data_dir, "song")
    survivors = merged.song.selectExpr(
        "song_id", "title AS kept_title", "composer_id AS kept_composer_id"
    )
    with_counts = with_child_counts(
        survivors, "song_id", num_recordings=merged.recording
    )
    return _map_ids_to_survivors(with_counts, "song_id", mapping)


def dedupe_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate recordings by performers; return each one's survivor and its child counts."""
    merged, mapping = _merge_table(spark, data_dir, "recording")
    child_tables = {
        "num_credits": merged.recording_performer.distinct(),
        "num_links": merged.recording_source,
        "num_readings": merged.popularity_measure,
    }
    with_counts = with_child_counts(merged.recording, "recording_id", **child_tables)
    return _map_ids_to_survivors(with_counts, "recording_id", mapping).selectExpr(
        "recording_id",
        "song_id",
        "kept_id",
        "recorded_date AS kept_date",
        *child_tables
    )


def dedupe_recording_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical links; return each link and the number of duplicates removed."""
    merged = read_catalog(
        jobs.dedupe(create_temp_store(spark, data_dir), ["recording_source"])
    )
    original_links = open_catalog(spark, data_dir).recording_source.withColumn(
        "change", lit(1)
    )
    deltas = original_links.unionByName(
        merged.recording_source.withColumn("change", lit(-1))
    )
    return deltas.groupBy(*RECORDING_SOURCE.columns).agg(
        F.sum("change").alias("num_removed")
    )


def dedupe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a before-and-after report for each merge stage, without publishing anything."""
    return stages.dedupe_catalog(open_catalog(spark, data_dir)).report()


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate groups in each table before any merge."""
    return review.duplicate_groups(open_catalog(spark, data_dir))


def title_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose deduplication would merge songs by different composers."""
    return review.title_merge_conflicts(open_catalog(spark, data_dir))


def linked_recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recordings that share track ids."""
    return variants.linked_recording_groups(open_catalog(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group performers whose names differ only by typos."""
    return variants.name_variant_groups(open_catalog(spark, data_dir).performer)


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of titles that share at least 80% of their words."""
    return variants.near_duplicate_titles(open_catalog(spark, data_dir).song)


def apply_reviewed_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all name variants and linked recordings; summarize each surviving recording."""
    approved_pairs = run_concurrently(
        spark,
        lambda: name_variant_groups(spark, data_dir),
        lambda: linked_recording_groups(spark, data_dir),
    )
    version = approved.merge_approved(
        create_temp_store(spark, data_dir), *approved_pairs
    )
    merged = read_catalog(version)
    mapping = version.read(jobs.merged_ids_table("recording"))
    with_counts = with_child_counts(
        merged.recording.join(_performers_by_recording(merged), "recording_id", "left"),
        "recording_id",
        num_absorbed=mapping.selectExpr("new_id AS recording_id"),
        num_links=merged.recording_source,
        num_readings=merged.popularity_measure,
    )
    return with_counts.selectExpr(
        "recording_id",
        "song_id",
        "recorded_date",
        "num_absorbed + 1 AS num_merged",
        "concat_ws(',', members) AS performer_ids",
        "num_links",
        "num_readings",
    )
