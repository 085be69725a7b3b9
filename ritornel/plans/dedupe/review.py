"""Reports of duplicate groups and merge conflicts to review before deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from ritornel.catalog import Catalog
from ritornel.functions.text import fold
from ritornel.operators.frames import union_all
from ritornel.operators.joins import skew_join, with_child_counts
from ritornel.plans.dedupe.stages import NAME_COLUMNS, STAGES, duplicate_key
from ritornel.schemas import CATALOG_TABLES

_LABEL_EXPRESSIONS = {
    **NAME_COLUMNS,
    "recording": "string(song_id)",
    "recording_source": "concat(source_id, ':', source_song_id)",
}


def _find_duplicate_groups(catalog: Catalog, table: str) -> DataFrame:
    id_column = CATALOG_TABLES[table].columns[0]
    return (
        catalog.table(table)
        .groupBy(duplicate_key(table).alias("key"))
        .agg(
            F.min(id_column).alias("first_id"),
            min_by(expr(_LABEL_EXPRESSIONS[table]), id_column).alias("label"),
            count("*").alias("num_rows"),
        )
        .filter("num_rows > 1 AND label IS NOT NULL")
        .selectExpr(f"'{table}' AS table_name", "first_id", "label", "num_rows")
    )


def duplicate_groups(catalog: Catalog) -> DataFrame:
    """Return each table's current duplicate groups, labelled from the row with the lowest id."""
    return union_all(_find_duplicate_groups(catalog, table) for table in STAGES)


def title_merge_conflicts(catalog: Catalog) -> DataFrame:
    """Find titles with conflicting composer names; count the recordings a merge would reassign."""
    composers = catalog.composer.withColumn("name_key", fold("composer_name"))
    titled_songs = catalog.song.dropna(subset="title")
    songs = with_child_counts(titled_songs, "song_id", recordings=catalog.recording)
    survivor_candidate = expr(
        "nvl2(composer_id, struct(song_id, title, composer_name), NULL)"
    )
    by_composer = (
        skew_join(songs, composers, "composer_id", "left")
        .groupBy(fold("title").alias("title_key"), "name_key")
        .agg(
            count("*").alias("num_songs"),
            expr("sum(nvl2(name_key, recordings, 0))").alias("attributed"),
            F.min(survivor_candidate).alias("first"),
        )
    )
    return (
        by_composer.groupBy("title_key")
        .agg(
            F.min("first").alias("kept"),
            F.sum("num_songs").alias("num_songs"),
            count("name_key").alias("num_composers"),
            expr("sum(attributed) - min_by(attributed, first)").alias("reassigned"),
        )
        .filter("num_composers > 1")
        .selectExpr(
            "kept.song_id AS kept_id",
            "kept.title",
            "kept.composer_name AS kept_composer_name",
            "num_songs",
            "num_composers",
            "reassigned AS num_reassigned_recordings",
        )
    )
