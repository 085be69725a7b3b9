"""Audit service links for ambiguous track mappings and title overlap between services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    when,
)

from ritornel.catalog import Catalog
from ritornel.functions.text import fold
from ritornel.operators.joins import skew_join
from ritornel.schemas import TRACK_KEY


def link_ambiguity(links: DataFrame) -> DataFrame:
    """Count track ids per recording and service, and how many are shared with other recordings."""
    distinct_links = links.groupBy("recording_id", *TRACK_KEY).agg(
        count("*").alias("copies")
    )
    shared_tracks = (
        links.groupBy(*TRACK_KEY)
        .agg((F.min("recording_id") < F.max("recording_id")).alias("shared"))
        .filter("shared")
    )
    is_unambiguous = count("*") == 1
    return (
        skew_join(distinct_links, shared_tracks, TRACK_KEY, "left")
        .groupBy("recording_id", "source_id")
        .agg(
            F.sum("copies").alias("num_links"),
            count("*").alias("num_track_ids"),
            is_unambiguous.alias("unambiguous"),
            when(is_unambiguous, F.min("source_song_id")).alias("sole_track_id"),
            count("shared").alias("num_shared_ids"),
        )
    )


def _count_titles_by_service_set(catalog: Catalog) -> DataFrame:
    """Count titles grouped by the exact set of services they are available on."""
    songs = catalog.song.dropna(subset="title").select(
        "song_id", fold("title").alias("title_key")
    )
    links = catalog.recording_source.join(
        broadcast(catalog.music_service), "source_id", "semi"
    )
    return (
        skew_join(links, skew_join(catalog.recording, songs, "song_id"), "recording_id")
        .groupBy("title_key")
        .agg(sort_array(collect_set("source_id")).alias("carriers"))
        .groupBy("carriers")
        .agg(count("*").alias("titles"))
    )


def service_overlap(catalog: Catalog) -> DataFrame:
    """Compute individual and shared title counts and the Jaccard index for each service pair."""
    service_ids = catalog.music_service.agg(collect_list("source_id")).scalar()
    # Add zero-count rows so that service pairs with no titles still appear in the output.
    zero_counts = catalog.music_service.selectExpr(
        "array(source_id) AS carriers", "0L AS titles"
    )
    on_a = "array_contains(carriers, source_a)"
    on_b = "array_contains(carriers, source_b)"
    return (
        _count_titles_by_service_set(catalog)
        .unionByName(zero_counts)
        .withColumn("services", service_ids)
        .withColumn("source_a", explode("services"))
        .withColumn("source_b", explode("services"))
        .filter("source_a < source_b")
        .groupBy("source_a", "source_b")
        .agg(
            expr(f"sum(if({on_a}, titles, 0))").alias("titles_a"),
            expr(f"sum(if({on_b}, titles, 0))").alias("titles_b"),
            expr(f"sum(if({on_a} AND {on_b}, titles, 0))").alias("titles_both"),
        )
        .withColumn(
            "jaccard",
            expr("try_divide(titles_both, titles_a + titles_b - titles_both)"),
        )
    )
