"""Candidate duplicates that exact name matching misses, listed for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, min_by, sort_array

from ritornel.catalog import Catalog
from ritornel.functions.text import fold, words
from ritornel.operators.components import connected_components, star_edges
from ritornel.operators.joins import skew_join
from ritornel.operators.merging import remap_foreign_key
from ritornel.operators.similarity import one_edit_edges, similar_sets
from ritornel.schemas import TRACK_KEY
from ritornel.sources.scratch import materialize


def linked_recording_groups(catalog: Catalog) -> DataFrame:
    """Group recordings that share a track id, directly or transitively."""
    links = skew_join(
        catalog.recording_source, catalog.recording, "recording_id", "semi"
    )
    components = connected_components(star_edges(links, TRACK_KEY, "recording_id"))
    singletons = catalog.recording.selectExpr(
        "recording_id", "song_id", "recording_id AS group_id"
    )
    members = remap_foreign_key(singletons, "group_id", components)
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), count_distinct("song_id").alias("num_songs")
    )
    return skew_join(members.drop("song_id"), group_stats, "group_id")


def name_variant_groups(performers: DataFrame, min_length: int = 8) -> DataFrame:
    """Transitively group performers whose names are one edit apart (a typo or an extra space).

    Case and accents are ignored. Names shorter than ``min_length`` only match equal names,
    because a single edit to a short name often produces a different name.
    """
    normalized = performers.withColumn("text", fold("performer_name"))
    variants = materialize(
        normalized.groupBy("text").agg(
            F.min("performer_id").alias("id"),
            min_by("performer_name", "performer_id").alias("spelling"),
            count("*").alias("num_performers"),
        )
    )
    components = connected_components(
        one_edit_edges(variants.filter(length("text") >= min_length))
    )
    members = remap_foreign_key(
        variants.withColumn("group_id", col("id")), "group_id", components
    )
    group_stats = members.groupBy("group_id").agg(
        min_by("spelling", "id").alias("group_name"),
        F.sum("num_performers").alias("group_size"),
        count("*").alias("num_variants"),
    )
    group_lookup = skew_join(
        members.select("text", "group_id"), group_stats, "group_id"
    )
    return skew_join(
        normalized.select("performer_id", "text"), group_lookup, "text"
    ).drop("text")


def near_duplicate_titles(songs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find title pairs with a word-set similarity of at least ``threshold``, such as live editions.

    Case, accents, word order and separators are ignored. Songs with identical word sets are
    represented by their lowest id.
    """
    titles = materialize(
        songs.groupBy(sort_array(words("title")).alias("tokens")).agg(
            F.min("song_id").alias("id"), min_by("title", "song_id").alias("title")
        )
    )
    pairs = similar_sets(titles, threshold).toDF("song_a", "song_b", "similarity")
    for side in ("a", "b"):
        title_lookup = titles.selectExpr(f"id AS song_{side}", f"title AS title_{side}")
        pairs = skew_join(pairs, title_lookup, f"song_{side}")
    return pairs.select("song_a", "song_b", "title_a", "title_b", "similarity")
