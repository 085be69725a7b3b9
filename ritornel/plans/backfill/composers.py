"""Backfill missing composers from the search results for each song's recordings.

The playlist service lists a track's composer as its first artist. A song is backfilled only if the
top hits for its recordings all name exactly the same artist; otherwise the result is ambiguous.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from ritornel.catalog import Catalog
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import number_rows
from ritornel.plans.reports.details import performer_names
from ritornel.services import PLAYLIST_SERVICE
from ritornel.sources.searches import get_successful_searches, get_top_search_hits

FILLED = "filled"
AMBIGUOUS = "ambiguous"
NO_HIT = "no_hit"


def songs_missing_composer(catalog: Catalog) -> DataFrame:
    """Return the ``song_id`` and ``title`` of songs with no composer."""
    return catalog.song.filter("composer_id IS NULL").select("song_id", "title")


def build_search_queries(catalog: Catalog) -> DataFrame:
    """Build a search query for each recording of a song that has a title but no composer."""
    songs = songs_missing_composer(catalog).dropna(subset="title")
    artist_filter = concat(lit("artist:"), array_join("performer_names", " "))
    query = concat_ws(" ", concat(lit("track:"), "title"), artist_filter)
    recordings = skew_join(catalog.recording, songs, "song_id")
    with_performers = recordings.join(
        performer_names(catalog, recordings), "recording_id", "left"
    )
    return with_performers.select("song_id", "recording_id", query.alias("query"))


def search_work_list(catalog: Catalog, searches: DataFrame) -> DataFrame:
    """Return the searches a backfill needs; ``answered`` flags those with a successful response."""
    answered = (
        get_successful_searches(searches)
        .selectExpr("query", "true AS answered")
        .distinct()
    )
    required_searches = skew_join(
        build_search_queries(catalog), answered, "query", "left"
    )
    return required_searches.fillna({"answered": False})


def composer_consensus(catalog: Catalog, searches: DataFrame) -> DataFrame:
    """Return the candidate count and backfill ``status`` for each song with no composer.

    Filled songs also include ``composer_name`` and, for provenance, the lowest ``recording_id``
    with a hit and that hit's ``source_song_id``.
    """
    hit = struct(
        "recording_id", "source_song_id", col("artist_name").alias("composer_name")
    )
    candidates = (
        skew_join(build_search_queries(catalog), get_top_search_hits(searches), "query")
        .groupBy("song_id")
        .agg(
            count_distinct("artist_name").alias("num_candidates"),
            F.min(hit).alias("hit"),
        )
    )
    is_unique = col("num_candidates") == 1
    is_ambiguous = col("num_candidates") > 1
    return (
        songs_missing_composer(catalog)
        .join(candidates, "song_id", "left")
        .fillna({"num_candidates": 0})
        .withColumns(
            {
                "status": when(is_unique, FILLED)
                .when(is_ambiguous, AMBIGUOUS)
                .otherwise(NO_HIT),
                "hit": when(is_unique, col("hit")),
            }
        )
        .select("song_id", "num_candidates", "status", "hit.*")
    )


def backfill_metrics(consensus: DataFrame) -> DataFrame:
    """Return one row with the counts of searched, filled and ambiguous songs."""
    return consensus.agg(
        count("*").alias("num_searched"),
        count_if(col("status") == FILLED).alias("found_composer"),
        count_if(col("status") == AMBIGUOUS).alias("found_more_than_one_composer"),
    )


def apply_composer_backfill(catalog: Catalog, consensus: DataFrame) -> Catalog:
    """Assign a new composer to each filled song and link its matched recording to the source track.

    New composer ids are assigned in ``song_id`` order. Duplicate names are left for catalog
    deduplication to merge.
    """
    catalog = catalog.with_last_ids("composer_id")
    resolved = consensus.filter(col("status") == FILLED)
    offset = catalog.last_ids["composer_id"]
    filled, last_id = number_rows(resolved, ["song_id"], "composer_id", offset)
    new_composer_ids = filled.selectExpr("song_id", "composer_id AS found_id")
    songs = catalog.song.join(new_composer_ids, "song_id", "left")
    links = filled.withColumn("source_id", lit(PLAYLIST_SERVICE))
    return (
        catalog.replace(
            song=songs.withColumn("composer_id", coalesce("composer_id", "found_id"))
        )
        .append(composer=filled, recording_source=links)
        .issued(composer_id=last_id)
    )
