"""Joins that enrich readings with their song, composer, performers, measure and service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, broadcast, col, collect_list, sort_array

from ritornel.catalog import Catalog
from ritornel.operators.joins import skew_join


def named_credits(catalog: Catalog) -> DataFrame:
    """Return the credits of existing performers, with ``performer_name``."""
    return skew_join(catalog.recording_performer, catalog.performer, "performer_id")


def performer_list() -> Column:
    """Aggregate a recording's performer names in code point order, keeping duplicates."""
    return sort_array(collect_list("performer_name"))


def performer_names(catalog: Catalog, recordings: DataFrame | None = None) -> DataFrame:
    """Collect ``performer_names`` per credited recording, optionally limited to ``recordings``."""
    credits = catalog.recording_performer
    if recordings is not None:
        credits = skew_join(
            credits, recordings.select("recording_id"), "recording_id", "semi"
        )
    with_names = named_credits(catalog.replace(recording_performer=credits))
    return with_names.groupBy("recording_id").agg(
        performer_list().alias("performer_names")
    )


def flatten_performers(
    catalog: Catalog, recordings: DataFrame | None = None
) -> DataFrame:
    """Return ``performer_names`` as one comma-separated ``performers`` string per recording."""
    performers_col = array_join("performer_names", ", ").alias("performers")
    return performer_names(catalog, recordings).select("recording_id", performers_col)


def recording_songs(catalog: Catalog) -> DataFrame:
    """Inner join recordings to their songs."""
    return skew_join(catalog.recording, catalog.song, "song_id")


def attributed_recordings(catalog: Catalog) -> DataFrame:
    """Inner join recordings to their songs and composers."""
    songs = skew_join(
        catalog.song.dropna(subset="composer_id"), catalog.composer, "composer_id"
    )
    return skew_join(catalog.recording, songs, "song_id")


def measure_labels(catalog: Catalog, how: str = "inner") -> DataFrame:
    """Return each measure's ``measure_type`` and ``service_name``.

    Both source tables are small and fixed in size, so they are safe to broadcast.
    """
    labels = catalog.pop_measure_type.join(
        broadcast(catalog.music_service), "source_id", how
    )
    return broadcast(
        labels.select(
            "pop_measure_type_id",
            col("type_name").alias("measure_type"),
            col("name").alias("service_name"),
        )
    )


def measure_details(catalog: Catalog) -> DataFrame:
    """Enrich each reading with its song, composer, performers, measure and service.

    Readings missing any of these are excluded.
    """
    recordings = attributed_recordings(catalog).join(
        flatten_performers(catalog), "recording_id"
    )
    return (
        skew_join(catalog.popularity_measure, recordings, "recording_id")
        .join(measure_labels(catalog), "pop_measure_type_id")
        .select(
            "popularity_measure_id",
            "recording_id",
            "title",
            "composer_name",
            "performers",
            "recorded_date",
            "pop_date",
            "service_name",
            "measure_type",
            "value",
        )
    )
