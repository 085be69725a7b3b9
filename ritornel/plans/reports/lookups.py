"""Case- and accent-insensitive lookups of works and composers by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ritornel.catalog import Catalog
from ritornel.functions.dates import format_date
from ritornel.functions.text import matches_name
from ritornel.operators.joins import skew_join, with_child_counts
from ritornel.plans.reports.details import (
    attributed_recordings,
    flatten_performers,
    measure_labels,
    recording_songs,
)
from ritornel.sources.scratch import materialize

# Seasonal and evergreen works included in the song history by default.
FOLLOWED_TITLES = (
    "Frostbell Carol",
    "Lantern Vigil of Orvale",
    'Wintermere: No. 4. "The Snow Listens"',
    "elegie de mirevaux",
    "Waltz of the Tin Heron",
)


def lookup_by_name(df: DataFrame, column: str, *names: str) -> DataFrame:
    """Return the rows whose full name or title in ``column`` matches one of ``names``."""
    return df.filter(matches_name(column, *names))


def titled_readings(catalog: Catalog, recordings: DataFrame) -> DataFrame:
    """Join readings with a known measure and service to ``recordings``, adding their ``title``."""
    return (
        skew_join(catalog.popularity_measure, recordings, "recording_id")
        .join(measure_labels(catalog), "pop_measure_type_id")
        .select(
            "pop_measure_type_id",
            "title",
            col("value").alias("popularity_value"),
            col("service_name").alias("source"),
            "date",
        )
    )


def song_history(
    catalog: Catalog, titles: Sequence[str] = FOLLOWED_TITLES
) -> DataFrame:
    """Return all readings for recordings of the given titles, sorted by measure and date.

    The recordings are materialized first so that Spark knows their size and can broadcast them
    instead of shuffling all readings. The history is materialized so that the sort does not scan
    the readings twice.
    """
    filtered_catalog = catalog.replace(
        song=lookup_by_name(catalog.song, "title", *titles)
    )
    recordings = materialize(
        recording_songs(filtered_catalog).select("recording_id", "title")
    )
    history = materialize(titled_readings(catalog, recordings))
    return history.orderBy("pop_measure_type_id", "date", "title", "popularity_value")


def composer_discography(catalog: Catalog, name: str) -> DataFrame:
    """Return all recordings by composers matching ``name``, with performers and service counts."""
    filtered_catalog = catalog.replace(
        composer=lookup_by_name(catalog.composer, "composer_name", name)
    )
    recordings = materialize(
        attributed_recordings(filtered_catalog).select(
            "recording_id",
            "composer_id",
            "composer_name",
            "title",
            format_date("recorded_date").alias("recorded_text"),
        )
    )
    links = skew_join(catalog.recording_source, recordings, "recording_id", "semi")
    services = links.select("recording_id", "source_id").distinct()
    enriched = recordings.join(
        flatten_performers(catalog, recordings), "recording_id", "left"
    )
    return with_child_counts(enriched, "recording_id", num_services=services)
