"""Bulk get-or-create: look up existing performers and recordings, and insert the missing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from ritornel.catalog import Catalog
from ritornel.functions.text import fold
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import assign_ids
from ritornel.schemas import TRACK_KEY
from ritornel.sources.scratch import materialize

_RECORDING_MATCH_KEY = ["song_id", "recorded_date"]


def resolve_performers(catalog: Catalog, names: DataFrame) -> tuple[Catalog, DataFrame]:
    """Resolve each ``performer_name`` to the lowest matching id, or assign one new id per name.

    Case and accents are ignored; a new performer uses the first spelling in code point order.
    Returns the catalog with the new performers, and one row per exact spelling with its
    ``num_mentions``, its ``existing_id`` if any and its ``performer_id``.
    """
    catalog = catalog.with_last_ids("performer_id")
    name_key = fold("performer_name").alias("name_key")
    existing = catalog.performer.groupBy(name_key).agg(
        F.min("performer_id").alias("existing_id")
    )
    spellings = names.groupBy("performer_name").agg(
        count("*").alias("num_mentions"), name_key
    )
    joined = materialize(skew_join(spellings, existing, "name_key", "left"))

    unmatched = (
        joined.filter("existing_id IS NULL")
        .groupBy("name_key")
        .agg(F.min("performer_name").alias("performer_name"))
    )
    created, last_id = assign_ids(
        unmatched, "performer_id", catalog.last_ids["performer_id"]
    )
    resolved = skew_join(
        joined, created.drop("performer_name"), "name_key", "left"
    ).selectExpr(
        "performer_name",
        "num_mentions",
        "existing_id",
        "coalesce(existing_id, performer_id) AS performer_id",
    )
    return catalog.append(performer=created).issued(performer_id=last_id), resolved


def with_known_songs(catalog: Catalog, tracks: DataFrame) -> DataFrame:
    """Return tracks that match a song on normalized title, with the lowest matching ``song_id``."""
    title_key = fold("title").alias("title_key")
    songs = catalog.song.groupBy(title_key).agg(F.min("song_id").alias("song_id"))
    return skew_join(tracks.select("*", title_key), songs, "title_key").drop(
        "title_key"
    )


def resolve_recordings(
    catalog: Catalog, tracks: DataFrame
) -> tuple[Catalog, DataFrame]:
    """Resolve each track to the lowest recording id with the same song and date, or a new id.

    Null dates never match, so each undated track gets its own recording. Returns the catalog
    with the new recordings, and the tracks with ``existing_id`` and ``recording_id``.
    """
    catalog = catalog.with_last_ids("recording_id")
    min_id = F.min("recording_id").alias("existing_id")
    existing = catalog.recording.groupBy(*_RECORDING_MATCH_KEY).agg(min_id)
    keys = tracks.select(*TRACK_KEY, *_RECORDING_MATCH_KEY)
    joined = materialize(skew_join(keys, existing, _RECORDING_MATCH_KEY, "left"))
    dated = joined.filter("recorded_date IS NOT NULL")
    undated = joined.filter("recorded_date IS NULL")

    unmatched_keys = (
        dated.filter("existing_id IS NULL").select(*_RECORDING_MATCH_KEY).distinct()
    )
    to_insert = undated.unionByName(unmatched_keys, allowMissingColumns=True)
    created, last_id = assign_ids(
        to_insert, "recording_id", catalog.last_ids["recording_id"]
    )

    new_ids = created.select(*_RECORDING_MATCH_KEY, "recording_id")
    resolved = (
        skew_join(dated, new_ids, _RECORDING_MATCH_KEY, "left")
        .withColumn("recording_id", coalesce("existing_id", "recording_id"))
        .unionByName(created.filter("recorded_date IS NULL"))
    )
    return catalog.append(recording=created).issued(recording_id=last_id), resolved


def resolve_tracks(catalog: Catalog, tracks: DataFrame) -> DataFrame:
    """Deduplicate tracks by service id, adding ``num_staged`` and any ``known_recording_id``.

    Among duplicates, a row with a title is preferred. A source link to a nonexistent recording
    does not count as a match.
    """
    value_columns = [
        "title",
        *(name for name in tracks.columns if name not in [*TRACK_KEY, "title"]),
    ]
    distinct_tracks = (
        tracks.groupBy(*TRACK_KEY)
        .agg(
            count("*").alias("num_staged"), F.max(struct(*value_columns)).alias("track")
        )
        .select(*TRACK_KEY, "num_staged", "track.*")
    )
    existing = (
        skew_join(catalog.recording_source, catalog.recording, "recording_id", "semi")
        .groupBy(*TRACK_KEY)
        .agg(F.min("recording_id").alias("known_recording_id"))
    )
    return distinct_tracks.join(existing, TRACK_KEY, "left")
