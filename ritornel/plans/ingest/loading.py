"""Loading of staged tracks into the normalized catalog tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from ritornel.catalog import Catalog
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import assign_ids
from ritornel.plans.ingest.resolving import resolve_performers

TRACK_NO = "track_no"

_TRACK_ID_COLUMNS = ("composer_id", "song_id", "recording_id")


def load_tracks(
    catalog: Catalog,
    tracks: DataFrame,
    last_track_no: int,
    reuse_performers: bool = False,
) -> Catalog:
    """Append a song, recording, source link, credits and composer (if any) for each track.

    New ids are derived from ``track_no``, which ``assign_ids`` sets when the tracks are first
    materialized, so tracks rejected afterwards leave gaps. Each credit creates a new performer,
    unless ``reuse_performers`` resolves them by name. All other deduplication is left to the merge.
    """
    catalog = with_last_ids(catalog)
    id_offsets = {column: catalog.last_ids[column] for column in _TRACK_ID_COLUMNS}
    tracks_with_ids = tracks.withColumns(
        {column: col(TRACK_NO) + last_id for column, last_id in id_offsets.items()}
    ).withColumn("composer_id", expr("nvl2(composer_name, composer_id, NULL)"))

    mentions = tracks_with_ids.select(
        "recording_id", explode("performers").alias("performer_name")
    )
    add_credits = _credit_by_name if reuse_performers else _credit_new_performers
    return (
        add_credits(catalog, mentions)
        .append(
            composer=tracks_with_ids.dropna(subset="composer_id"),
            song=tracks_with_ids,
            recording=tracks_with_ids,
            recording_source=tracks_with_ids,
        )
        .issued(
            **{
                column: last_id + last_track_no
                for column, last_id in id_offsets.items()
            }
        )
    )


def with_last_ids(catalog: Catalog) -> Catalog:
    """Return the catalog with the high-water mark of every id column that a load assigns."""
    return catalog.with_last_ids(*_TRACK_ID_COLUMNS, "performer_id")


def _credit_new_performers(catalog: Catalog, mentions: DataFrame) -> Catalog:
    credits, last_id = assign_ids(
        mentions, "performer_id", catalog.last_ids["performer_id"]
    )
    updated_catalog = catalog.append(performer=credits, recording_performer=credits)
    return updated_catalog.issued(performer_id=last_id)


def _credit_by_name(catalog: Catalog, mentions: DataFrame) -> Catalog:
    catalog, performers = resolve_performers(catalog, mentions)
    credits = skew_join(mentions, performers, "performer_name")
    distinct_credits = credits.select("recording_id", "performer_id").distinct()
    return catalog.append(recording_performer=distinct_credits)
