"""Performer credits that form the edges of the collaboration graph."""

from pyspark.sql import DataFrame

from ritornel.catalog import Catalog
from ritornel.operators.joins import count_by, skew_join


def valid_credits(catalog: Catalog) -> DataFrame:
    """Return distinct credits whose recording and performer both exist."""
    credits = skew_join(
        catalog.recording_performer, catalog.recording, "recording_id", "semi"
    )
    return skew_join(credits, catalog.performer, "performer_id", "semi").distinct()


def multi_performer_credits(credits: DataFrame) -> DataFrame:
    """Filter credits to recordings with multiple performers and add ``cast_size``."""
    cast_sizes = count_by(credits, "recording_id", "cast_size").filter("cast_size > 1")
    return skew_join(credits, cast_sizes, "recording_id")
