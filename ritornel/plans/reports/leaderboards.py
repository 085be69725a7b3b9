"""All-time leaderboards of composers and performers by mean popularity.

Both dated and undated readings are included. Sums and counts are rolled up one level at a time,
from series to song to composer, so the readings are scanned once and never joined. Pass ``series``
to reuse precomputed output from ``summarize_series``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc_nulls_last, lit

from ritornel.catalog import Catalog
from ritornel.functions.numbers import rounded_mean
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import top_k
from ritornel.operators.series import summarize_series

MEASURE_ID_COLUMN = "pop_measure_type_id"


def rollup_aggs() -> list[Column]:
    """Return the aggregates that roll up the sum and count of values by one level."""
    return [F.sum("total").alias("total"), F.sum("num_values").alias("num_values")]


def song_totals(catalog: Catalog, series: DataFrame) -> DataFrame:
    """Sum ``total`` and ``num_values`` per measure for each song id that has readings."""
    by_song = series.join(catalog.recording, "recording_id").groupBy(
        "song_id", MEASURE_ID_COLUMN
    )
    return by_song.agg(*rollup_aggs())


def _aggregate_popularity(
    totals: DataFrame, entity_df: DataFrame, entity: str, count_agg: Column
) -> DataFrame:
    return (
        totals.groupBy(f"{entity}_id", MEASURE_ID_COLUMN)
        .agg(*rollup_aggs(), count_agg.alias("num_counted"))
        .join(entity_df, f"{entity}_id")
        .select(
            lit(entity).alias("entity"),
            MEASURE_ID_COLUMN,
            col(f"{entity}_id").alias("entity_id"),
            col(f"{entity}_name").alias("entity_name"),
            rounded_mean(col("total"), col("num_values")).alias("avg_popularity"),
            "num_counted",
        )
    )


def composer_popularity(catalog: Catalog, totals: DataFrame) -> DataFrame:
    """Compute each composer's rounded mean and song count per measure from ``song_totals``."""
    with_composer = totals.join(catalog.song, "song_id")
    return _aggregate_popularity(
        with_composer, catalog.composer, "composer", count("song_id")
    )


def performer_popularity(catalog: Catalog, series: DataFrame) -> DataFrame:
    """Compute each performer's rounded mean and count of recordings with readings per measure.

    A reading counts in full for every performer credited on its recording.
    """
    valid_series = series.join(catalog.recording, "recording_id", "semi")
    credited = skew_join(catalog.recording_performer, valid_series, "recording_id")
    return _aggregate_popularity(
        credited, catalog.performer, "performer", count_distinct("recording_id")
    )


def rank_within_measure(popularity: DataFrame, minimum: int, limit: int) -> DataFrame:
    """Return the top ``limit`` per measure among entities with *more* than ``minimum`` works."""
    order = [desc_nulls_last("avg_popularity"), "entity_id"]
    eligible = popularity.filter(col("num_counted") > minimum)
    return top_k(eligible, ["entity", MEASURE_ID_COLUMN], order, limit, "source_rank")


def _format_leaderboard(
    ranked: DataFrame, name_alias: str, count_alias: str
) -> DataFrame:
    return ranked.select(
        "source_rank",
        MEASURE_ID_COLUMN,
        col("entity_name").alias(name_alias),
        "avg_popularity",
        col("num_counted").alias(count_alias),
    ).orderBy(MEASURE_ID_COLUMN, "source_rank")


def top_composers(
    catalog: Catalog, minimum: int = 1, limit: int = 10, series: DataFrame | None = None
) -> DataFrame:
    """Return the top composers per measure with readings for more than ``minimum`` songs."""
    series = summarize_series(catalog.popularity_measure) if series is None else series
    popularity = composer_popularity(catalog, song_totals(catalog, series))
    ranked = rank_within_measure(popularity, minimum, limit)
    return _format_leaderboard(ranked, "composer_name", "num_songs")


def top_performers(
    catalog: Catalog, minimum: int = 1, limit: int = 10, series: DataFrame | None = None
) -> DataFrame:
    """Return the top performers per measure with readings for more than ``minimum`` recordings."""
    series = summarize_series(catalog.popularity_measure) if series is None else series
    ranked = rank_within_measure(performer_popularity(catalog, series), minimum, limit)
    return _format_leaderboard(ranked, "performer_name", "num_recordings")


def combined_leaderboards(
    catalog: Catalog, series: DataFrame, minimum: int = 1, limit: int = 10
) -> DataFrame:
    """Return the composer and performer leaderboards in one table, including entity ids."""
    composers = composer_popularity(catalog, song_totals(catalog, series))
    popularity = composers.unionByName(performer_popularity(catalog, series))
    return rank_within_measure(popularity, minimum, limit).select(
        "entity",
        MEASURE_ID_COLUMN,
        "source_rank",
        "entity_id",
        "entity_name",
        "avg_popularity",
        "num_counted",
    )
