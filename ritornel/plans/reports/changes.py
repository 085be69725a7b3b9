"""Popularity change between each recording's first and last reading.

A recording is weighted by the number of services on which it has exactly one track id, regardless
of the requested measure. Multiple ids on a service mean that different tracks were merged, so the
readings do not form a single time series. Recordings ambiguous on all their services are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    try_divide,
    when,
)

from ritornel.catalog import Catalog
from ritornel.functions.numbers import DECIMAL_PLACES, percent_change
from ritornel.operators.frames import union_all
from ritornel.operators.joins import count_by, skew_join
from ritornel.operators.ranking import top_k
from ritornel.operators.series import summarize_series
from ritornel.plans.reports.details import attributed_recordings, recording_songs
from ritornel.schemas import SERIES_KEY
from ritornel.services import MEASURE_IDS
from ritornel.sources.scratch import materialize

ENTITIES = ("composer", "performer")
_METRIC_COLUMNS = ["min_date", "max_date", "avg_change", "num_recordings"]


def series_endpoints(series: DataFrame) -> DataFrame:
    """Return the first and last dated reading and percent change per ``summarize_series`` row."""
    return series.filter(col("first").isNotNull()).select(
        *SERIES_KEY,
        col("first.value").alias("starting_value"),
        col("last.value").alias("ending_value"),
        col("first.date").alias("min_date"),
        col("last.date").alias("max_date"),
        col("num_dated").alias("num_readings"),
        percent_change(col("first.value"), col("last.value")).alias("pct_change"),
    )


def unambiguous_links(links: DataFrame) -> DataFrame:
    """Return the (recording, service) pairs with exactly one distinct track id."""
    return (
        links.groupBy("recording_id", "source_id")
        .agg((F.min("source_song_id") == F.max("source_song_id")).alias("unambiguous"))
        .filter("unambiguous")
        .drop("unambiguous")
    )


def _recording_weights(catalog: Catalog) -> DataFrame:
    services = unambiguous_links(catalog.recording_source)
    return services.groupBy("recording_id").agg(count("*").alias("weight"))


def _series_for_measures(
    catalog: Catalog, measure_ids: Sequence[int], series: DataFrame | None
) -> DataFrame:
    series = summarize_series(catalog.popularity_measure) if series is None else series
    return series.filter(col("pop_measure_type_id").isin(*measure_ids))


def _recording_changes(series: DataFrame) -> DataFrame:
    return series_endpoints(series).withColumnRenamed(
        "pop_measure_type_id", "pop_measure_type"
    )


def _weighted_change_aggs() -> list[Column]:
    weight = col("weight")
    change = col("pct_change")
    weighted_avg = try_divide(
        F.sum(weight * change), F.sum(when(change.isNotNull(), weight))
    )
    return [
        F.round(weighted_avg, DECIMAL_PLACES).alias("avg_change"),
        F.sum(weight).alias("num_recordings"),
    ]


def _as_entity(df: DataFrame, entity: str, *extra_columns: Column | str) -> DataFrame:
    entity_id = col(f"{entity}_id").alias("entity_id")
    return df.select(lit(entity).alias("entity"), entity_id, *extra_columns)


def entity_changes(
    catalog: Catalog, entities: Sequence[str], series: DataFrame
) -> DataFrame:
    """Compute the mean change per measure for composers, performers or both in a single pass."""
    changes = _recording_changes(series).join(
        _recording_weights(catalog), "recording_id"
    )
    recordings = recording_songs(catalog)
    if "performer" in entities:
        changes = changes.join(recordings, "recording_id", "semi")
    links = {
        "composer": recordings.dropna(subset="composer_id"),
        "performer": catalog.recording_performer,
    }
    credits = union_all(
        _as_entity(links[entity], entity, "recording_id") for entity in entities
    )
    entity_names = union_all(
        _as_entity(
            catalog.table(entity), entity, col(f"{entity}_name").alias("entity_name")
        )
        for entity in entities
    )
    date_aggs = F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date")
    return (
        skew_join(changes, credits, "recording_id")
        .groupBy("entity", "entity_id", "pop_measure_type")
        .agg(*date_aggs, *_weighted_change_aggs())
        .join(entity_names, ["entity", "entity_id"])
        .select(
            "entity", "pop_measure_type", "entity_id", "entity_name", *_METRIC_COLUMNS
        )
    )


def _rename_entity_columns(changes: DataFrame, entity: str) -> DataFrame:
    column_mapping = {"entity_id": f"{entity}_id", "entity_name": f"{entity}_name"}
    return changes.drop("entity").withColumnsRenamed(column_mapping)


def _change_desc_order() -> list[Column | str]:
    return [desc_nulls_last("avg_change"), "entity_id"]


def composer_popularity_change(catalog: Catalog, measure: int) -> DataFrame:
    """Return each composer's mean change for one measure, in descending order."""
    changes = entity_changes(
        catalog, ["composer"], _series_for_measures(catalog, [measure], None)
    )
    return _rename_entity_columns(changes.orderBy(*_change_desc_order()), "composer")


def performer_popularity_change(catalog: Catalog, measure: int) -> DataFrame:
    """Return each performer's mean change for one measure, in descending order."""
    changes = entity_changes(
        catalog, ["performer"], _series_for_measures(catalog, [measure], None)
    )
    return _rename_entity_columns(changes.orderBy(*_change_desc_order()), "performer")


def changes_for_all_measures(
    catalog: Catalog, series: DataFrame | None = None
) -> DataFrame:
    """Return the non-null mean changes of all composers and performers for all five measures."""
    series = _series_for_measures(catalog, MEASURE_IDS, series)
    changes = entity_changes(catalog, ENTITIES, series).dropna(subset="avg_change")
    return changes.orderBy("entity", "pop_measure_type", *_change_desc_order())


def biggest_movers(
    catalog: Catalog,
    limit: int = 10,
    entity: str = "composer",
    series: DataFrame | None = None,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Return the top and bottom ``limit`` entities by mean change per measure, without duplicates.

    Pass ``changes`` to reuse precomputed output from ``changes_for_all_measures``.
    """
    if changes is None:
        series = _series_for_measures(catalog, MEASURE_IDS, series)
        changes = materialize(
            entity_changes(catalog, [entity], series).dropna(subset="avg_change")
        )
    changes = changes.filter(col("entity") == entity)
    measure_col = "pop_measure_type"
    top_movers = top_k(changes, [measure_col], _change_desc_order(), limit, "position")
    bottom_movers = (
        top_k(
            changes, [measure_col], ["avg_change", desc("entity_id")], limit, "from_end"
        )
        .join(count_by(changes, measure_col, "num_ranked"), measure_col)
        .withColumn("position", expr("num_ranked + 1 - from_end"))
        .filter(col("position") > limit)
    )
    movers = union_all([top_movers, bottom_movers]).select(
        measure_col, "position", "entity_id", "entity_name", *_METRIC_COLUMNS
    )
    return _rename_entity_columns(movers, entity).orderBy(
        "pop_measure_type", "position"
    )


def composer_changes_with_exclusions(catalog: Catalog, series: DataFrame) -> DataFrame:
    """Return each composer's mean change and count of excluded ambiguous recordings per measure.

    Merging recordings combines their track ids, so this shows how much coverage the change reports
    lose to a merge.
    """
    recordings = (
        attributed_recordings(catalog)
        .join(_recording_weights(catalog), "recording_id", "left")
        .fillna({"weight": 0})
    )
    return (
        _recording_changes(_series_for_measures(catalog, MEASURE_IDS, series))
        .join(recordings, "recording_id")
        .groupBy("pop_measure_type", "composer_id", "composer_name")
        .agg(
            *_weighted_change_aggs(), count_if(col("weight") == 0).alias("num_left_out")
        )
    )
