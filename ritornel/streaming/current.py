"""Maintain the current, previous and peak popularity of each series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, inline, sort_array, struct

from ritornel.operators.ranking import top_k
from ritornel.operators.series import non_null_readings
from ritornel.schemas import SERIES_KEY
from ritornel.sources.store import Store, Version
from ritornel.streaming.runner import run_stream
from ritornel.streaming.running import RunningAggregateTable

CURRENT_POPULARITY = "current_popularity"

_POINT_COLUMNS = ["date", "popularity_measure_id", "value"]


def _get_latest_two_points(points: DataFrame) -> DataFrame:
    newest_first = [desc("date"), desc("popularity_measure_id")]
    return (
        top_k(points, SERIES_KEY, newest_first, 2, "age")
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct(*_POINT_COLUMNS)), asc=False).alias("latest")
        )
    )


def _aggregate_peaks(parts: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    return parts.groupBy(*SERIES_KEY).agg(
        F.max("peak_value").alias("peak_value"),
        expr("min_by(peak_at, struct(~peak_value, peak_at))").alias("peak_at"),
        F.sum("num_readings").alias("num_readings"),
    )


def _merge_aggregates(parts: DataFrame) -> DataFrame:
    points = parts.select(*SERIES_KEY, inline("latest"))
    return (
        _aggregate_peaks(parts)
        .join(_get_latest_two_points(points), SERIES_KEY)
        .selectExpr(
            *SERIES_KEY,
            "latest[0].value AS current_value",
            "latest[0].date AS read_at",
            "get(latest, 1).value AS previous_value",
            "peak_value",
            "peak_at",
            "num_readings",
            "latest",
        )
    )


CURRENT_TABLE = RunningAggregateTable(CURRENT_POPULARITY, _merge_aggregates)


def stream_current_popularity(
    store: Store, readings: DataFrame, interval: str | None = None
) -> Version:
    """Maintain one row per series, ordering readings by event time rather than arrival time.

    Each row stores its two ``latest`` readings in full so late data can be ordered against them.
    Read the result through ``CURRENT_TABLE``.
    """

    def apply_batch(version: Version, batch: DataFrame) -> Version:
        partial_aggs = batch.selectExpr(
            *SERIES_KEY,
            "value AS peak_value",
            "date AS peak_at",
            "1L AS num_readings",
            f"array(struct({', '.join(_POINT_COLUMNS)})) AS latest",
        )
        upsert = CURRENT_TABLE.upsert(version, partial_aggs)
        return version.publish(CURRENT_POPULARITY, upsert.writes, **upsert.notes)

    valid_readings = non_null_readings(readings).select(*SERIES_KEY, *_POINT_COLUMNS)
    return run_stream(store, CURRENT_POPULARITY, valid_readings, apply_batch, interval)
