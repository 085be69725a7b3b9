"""Aggregations over all readings that need only a small, mergeable state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from ritornel.catalog import Catalog
from ritornel.functions.dates import week_start
from ritornel.operators.joins import count_by, skew_join
from ritornel.operators.series import non_null_readings
from ritornel.schemas import MEASURE_DAY_KEY, SERIES_KEY

ENTITIES = ("recording", "song", "composer")
PERCENTILES = (10, 50, 90, 99)

# 2^15 HyperLogLog registers give a distinct count with a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15

# A KLL sketch of this size has a rank error below 0.1% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def _recording_hierarchy(catalog: Catalog) -> DataFrame:
    """Return every recording with its song id and, if that song exists, its composer id."""
    return skew_join(catalog.recording, catalog.song, "song_id", "left")


def weekly_reach(catalog: Catalog) -> DataFrame:
    """Estimate distinct recordings, songs and composers per measure, by week and overall.

    The ``all`` period merges the weekly sketches, which avoids a second pass over the readings.
    """
    week = week_start("pop_date").cast("string").alias("week")
    sketches = [
        hll_sketch_agg(f"{name}_id", _DISTINCT_SKETCH_BITS).alias(name)
        for name in ENTITIES
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}s")
        for name in ENTITIES
    ]
    return (
        catalog.popularity_measure.dropna(subset="date")
        .groupBy(*SERIES_KEY, week)
        .count()
        .join(_recording_hierarchy(catalog), "recording_id", "left")
        .groupBy("pop_measure_type_id", "week")
        .agg(F.sum("count").alias("count"), *sketches)
        .withColumn("period", explode(array("week", lit("all"))))
        .groupBy("pop_measure_type_id", "period")
        .agg(F.sum("count").alias("num_readings"), *estimates)
    )


def value_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles per measure and day. Each is an observed value."""
    fractions = array(*(lit(percent / 100) for percent in PERCENTILES))
    sketch = kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE)
    return (
        non_null_readings(readings)
        .groupBy(*MEASURE_DAY_KEY)
        .agg(
            count("*").alias("num_values"),
            kll_sketch_get_quantile_bigint(sketch, fractions).alias("found"),
        )
        .selectExpr(
            *MEASURE_DAY_KEY,
            "num_values",
            *(
                f"found[{index}] AS p{percent}"
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def heavy_keys(catalog: Catalog, min_percent: float = 1) -> DataFrame:
    """Return the recordings, songs and composers with at least ``min_percent`` of all readings.

    Such a share is a sign of over-merging. Song and composer counts are rolled up from
    per-recording counts, which must be complete anyway, so the results are exact at no extra cost.
    """
    readings = catalog.popularity_measure
    stack_args = ", ".join(f"'{name}', {name}_id" for name in ENTITIES)
    return (
        count_by(readings, "recording_id", "count")
        .join(_recording_hierarchy(catalog), "recording_id", "left")
        .selectExpr(
            "count", f"stack({len(ENTITIES)}, {stack_args}) AS (entity, entity_id)"
        )
        .dropna(subset="entity_id")
        .groupBy("entity", "entity_id")
        .agg(F.sum("count").alias("approx_readings"))
        .filter(
            col("approx_readings") * 100
            >= readings.agg(count("*")).scalar() * min_percent
        )
    )
