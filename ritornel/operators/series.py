"""Aggregations of readings by series, where a series is one recording and one measure.

Readings are by far the largest table and can be heavily skewed by an over-merged recording. Every
aggregation here supports partial aggregation before the shuffle. The output per series is bounded
by the date range, so downstream joins and windows have no hot keys.

Within a series, readings are ordered by ``date`` and then by id, never by arrival order.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    floor,
    max_by,
    struct,
    unix_date,
    when,
)

from ritornel.functions.numbers import exact_sum
from ritornel.operators.merging import remap_foreign_key
from ritornel.schemas import SERIES_KEY


def reading_sort_struct() -> Column:
    """Return a reading as a struct that sorts by date and then by id."""
    return struct("date", "popularity_measure_id", "value")


def non_null_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings with a non-null date and value."""
    return readings.filter(col("date").isNotNull() & col("value").isNotNull())


def last_values(readings: DataFrame, *period: Column | str) -> DataFrame:
    """Return the latest non-null ``value`` of each series, optionally per ``period``."""
    latest = max_by("value", struct("date", "popularity_measure_id"))
    return (
        non_null_readings(readings)
        .groupBy(*SERIES_KEY, *period)
        .agg(latest.alias("value"))
    )


def daily_values(readings: DataFrame) -> DataFrame:
    """Return the latest non-null ``value`` of each series for each ``pop_date``."""
    return last_values(readings, "pop_date")


def weekly_means(readings: DataFrame, num_weeks: int) -> DataFrame:
    """Return each series' last ``num_weeks`` weekly means as a ``weeks`` array, oldest first.

    Weeks are counted back from the latest date across all series. Weeks without values are null.
    """
    valid_readings = non_null_readings(readings)
    max_date = valid_readings.agg(F.max("pop_date")).scalar()
    means = (
        f"avg(if(weeks_ago = {week}, value, NULL))"
        for week in reversed(range(num_weeks))
    )
    return (
        valid_readings.withColumn(
            "weeks_ago", floor(datediff(max_date, "pop_date") / 7)
        )
        .filter(col("weeks_ago") < num_weeks)
        .groupBy(*SERIES_KEY)
        .agg(array(*map(expr, means)).alias("weeks"))
    )


def daily_window() -> WindowSpec:
    """Return a per-series window ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy(*SERIES_KEY).orderBy(unix_date("pop_date"))


def summarize_series(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per series for the leaderboards and change reports.

    ``total`` and ``num_values`` cover all values. ``first``, ``last`` and ``num_dated`` cover
    readings with a date, even if their value is null. Spark prunes unused aggregates.
    """
    dated_reading = when(col("date").isNotNull(), reading_sort_struct())
    return readings.groupBy(*SERIES_KEY).agg(
        exact_sum("value").alias("total"),
        count("value").alias("num_values"),
        F.min(dated_reading).alias("first"),
        F.max(dated_reading).alias("last"),
        count("date").alias("num_dated"),
    )


def merge_series(series: DataFrame, recording_mapping: DataFrame) -> DataFrame:
    """Re-aggregate series summaries after merging recordings, without shuffling the readings."""
    return (
        remap_foreign_key(series, "recording_id", recording_mapping)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("total").alias("total"),
            F.sum("num_values").alias("num_values"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("num_dated").alias("num_dated"),
        )
    )
