"""Maintain running statistics per measure and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, struct

from ritornel.functions.numbers import exact_sum, mean
from ritornel.schemas import MEASURE_DAY_KEY
from ritornel.sources.store import Replace, Store, Version
from ritornel.streaming.runner import run_stream

DAILY_MEASURE_STATS = "daily_measure_stats"


def daily_measure_stats(readings: DataFrame) -> DataFrame:
    """Compute counts, min, max and mean per measure and day, for batch or streaming input."""
    return (
        readings.dropna(subset="date")
        .groupBy(*MEASURE_DAY_KEY)
        .agg(
            count("*").alias("num_readings"),
            expr("count_if(value IS NULL)").alias("num_null"),
            expr("count_if(value = 0)").alias("num_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            mean(exact_sum("value"), count("value")).alias("avg_value"),
        )
    )


def stream_daily_stats(
    store: Store, readings: DataFrame, interval: str | None = None
) -> Version:
    """Maintain the daily statistics, applying late readings to their event date.

    With one row per measure and day, the state is small enough for Spark's state store.
    """

    def apply_batch(version: Version, updates: DataFrame) -> Version:
        # A day's count only increases, so the row with the highest count is the latest.
        latest_stats = (
            version.union_stored(DAILY_MEASURE_STATS, updates)
            .groupBy(*MEASURE_DAY_KEY)
            .agg(max_by(struct(*updates.columns), "num_readings").alias("row"))
            .select("row.*")
        )
        return version.publish(
            DAILY_MEASURE_STATS, {DAILY_MEASURE_STATS: Replace(latest_stats)}
        )

    stats = daily_measure_stats(readings)
    return run_stream(
        store, DAILY_MEASURE_STATS, stats, apply_batch, interval, "update"
    )
