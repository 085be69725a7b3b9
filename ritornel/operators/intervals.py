"""Gap-based sessionisation of time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit


def sessionise_intervals(
    intervals: DataFrame, key_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a session number, ``run_no``, to ``(first_at, last_at)`` intervals.

    A new session starts after inactivity longer than ``gap``. All intervals of a key are processed
    by one task, so pre-aggregate events into time buckets of width ``gap``. This bounds the number
    of intervals by the time range, regardless of how many events a key has.
    """
    window = Window.partitionBy(*key_cols).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("first_at") > max_previous_end + lit(gap)
        )
        .withColumn("run_no", count_if("after_pause").over(window))
        .drop("after_pause")
    )
