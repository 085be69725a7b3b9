"""The daily rollup table: one row per recording, measure and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ritornel.functions.numbers import mean
from ritornel.operators.series import reading_sort_struct
from ritornel.schemas import SERIES_KEY

DAY_KEY = [*SERIES_KEY, "pop_date"]
DAILY_METRIC_COLUMNS = [
    "num_readings",
    "min_value",
    "max_value",
    "avg_value",
    "last_value",
]

_SUMMARY_SCHEMA = "num_readings long, min_value long, max_value long, total decimal(38), num_values long"


def readings_to_partial_aggs(readings: DataFrame) -> DataFrame:
    """Convert dated readings to partial aggregates, matching ``daily_rows_to_partial_aggs``."""
    dated_readings = readings.dropna(subset="date")
    null_summary = lit(None).cast(f"struct<{_SUMMARY_SCHEMA}>").alias("several")
    return dated_readings.select(
        *DAY_KEY, "date", "popularity_measure_id", "value", null_summary
    )


def daily_rows_to_partial_aggs(daily_df: DataFrame) -> DataFrame:
    """Convert daily rows to partial aggregates.

    Each holds the day's last non-null reading, plus a summary struct in ``several`` if the row
    covers more than one reading.
    """
    summary = struct("num_readings", "min_value", "max_value", "total", "num_values")
    optional_summary = when(col("num_readings") > 1, summary).alias("several")
    return daily_df.select(*DAY_KEY, "last_known.*", optional_summary)


def merge_partial_aggs(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates into daily rows. The result is independent of how they were split.

    Besides its metrics, each row keeps the exact sum and the last non-null reading, so that
    late-arriving readings can update it. Most series have one reading a day, so map-side aggregation
    would only widen the rows. The input is instead range-partitioned by date before aggregating,
    which lets the result be written without another shuffle.
    """
    value = col("value")
    group_cols = ["pop_date", *SERIES_KEY]

    def coalesce_metric(name: str, fallback: Column) -> Column:
        return coalesce(f"several.{name}", fallback)

    total = F.sum(coalesce_metric("total", value))
    num_values = F.sum(coalesce_metric("num_values", value.isNotNull().cast("long")))
    last_known = F.max(when(value.isNotNull(), reading_sort_struct()))
    aggregated = (
        partial_aggs.repartitionByRange(*group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(coalesce_metric("num_readings", lit(1))).alias("num_readings"),
            F.min(coalesce_metric("min_value", value)).alias("min_value"),
            F.max(coalesce_metric("max_value", value)).alias("max_value"),
            mean(total, num_values).alias("avg_value"),
            last_known["value"].alias("last_value"),
            total.alias("total"),
            num_values.alias("num_values"),
            last_known.alias("last_known"),
        )
    )
    return aggregated.select(
        *DAY_KEY, *DAILY_METRIC_COLUMNS, "total", "num_values", "last_known"
    )
