"""Daily popularity index across the whole catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    nvl,
    product,
    struct,
    unix_date,
)

from ritornel.functions.numbers import exact_sum
from ritornel.operators.series import daily_window, daily_values
from ritornel.schemas import MEASURE_DAY_KEY


def popularity_index(readings: DataFrame) -> DataFrame:
    """Compute a chain-linked, like-for-like index per measure, with a base of 100.

    Each day is compared with the measure's previous observed day using only the series present on
    both, so new or missing recordings do not affect the index. Unless both sums are positive, the
    day's ratio is null and the index carries forward. Series are pre-aggregated by their previous
    reading date, so the readings are scanned once and later windows only process pairs of dates.
    """
    measure_window = Window.partitionBy("pop_measure_type_id").orderBy(
        unix_date("pop_date")
    )
    prior_days_window = measure_window.rangeBetween(Window.unboundedPreceding, -1)
    ratio = "if(total > 0 AND earlier_total > 0, double(total) / double(earlier_total), NULL)"
    return (
        daily_values(readings)
        .withColumn("earlier", lag(struct("pop_date", "value")).over(daily_window()))
        .selectExpr(
            "*", "earlier.pop_date AS last_read", "earlier.value AS earlier_value"
        )
        .groupBy(*MEASURE_DAY_KEY, "last_read")
        .agg(
            count("*").alias("num_series"),
            exact_sum("value").alias("total"),
            exact_sum("earlier_value").alias("earlier_total"),
        )
        .withColumn("previous_date", F.max("pop_date").over(prior_days_window))
        .withColumn("is_matched", col("last_read") == col("previous_date"))
        .groupBy(*MEASURE_DAY_KEY)
        .agg(
            F.sum("num_series").alias("num_recordings"),
            F.max("previous_date").alias("previous_date"),
            expr("sum(if(is_matched, num_series, 0)) AS num_matched"),
            expr(f"max(if(is_matched, {ratio}, NULL)) AS day_ratio"),
        )
        .withColumn(
            "index_value",
            100 * nvl(product("day_ratio").over(measure_window), lit(1.0)),
        )
    )
