"""Daily time series analyses.

All functions use daily values, meaning the last non-null value of each day. A series has at most
one per calendar day, so its window partition stays small regardless of the number of readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    first,
    lag,
    lead,
    lit,
    size,
    sort_array,
    try_subtract,
    when,
)

from ritornel.functions.numbers import DECIMAL_PLACES, difference
from ritornel.operators.series import daily_window, daily_values
from ritornel.schemas import SERIES_KEY

BASELINE_DAYS = 7
MIN_BASELINE_VALUES = 4
MIN_BASELINE = 10


def daily_series_trend(readings: DataFrame) -> DataFrame:
    """Return each daily value with its change from the previous one and seven-day rolling mean."""
    rolling_window = daily_window().rangeBetween(-6, 0)
    return daily_values(readings).withColumns(
        {
            "previous_date": lag("pop_date").over(daily_window()),
            "value_change": try_subtract("value", lag("value").over(daily_window())),
            "mean_7d": avg("value").over(rolling_window),
            "days_7d": count("*").over(rolling_window),
        }
    )


def fill_daily_series(readings: DataFrame) -> DataFrame:
    """Forward-fill the missing days between each series' first and last date."""
    days_valid = coalesce(
        datediff(lead("pop_date").over(daily_window()), "pop_date"), lit(1)
    )
    return (
        daily_values(readings)
        .withColumn("days_valid", days_valid)
        .withColumn("days_stale", F.expr("explode(sequence(0, days_valid - 1))"))
        .selectExpr(
            *SERIES_KEY,
            "date_add(pop_date, days_stale) AS pop_date",
            "value",
            "days_stale",
        )
    )


def popularity_spikes(
    readings: DataFrame, rise: float = 1.5, fall: float = 0.75
) -> DataFrame:
    """Return the daily values that are at least ``rise`` or at most ``fall`` times their baseline.

    The baseline is the median of the preceding seven days. A value is not flagged if its baseline
    has too few data points or is so small that noise would cross the thresholds.
    """
    prior_values = collect_list("value").over(
        daily_window().rangeBetween(-BASELINE_DAYS, -1)
    )
    median_expr = "(double(get(week, int((size(week) - 1) / 2))) + get(week, int(size(week) / 2))) / 2"
    value = col("value")
    baseline = col("baseline")
    direction = when(value >= baseline * rise, "spike").when(
        value <= baseline * fall, "drop"
    )
    return (
        daily_values(readings)
        .withColumn("week", sort_array(prior_values))
        .filter(size("week") >= MIN_BASELINE_VALUES)
        .selectExpr(*SERIES_KEY, "pop_date", "value", f"{median_expr} AS baseline")
        .withColumn("direction", when(baseline >= MIN_BASELINE, direction))
        .dropna(subset="direction")
    )


def series_trend_lines(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line to each series' daily values against days since its first date.

    Days and values are offsets from the series' first point. This keeps the sums small enough to
    be exact, even for a counter in the billions that barely changes.
    """
    x = datediff("pop_date", "first_day").cast("double")
    y = difference(col("value"), col("first_value"))
    regression_stats = (
        daily_values(readings)
        .withColumn("first_day", first("pop_date").over(daily_window()))
        .withColumn("first_value", first("value").over(daily_window()))
        .withColumns({"x": x, "y": y})
        .groupBy(*SERIES_KEY, "first_day", "first_value")
        .agg(
            count("*").alias("num_days"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            *(
                F.expr(f"count(*) * sum({a} * {b}) - sum({a}) * sum({b})").alias(a + b)
                for a, b in ("xx", "xy", "yy")
            ),
        )
    )
    metric_exprs = {
        "slope": "xy / xx",
        "intercept": "first_value + (mean_y - xy / xx * mean_x)",
        "r_squared": "try_divide(xy * xy, xx * yy)",
    }
    rounded_exprs = (
        f"round({expr}, {DECIMAL_PLACES}) AS {name}"
        for name, expr in metric_exprs.items()
    )
    return regression_stats.filter("num_days > 1").selectExpr(
        *SERIES_KEY, "num_days", "first_day", *rounded_exprs
    )
