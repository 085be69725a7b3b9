"""Daily recording charts with each entry's rank changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, expr, unix_date

from ritornel.operators.ranking import rank_in_groups
from ritornel.operators.series import daily_window, daily_values
from ritornel.schemas import MEASURE_DAY_KEY, SERIES_KEY
from ritornel.sources.scratch import materialize


def chart_movements(readings: DataFrame, chart_size: int = 100) -> DataFrame:
    """Return the daily chart per measure, with previous rank, peak rank, days on chart and streak.

    Only days on which a measure has data count as chart days, so an outage does not break a streak.
    All values are ranked so that the previous rank is exact even far outside the chart.
    """
    order_by = [desc("value"), "recording_id"]
    ranked = rank_in_groups(daily_values(readings), MEASURE_DAY_KEY, order_by, "place")

    # Every chart day has at least one entry, so the small filtered set is enough to number the days.
    measure_window = Window.partitionBy("pop_measure_type_id").orderBy(
        unix_date("pop_date")
    )
    prior_days_window = measure_window.rangeBetween(Window.unboundedPreceding, -1)
    streak_window = Window.partitionBy(
        *SERIES_KEY, expr("day_no - days_on_chart")
    ).orderBy("pop_date")
    entries = materialize(
        ranked.filter(col("place") <= chart_size)
        .withColumn("day_no", dense_rank().over(measure_window))
        .withColumn("previous_day", F.max("pop_date").over(prior_days_window))
        .withColumn("peak", F.min("place").over(daily_window()))
        .withColumn("days_on_chart", count("*").over(daily_window()))
        .withColumn("streak", count("*").over(streak_window))
    )

    join_keys = [*SERIES_KEY, "previous_day"]
    previous_ranks = ranked.selectExpr(
        *SERIES_KEY, "pop_date AS previous_day", "place AS previous_rank"
    )
    return entries.join(
        previous_ranks.join(entries, join_keys, "semi"), join_keys, "left"
    ).selectExpr(
        *MEASURE_DAY_KEY,
        "int(place) AS chart_rank",
        "recording_id",
        "value",
        "previous_rank",
        "int(peak) AS peak_rank",
        "days_on_chart",
        "streak",
    )
