"""Measure daily snapshot coverage of linked recordings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, sequence

from ritornel.catalog import Catalog
from ritornel.operators.frames import repartition_by_row_count
from ritornel.schemas import MEASURE_DAY_KEY, SERIES_KEY
from ritornel.sources.scratch import materialize


def snapshot_coverage(catalog: Catalog) -> DataFrame:
    """Count expected, observed, missing, duplicated and unlinked recordings per measure and day.

    A recording linked to the measure's service is expected every calendar day from its first
    reading. The expected count is therefore a running total of first readings, which avoids
    expanding each series to the full date range.
    """
    measures = catalog.pop_measure_type
    linked_series = (
        catalog.recording_source.join(broadcast(measures), "source_id")
        .selectExpr(*SERIES_KEY, "true AS linked")
        .distinct()
    )
    daily_counts = materialize(
        _weekly_coverage_bitmasks(catalog.popularity_measure)
        .join(linked_series, SERIES_KEY, "left")
        .withColumn(
            "first_day", F.min("first_day").over(Window.partitionBy(*SERIES_KEY))
        )
        .selectExpr("*", "explode(sequence(0, 6)) AS place")
        .filter("getbit(read_days, place) = 1")
        .selectExpr(
            "pop_measure_type_id",
            "linked",
            "date_from_unix_date(week + place) AS pop_date",
            "week + place = first_day AS is_first",
            "getbit(repeated_days, place) = 1 AS repeated",
        )
        .groupBy(*MEASURE_DAY_KEY)
        .agg(
            expr("count_if(linked AND is_first)").alias("newly_due"),
            expr("count_if(linked)").alias("num_read"),
            expr("count_if(linked AND repeated)").alias("num_repeated"),
            expr("count_if(linked IS NULL)").alias("num_unlinked"),
        )
    )
    date_range = daily_counts.agg(
        sequence(F.min("pop_date"), F.max("pop_date"))
    ).scalar()
    cumulative_window = Window.partitionBy("pop_measure_type_id").orderBy("pop_date")
    return (
        measures.withColumn("days", date_range)
        .select("pop_measure_type_id", explode("days").alias("pop_date"))
        .join(daily_counts, MEASURE_DAY_KEY, "left")
        .fillna(0)
        .withColumn("num_due", F.sum("newly_due").over(cumulative_window))
        .selectExpr(
            *MEASURE_DAY_KEY,
            "num_due",
            "num_read",
            "num_due - num_read AS num_missed",
            "num_repeated",
            "num_unlinked",
        )
    )


def _weekly_coverage_bitmasks(readings: DataFrame) -> DataFrame:
    """Build bitmasks of days with any and with multiple readings, per series and 7-day ``week``."""

    def build_bitmask_expr(min_count: int) -> str:
        return " + ".join(
            f"if(count_if(day = week + {n}) >= {min_count}, {2**n}, 0)"
            for n in range(7)
        )

    reading_days = (
        readings.filter("date IS NOT NULL")
        .selectExpr(*SERIES_KEY, "unix_date(pop_date) AS day")
        .withColumn("week", expr("day - pmod(day, 7)"))
    )
    return (
        repartition_by_row_count(reading_days, [*SERIES_KEY, "week"])
        .groupBy(*SERIES_KEY, "week")
        .agg(
            F.min("day").alias("first_day"),
            expr(build_bitmask_expr(1)).alias("read_days"),
            expr(build_bitmask_expr(2)).alias("repeated_days"),
        )
    )
