"""Popularity comparisons across seasons, weeks, decades and measures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    explode,
    lit,
    max_by,
    month,
    struct,
    try_divide,
    unix_date,
    when,
)

from ritornel.catalog import Catalog
from ritornel.functions.dates import decade_label, week_start
from ritornel.functions.numbers import DECIMAL_PLACES
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import running_total
from ritornel.operators.series import non_null_readings, last_values
from ritornel.plans.reports.details import recording_songs
from ritornel.schemas import SERIES_KEY
from ritornel.sources.scratch import materialize

MEASURE_ID_COLUMN = "pop_measure_type_id"
_MEASURE_PAIR_COLUMNS = ["measure_a", "measure_b"]


def is_holiday(date_col: str) -> Column:
    """Return whether the date falls between 18 and 26 December inclusive, in any year."""
    return (month(date_col) == 12) & dayofmonth(date_col).between(18, 26)


def holiday_lift(catalog: Catalog) -> DataFrame:
    """Compare holiday and non-holiday means for each song and measure with readings in both."""
    in_holiday = is_holiday("pop_date")
    value = col("value").cast("double")
    partial_aggs = {
        "holiday_readings": count_if(in_holiday),
        "other_readings": count_if(~in_holiday),
        "holiday_total": F.sum(when(in_holiday, value)),
        "other_total": F.sum(when(~in_holiday, value)),
    }
    return (
        non_null_readings(catalog.popularity_measure)
        .groupBy(*SERIES_KEY)
        .agg(*(expr.alias(name) for name, expr in partial_aggs.items()))
        .join(catalog.recording, "recording_id")
        .groupBy("song_id", MEASURE_ID_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in partial_aggs))
        .filter("holiday_readings > 0 AND other_readings > 0")
        .join(catalog.song, "song_id")
        .selectExpr(
            "song_id",
            MEASURE_ID_COLUMN,
            "title",
            "holiday_readings",
            "other_readings",
            "holiday_total / holiday_readings AS holiday_mean",
            "other_total / other_readings AS other_mean",
        )
        .withColumn("lift", try_divide("holiday_mean", "other_mean"))
    )


def weekly_composer_trends(catalog: Catalog) -> DataFrame:
    """Compute each composer's weekly mean, share of the measure's total and week-over-week growth.

    Each recording is counted once per week, using its last non-null value.
    """
    week_key = [MEASURE_ID_COLUMN, "week_start"]
    weekly = materialize(
        last_values(
            catalog.popularity_measure, week_start("pop_date").alias("week_start")
        )
        .join(recording_songs(catalog).dropna(subset="composer_id"), "recording_id")
        .groupBy("composer_id", *week_key)
        .agg(
            count("*").alias("num_recordings"),
            F.expr("sum(double(value))").alias("total"),
        )
        .join(catalog.composer, "composer_id")
        .withColumn("avg_value", F.expr("total / num_recordings"))
    )
    weekly_window = Window.partitionBy("composer_id", MEASURE_ID_COLUMN).orderBy(
        unix_date("week_start")
    )
    previous_week_window = weekly_window.rangeBetween(-7, -7)
    with_previous = weekly.withColumn(
        "earlier_value", F.max("avg_value").over(previous_week_window)
    )
    weekly_totals = weekly.groupBy(*week_key).agg(F.sum("total").alias("overall"))
    return skew_join(with_previous, weekly_totals, week_key).select(
        "composer_id",
        *week_key,
        "composer_name",
        "num_recordings",
        "avg_value",
        try_divide("total", "overall").alias("share"),
        try_divide("avg_value", "earlier_value").alias("growth"),
    )


def popularity_by_decade(catalog: Catalog) -> DataFrame:
    """Aggregate the latest values by measure and recording decade, with an ``all`` rollup.

    The exact median is derived from cumulative counts of the distinct values, so that no task
    holds an entire group.
    """
    group_cols = [MEASURE_ID_COLUMN, "decade"]
    value_counts = (
        last_values(catalog.popularity_measure)
        .join(catalog.recording, "recording_id")
        .withColumn("decade", explode(array(decade_label("recorded_date"), lit("all"))))
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("ties"), F.min("recording_id").alias("lowest_id"))
    )

    def value_at_rank(rank_expr: str) -> str:
        return f"min(if(running_total >= {rank_expr}, double(value), NULL))"

    median_expr = f"({value_at_rank('(group_total + 1) div 2')} + {value_at_rank('group_total div 2 + 1')}) / 2"
    return (
        running_total(value_counts, group_cols, ["value"], "ties")
        .groupBy(*group_cols)
        .agg(
            F.sum("ties").alias("num_recordings"),
            F.expr("sum(double(value) * ties) / sum(ties)").alias("avg_value"),
            F.expr(median_expr).alias("median_value"),
            max_by("lowest_id", "value").alias("top_recording_id"),
        )
    )


def _count_score_pairs(catalog: Catalog) -> DataFrame:
    """Count the songs with each combination of scores for every pair of measures."""
    scores = (
        last_values(catalog.popularity_measure)
        .join(catalog.recording, "recording_id")
        .groupBy("song_id", MEASURE_ID_COLUMN)
        .agg(F.max("value").alias("score"))
        .groupBy("song_id")
        .agg(collect_list(struct(MEASURE_ID_COLUMN, "score")).alias("scores"))
        .join(catalog.song, "song_id", "semi")
    )
    return (
        scores.selectExpr("scores", "inline(scores) AS (measure_a, score_a)")
        .selectExpr("*", "inline(scores) AS (measure_b, score_b)")
        .filter("measure_a < measure_b")
        .groupBy(*_MEASURE_PAIR_COLUMNS, "score_a", "score_b")
        .agg(count("*").alias("songs"))
    )


def measure_agreement(catalog: Catalog) -> DataFrame:
    """Compute Spearman's rank correlation for each pair of measures, over songs scored on both.

    A song's score is the maximum of its recordings' latest values. Tied songs share their mean
    rank, so only the distinct scores have to be ranked.
    """
    pairs = materialize(_count_score_pairs(catalog))
    score_counts = (
        pairs.selectExpr(
            *_MEASURE_PAIR_COLUMNS,
            "songs",
            "stack(2, 'a', score_a, 'b', score_b) AS (side, score)",
        )
        .groupBy(*_MEASURE_PAIR_COLUMNS, "side", "score")
        .agg(F.sum("songs").alias("songs"))
    )
    centered_ranks = running_total(
        score_counts, [*_MEASURE_PAIR_COLUMNS, "side"], ["score"], "songs"
    ).selectExpr(
        *_MEASURE_PAIR_COLUMNS,
        "side",
        "score",
        "running_total - (songs + group_total) / 2 AS from_middle",
    )
    for side in ("a", "b"):
        side_ranks = centered_ranks.filter(col("side") == side).selectExpr(
            *_MEASURE_PAIR_COLUMNS, f"score AS score_{side}", f"from_middle AS {side}"
        )
        pairs = skew_join(pairs, side_ranks, [*_MEASURE_PAIR_COLUMNS, f"score_{side}"])
    correlation_expr = (
        "try_divide(sum(songs * a * b), sqrt(sum(songs * a * a) * sum(songs * b * b)))"
    )
    return pairs.groupBy(*_MEASURE_PAIR_COLUMNS).agg(
        F.sum("songs").alias("num_songs"),
        F.round(F.expr(correlation_expr), DECIMAL_PLACES).alias("spearman"),
    )
