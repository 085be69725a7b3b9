"""Impute one service's popularity score from another service's rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    when,
)

from ritornel.operators.series import last_values
from ritornel.services import CHART_RANK, PLAYLIST_POPULARITY
from ritornel.sources.scratch import materialize_with_metrics

LOWEST_SCORE, HIGHEST_SCORE = 0.0, 100.0


def impute_missing_measure(
    readings: DataFrame,
    known: int = CHART_RANK.type_id,
    wanted: int = PLAYLIST_POPULARITY.type_id,
) -> DataFrame:
    """Estimate the ``wanted`` measure for each recording with a current ``known`` value.

    Fits a least-squares regression of the score on ``ln(1 + known value)``, using recordings that
    have both measures. All estimates are null if the data is insufficient to fit a line.
    """
    measure_id = col("pop_measure_type_id")
    latest_values = (
        last_values(
            readings.filter(measure_id.isin(known, wanted) & (col("value") >= 0))
        )
        .groupBy("recording_id")
        .agg(
            F.max(when(measure_id == known, col("value"))).alias("known_value"),
            F.max(when(measure_id == wanted, col("value"))).alias("actual"),
        )
        .dropna(subset="known_value")
    )
    x, y = log1p("known_value"), col("actual")
    latest_values, coefficients = materialize_with_metrics(
        latest_values, slope=regr_slope(y, x), intercept=regr_intercept(y, x)
    )
    if coefficients["slope"] is None:
        return latest_values.withColumn("estimate", lit(None).cast("double"))
    prediction = x * coefficients["slope"] + coefficients["intercept"]
    clipped_prediction = least(
        greatest(prediction, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE)
    )
    return latest_values.withColumn("estimate", clipped_prediction)
