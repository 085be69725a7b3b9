"""Forecast the next daily value of a time series from its previous seven values.

The previous value is a strong baseline unless it was a spike or a stale count. The model therefore
learns, per measure, how far the log value reverts towards the weekly median, mean and maximum.
It uses ridge regression, with the normal equations aggregated in a single Spark pass.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from ritornel.operators.series import daily_window, daily_values
from ritornel.schemas import SERIES_KEY
from ritornel.services import MEASURE_IDS
from ritornel.sources.scratch import materialize_with_metrics

NUM_LAGS = 7
RIDGE_PENALTY = 0.1

_LAG_COLUMNS = [f"lag_{lag}" for lag in range(1, NUM_LAGS + 1)]

# Reference levels a series may revert to. Each feature is a level minus the latest log value.
LEVELS = {
    "day_before": "lag_2",
    "recent_median": "greatest(least(lag_1, lag_2), least(greatest(lag_1, lag_2), lag_3))",
    "week_median": f"sort_array(array({', '.join(_LAG_COLUMNS)}))[{NUM_LAGS // 2}]",
    "week_mean": f"({' + '.join(_LAG_COLUMNS)}) / {NUM_LAGS}",
    "week_peak": f"greatest({', '.join(_LAG_COLUMNS)})",
}


def forecast_popularity(readings: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast daily values for the last ``test_days`` days, training on all earlier days.

    Each forecast uses only data from preceding days. Negative values are ignored. Measures with
    no training data fall back to the previous value.
    """
    examples, metrics = materialize_with_metrics(
        _build_examples(readings), last_day=F.max("pop_date")
    )
    examples = examples.filter("has_history")
    is_test = datediff(lit(metrics["last_day"]), "pop_date") < test_days
    log_deltas = [
        when(
            col("model") == model_id,
            expr(" + ".join(map("{}D * {}".format, weights, LEVELS))),
        )
        for model_id, weights in _fit_weights(examples.filter(~is_test)).items()
    ]
    forecast = expm1(log1p("previous") + coalesce(*log_deltas, lit(0.0)))
    return examples.filter(is_test).select(
        *SERIES_KEY,
        "pop_date",
        col("value").alias("actual"),
        "previous",
        least(greatest(forecast, lit(0.0)), lit(2.0**63)).alias("forecast"),
    )


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build lag features for each daily value. All unknown measures share ``model`` 0."""
    lags = {
        name: F.lag("level", lag).over(daily_window())
        for lag, name in enumerate(_LAG_COLUMNS, start=1)
    }
    return (
        daily_values(readings.filter("value >= 0"))
        .withColumn("level", log1p("value"))
        .withColumns({"previous": F.lag("value").over(daily_window()), **lags})
        .selectExpr(
            *SERIES_KEY,
            "pop_date",
            "value",
            "previous",
            f"if(pop_measure_type_id IN {MEASURE_IDS}, pop_measure_type_id, 0) AS model",
            f"{_LAG_COLUMNS[-1]} IS NOT NULL AS has_history",
            *(f"{level} - lag_1 AS {name}" for name, level in LEVELS.items()),
        )
    )


def _fit_weights(examples: DataFrame) -> dict[int, list[float]]:
    """Fit a ridge regression per model and return the feature weights by model id."""
    product_sums = [
        f"sum({feature} * {other})" for feature in LEVELS for other in [*LEVELS, "move"]
    ]
    normal_equations = (
        examples.withColumn("move", log1p("value") - log1p("previous"))
        .groupBy("model")
        .agg(expr(f"array({', '.join(product_sums)})"))
    )
    weights = {}
    for model_id, values in normal_equations.collect():
        system = np.reshape(values, (len(LEVELS), -1))
        gram = system[:, :-1] + RIDGE_PENALTY * np.eye(len(LEVELS))
        target = system[:, -1]
        weights[model_id] = np.linalg.solve(gram, target).round(6).tolist()
    return weights
