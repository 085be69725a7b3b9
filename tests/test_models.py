"""Tests for model accuracy on held-out data and behaviour with sparse training data."""

from collections import Counter
from datetime import date
from math import dist, isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from ritornel import open_catalog
from ritornel.plans.models import composers, forecast, imputation, shapes
from tests.comparison import collect_sorted_rows
from tests.tables import make_timestamp


@pytest.fixture
def sample(spark, sample_dir):
    return open_catalog(spark, sample_dir)


def make_weekly_readings(values_by_recording: dict[int, list[int]]) -> list[tuple]:
    return [
        (10 * recording_id + week, 1, make_timestamp(1 + 7 * week), value, recording_id)
        for recording_id, values in values_by_recording.items()
        for week, value in enumerate(values)
    ]


def test_composer_prediction_beats_baseline_without_label_leakage(sample):
    predictions = composers.predict_missing_composers(sample)
    test_rows = sorted(
        predictions.filter("split = 'test'").collect(), key=lambda row: row.confidence
    )
    correct = [row.predicted_composer_id == row.true_composer_id for row in test_rows]
    majority_baseline = max(
        Counter(row.true_composer_id for row in test_rows).values()
    ) / len(test_rows)
    assert len(test_rows) >= 50 and np.mean(correct) >= majority_baseline + 0.25
    assert np.mean(correct[len(correct) // 2 :]) > np.mean(correct[: len(correct) // 2])

    corrupted_label = expr(
        "if(song_id % 7 = 0 AND composer_id IS NOT NULL, 1, composer_id)"
    )
    corrupted_catalog = sample.replace(
        song=sample.song.withColumn("composer_id", corrupted_label)
    )
    output_columns = ["song_id", "predicted_composer_id", "confidence"]
    rerun_rows = collect_sorted_rows(
        composers.predict_missing_composers(corrupted_catalog), *output_columns
    )
    assert set(collect_sorted_rows(predictions, *output_columns)) <= set(rerun_rows)


def test_composer_prediction_favours_catalog_prefix_and_uses_performer_if_untitled(
    catalog_of,
):
    prefixes = {1: "KÖV", 2: "HWV", 3: "RV"}
    train_ids = [song_id for song_id in range(1, 40) if song_id % 7]
    composer_by_song = {
        song_id: 1 if song_id < 5 else 2 if song_id < 10 else 3 for song_id in train_ids
    }
    catalog = catalog_of(
        composer=list(prefixes.items()),
        performer=[(1, "Specialist"), (2, "SPECIALIST")],
        song=[
            *(
                (n, composer_id, f"Sonata in C major, {prefixes[composer_id]} {n}")
                for n, composer_id in composer_by_song.items()
            ),
            (70, 1, "sonata in c major, kov 70"),
            (77, 2, None),
        ],
        recording=[(5, 5), (6, 6), (77, 77), (99, 404)],
        recording_performer=[(5, 1), (6, 1), (77, 2), (77, 404), (99, 1)],
    )
    actual = collect_sorted_rows(
        composers.predict_missing_composers(catalog).drop("confidence")
    )
    assert actual == [(70, "test", 1, 1), (77, "test", 2, 2)]


def test_song_without_features_gets_most_frequent_composer_or_null(catalog_of):
    songs = [
        (1, 3, "a"),
        (2, 2, "b"),
        (3, 1, "c"),
        (4, None, None),
        (5, 99, "dangling"),
    ]
    catalog = catalog_of(composer=[(1, "Rare"), (2, "Éa"), (3, "EA")], song=songs)
    assert collect_sorted_rows(composers.predict_missing_composers(catalog)) == [
        (4, "missing", None, 2, 0.0)
    ]
    untrained_predictions = composers.predict_missing_composers(catalog_of(song=songs))
    assert collect_sorted_rows(untrained_predictions) == [
        (4, "missing", None, None, None)
    ]


def test_forecast_beats_naive_baseline_without_lookahead(sample):
    readings = sample.popularity_measure
    rows = collect_sorted_rows(forecast.forecast_popularity(readings))
    actual, previous, predicted = np.log1p([row[3:] for row in rows]).T
    assert len(rows) >= 1000 and len({row[2] for row in rows}) == 7
    assert np.linalg.norm(predicted - actual) <= 0.97 * np.linalg.norm(
        previous - actual
    )

    first_day = min(row[2] for row in rows)
    perturbed_value = col("value") * when(col("pop_date") >= first_day, 3).otherwise(1)
    perturbed_forecasts = forecast.forecast_popularity(
        readings.withColumn("value", perturbed_value)
    )
    first_day_forecasts = [
        row[5]
        for row in collect_sorted_rows(
            perturbed_forecasts.filter(col("pop_date") == first_day)
        )
    ]
    assert first_day_forecasts == pytest.approx(
        [row[5] for row in rows if row[2] == first_day]
    )


def test_forecast_reverts_to_normal_level_after_spike(catalog_of):
    readings = [
        (
            100 * series_id + day,
            1,
            make_timestamp(day),
            1000 if (day + series_id) % 23 == 0 else 100,
            series_id,
        )
        for series_id in range(46)
        for day in range(1, 31)
    ]
    invalid_readings = [
        (-1, 1, None, 5, 1),
        (-2, 1, make_timestamp(30, 1), None, 1),
        (-3, 1, make_timestamp(35), -7, 1),
    ]
    catalog = catalog_of(popularity_measure=readings + invalid_readings)
    forecasts = forecast.forecast_popularity(catalog.popularity_measure).collect()
    post_spike_forecasts = [row.forecast for row in forecasts if row.previous == 1000]
    assert len(forecasts) == 46 * 7 and post_spike_forecasts == pytest.approx(
        [100] * 14, rel=0.05
    )


def test_forecast_is_finite_and_falls_back_to_previous_value(
    spark, awkward_dir, catalog_of
):
    noisy_readings = open_catalog(spark, awkward_dir).popularity_measure
    noisy_forecasts = forecast.forecast_popularity(noisy_readings).collect()
    assert noisy_forecasts and all(
        isfinite(row.forecast) and row.forecast >= 0 for row in noisy_forecasts
    )
    short_history = catalog_of(
        popularity_measure=[
            (day, 1, make_timestamp(day), 10 * day, 1) for day in range(1, 9)
        ]
    )
    actual = collect_sorted_rows(
        forecast.forecast_popularity(short_history.popularity_measure)
    )
    assert actual == [(1, 1, date(2023, 12, 8), 80, 70, pytest.approx(70))]


def test_imputation_returns_null_for_constant_predictor(catalog_of):
    ranks = [(1, 1, make_timestamp(1), 5, 1), (2, 1, make_timestamp(1), 5, 2)]
    catalog = catalog_of(
        popularity_measure=[
            *ranks,
            (3, 2, make_timestamp(1), 10, 1),
            (4, 2, make_timestamp(1), 30, 2),
        ]
    )
    estimates = imputation.impute_missing_measure(catalog.popularity_measure)
    assert collect_sorted_rows(estimates) == [(1, 5, 10, None), (2, 5, 30, None)]


def test_six_clusters_explain_most_variance(sample):
    profiles = dict(
        collect_sorted_rows(shapes.weekly_profiles(sample.popularity_measure, 1))
    )
    rows = collect_sorted_rows(shapes.cluster_trend_shapes(sample.popularity_measure))
    members = {
        cluster_id: [row[0] for row in rows if row[1] == cluster_id]
        for _, cluster_id, _, _ in rows
    }
    centroids = {
        label: np.mean([profiles[n] for n in ids], axis=0)
        for label, ids in members.items()
    }
    global_mean = np.mean(list(profiles.values()), axis=0)
    assert len(centroids) == 6 and all(
        cluster_id == min(ids) for cluster_id, ids in members.items()
    )
    for recording_id, cluster_id, *distances in rows:
        profile = profiles[recording_id]
        assert distances == pytest.approx(
            [dist(profile, centroids[cluster_id]), dist(profile, global_mean)]
        )
    assert sum(row[2] ** 2 for row in rows) <= 0.35 * sum(row[3] ** 2 for row in rows)
    nearest_clusters = [
        min(centroids, key=lambda label: dist(profiles[row[0]], centroids[label]))
        for row in rows
    ]
    assert (
        np.mean(
            [cluster_id == row[1] for cluster_id, row in zip(nearest_clusters, rows)]
        )
        >= 0.95
    )


def test_clustering_groups_identical_shapes_and_excludes_incomplete_series(catalog_of):
    rising = [1, 2, 3, 4, 5, 6]
    values_by_recording = {
        1: rising,
        2: [7 * value for value in rising],
        3: [5] * 6,
        4: [5, 5, 0, 5, 5, 5],
    }
    readings = catalog_of(
        popularity_measure=make_weekly_readings(values_by_recording)
    ).popularity_measure
    clusters = collect_sorted_rows(
        shapes.cluster_trend_shapes(readings), "recording_id", "cluster_id"
    )
    assert clusters == [(1, 1), (2, 1), (3, 3)]


def test_clustering_populates_all_clusters_with_imbalanced_shapes(catalog_of):
    values_by_recording = {recording_id: [10**6] * 6 for recording_id in range(300)}
    values_by_recording |= {
        300 + power: [10**6 + 20**power] + [10**6] * 5 for power in range(5)
    }
    readings = catalog_of(
        popularity_measure=make_weekly_readings(values_by_recording)
    ).popularity_measure
    assert (
        len(
            set(
                collect_sorted_rows(shapes.cluster_trend_shapes(readings), "cluster_id")
            )
        )
        == 6
    )
