"""Tests for trend and quality analyses using hand-computed cases: ties, outages, nulls and thresholds."""

import pytest

from ritornel.plans.dedupe.review import title_merge_conflicts
from ritornel.plans.quality import coverage, links
from ritornel.plans.trends import comparisons, curves, movements, repertoire
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.effort import measured
from tests.tables import LOOKUP_TABLES, make_timestamp


def day(number: int):
    return make_timestamp(number).date()


def make_readings(*readings: tuple) -> list[tuple]:
    """Build reading rows with sequential IDs from (recording, measure, day, value) tuples."""
    return [
        (
            reading_id,
            measure_id,
            day_number and make_timestamp(day_number),
            value,
            recording_id,
        )
        for reading_id, (recording_id, measure_id, day_number, value) in enumerate(
            readings
        )
    ]


def make_series_readings(values: dict[int, dict[int, int | None]]) -> list[tuple]:
    """Build reading tuples for measure 1 from a {recording_id: {day: value}} mapping."""
    return [
        (recording_id, 1, *reading)
        for recording_id, by_day in values.items()
        for reading in by_day.items()
    ]


@pytest.fixture
def readings_of(catalog_of):
    return lambda *readings: catalog_of(
        popularity_measure=make_readings(*readings)
    ).popularity_measure


def test_streak_continues_across_outage_but_resets_after_leaving_chart(readings_of):
    values = {1: {1: 9, 2: 1, 5: 9}, 2: {1: 5, 2: 5, 5: 5}, 3: {1: 5, 2: 7, 5: None}}
    chart_df = movements.chart_movements(
        readings_of(*make_series_readings(values), (3, 1, None, 99)), chart_size=2
    )
    assert collect_sorted_rows(chart_df.drop("pop_measure_type_id", "value")) == [
        (day(1), 1, 1, None, 1, 1, 1),
        (day(1), 2, 2, None, 2, 1, 1),
        (day(2), 1, 3, 3, 1, 1, 1),
        (day(2), 2, 2, 2, 2, 2, 2),
        (day(5), 1, 1, 3, 1, 2, 1),
        (day(5), 2, 2, 2, 2, 3, 3),
    ]


def test_spike_thresholds_are_inclusive(readings_of):
    baseline = {1: 10, 2: 18, 3: 22, 4: 99}
    values = {
        1: baseline | {8: 30},
        2: baseline | {8: 29},
        3: baseline | {8: 15},
        4: baseline | {8: 16},
        5: baseline | {9: 500},
        6: baseline | {4: None, 8: 500},
        7: dict.fromkeys(baseline, 9) | {5: 500},
        8: dict.fromkeys(baseline, 10) | {5: 0},
    }
    spikes_df = curves.popularity_spikes(readings_of(*make_series_readings(values)))
    actual = collect_sorted_rows(spikes_df, "recording_id", "baseline", "direction")
    assert actual == [(1, 20, "spike"), (3, 20, "drop"), (8, 10, "drop")]


def test_daily_series_uses_last_non_null_value_and_seven_calendar_day_window(
    readings_of,
):
    readings_df = readings_of(
        (1, 1, 1, 99),
        (1, 1, 1, 10),
        (1, 1, 1, None),
        (1, 1, 7, 20),
        (1, 1, 8, 60),
        (1, 1, None, 5),
    )
    assert collect_sorted_rows(curves.daily_series_trend(readings_df)) == [
        (1, 1, day(1), 10, None, None, 10, 1),
        (1, 1, day(7), 20, day(1), 10, 15, 2),
        (1, 1, day(8), 60, day(7), 40, 40, 2),
    ]
    filled = collect_sorted_rows(
        curves.fill_daily_series(readings_df), "pop_date", "value", "days_stale"
    )
    assert filled == [
        *((day(1 + n), 10, n) for n in range(6)),
        (day(7), 20, 0),
        (day(8), 60, 0),
    ]


def test_trend_line_requires_two_days_and_has_null_r_squared_when_flat(readings_of):
    values = {1: {1: 1, 2: 3, 3: 2}, 2: {4: 7, 9: 7}, 3: {1: 5}}
    trends_df = curves.series_trend_lines(readings_of(*make_series_readings(values)))
    assert collect_sorted_rows(trends_df) == [
        (1, 1, 3, day(1), 0.5, 1.5, 0.25),
        (2, 1, 2, day(4), 0, 7, None),
    ]


def test_popularity_index_compares_only_series_present_on_both_days(readings_of):
    values = {
        1: {1: 10, 2: 15, 6: 0, 7: 5, 8: 20},
        2: {2: 1000},
        3: {1: 70, 6: 1, 8: 9},
    }
    index_df = repertoire.popularity_index(
        readings_of(*make_series_readings(values), (1, 2, 4, 8))
    )
    assert collect_sorted_rows(index_df) == [
        (1, day(1), 2, None, 0, None, 100),
        (1, day(2), 2, day(1), 1, 1.5, 150),
        (1, day(6), 2, day(2), 1, None, 150),
        (1, day(7), 1, day(6), 1, None, 150),
        (1, day(8), 2, day(7), 1, 4, 600),
        (2, day(4), 1, None, 0, None, 100),
    ]


def test_rank_correlation_averages_tied_ranks_and_is_null_for_constant_scores(
    catalog_of,
):
    scores = {1: [10, 20, 20, 40], 2: [1, 3, 2, 4], 3: [7, 7]}
    current = [
        (n, measure_id, 2, v)
        for measure_id, values in scores.items()
        for n, v in enumerate(values)
    ]
    ignored = [
        (0, 1, 1, 99),
        (0, 1, 3, None),
        (0, 1, None, 99),
        (5, 1, 2, 30),
        (4, 1, 2, 15),
    ]
    catalog = catalog_of(
        song=[(n, None, "Same title") for n in range(5)],
        recording=[*((n, n) for n in range(5)), (5, 3)],
        popularity_measure=make_readings(*current, *ignored),
    )
    expected = [(1, 2, 4, 4.5 / (4.5 * 5) ** 0.5), (1, 3, 2, None), (2, 3, 2, None)]
    assert_same_rows(comparisons.measure_agreement(catalog), expected)


def test_holiday_lift_includes_boundary_dates_and_is_null_for_zero_baseline(catalog_of):
    values = {1: {17: 1, 18: 10, 26: 20, 27: 5, 28: None}, 2: {1: 0, 20: 4}, 3: {20: 9}}
    catalog = catalog_of(
        song=[(n, None, None) for n in values],
        recording=[(n, n) for n in values],
        popularity_measure=make_readings(*make_series_readings(values)),
    )
    lifts = collect_sorted_rows(comparisons.holiday_lift(catalog))
    assert lifts == [(1, 1, None, 2, 2, 15, 3, 5), (2, 1, None, 1, 1, 4, 0, None)]


def test_weekly_growth_is_null_when_previous_week_is_missing(catalog_of):
    values = {1: {4: 99, 10: 10, 11: 30, 25: 60}, 2: {4: 30}}
    catalog = catalog_of(
        composer=[(1, "A"), (2, "A")],
        song=[(1, 1, "T"), (2, 2, "T")],
        recording=[(1, 1), (2, 2)],
        popularity_measure=make_readings(*make_series_readings(values)),
    )
    trends_df = comparisons.weekly_composer_trends(catalog)
    assert collect_sorted_rows(
        trends_df, "composer_id", "week_start", "avg_value", "share", "growth"
    ) == [
        (1, day(4), 10, 0.25, None),
        (1, day(11), 30, 1, 3),
        (1, day(25), 60, 1, None),
        (2, day(4), 30, 0.75, None),
    ]


def test_popularity_by_decade_uses_exact_median_and_breaks_ties_by_lowest_id(
    catalog_of,
):
    dates = {1: day(1).replace(year=1980), 2: day(31).replace(year=1989), 3: None}
    catalog = catalog_of(
        recording=[
            (recording_id, 1, recording_date)
            for recording_id, recording_date in dates.items()
        ],
        popularity_measure=make_readings(
            *make_series_readings({1: {1: 99, 2: 2}, 2: {1: 5}, 3: {1: 5}, 4: {1: 70}})
        ),
    )
    assert collect_sorted_rows(comparisons.popularity_by_decade(catalog)) == [
        (1, "1980s", 2, 3.5, 3.5, 2),
        (1, "all", 3, 4, 5, 2),
        (1, "unknown", 1, 5, 5, 3),
    ]


def test_coverage_reports_all_expected_recordings_missing_on_day_without_snapshot(
    catalog_of,
):
    readings = [
        (1, 1, 1, 5),
        (1, 1, 1, 6),
        (3, 1, 1, 5),
        (2, 1, 3, None),
        (1, 1, None, 5),
    ]
    catalog = catalog_of(
        pop_measure_type=[(1, "rank", 1)],
        recording_source=[
            (1, 1, "a"),
            (1, 1, "b"),
            (2, 1, "c"),
            (3, 2, "d"),
            (4, 1, "unread"),
        ],
        popularity_measure=make_readings(*readings),
    )
    assert collect_sorted_rows(coverage.snapshot_coverage(catalog)) == [
        (1, day(1), 1, 1, 0, 1, 1),
        (1, day(2), 1, 0, 1, 0, 0),
        (1, day(3), 2, 1, 1, 0, 0),
    ]


def test_title_conflict_requires_different_composer_names(catalog_of):
    catalog = catalog_of(
        composer=[(1, "Ré"), (2, "RE"), (3, "Sol")],
        song=[
            *[(1, None, "air"), (2, 1, "Air"), (3, 2, "AIR"), (4, 3, "Aïr")],
            *[
                (5, 1, "Duet"),
                (6, 2, "Duet"),
                (7, 1, None),
                (8, 3, None),
                (9, 3, "Duet "),
            ],
        ],
        recording=[(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)],
    )
    assert collect_sorted_rows(title_merge_conflicts(catalog)) == [
        (2, "Air", "Ré", 4, 2, 2)
    ]


def test_track_ids_match_exactly_and_titles_ignore_case_and_accents(catalog_of):
    catalog = catalog_of(
        **LOOKUP_TABLES,
        song=[
            (1, None, "Élégie"),
            (2, None, "elegie"),
            (3, None, "Air"),
            (4, None, None),
        ],
        recording=[(n, n) for n in (1, 2, 3, 4)],
        recording_source=[
            *[(1, 1, "a")] * 2,
            (2, 2, "a"),
            (3, 1, "a"),
            (3, 1, "A"),
            (4, 3, ""),
        ],
    )
    assert collect_sorted_rows(links.link_ambiguity(catalog.recording_source)) == [
        (1, 1, 2, 1, True, "a", 1),
        (2, 2, 1, 1, True, "a", 0),
        (3, 1, 2, 2, False, None, 1),
        (4, 3, 1, 1, True, "", 0),
    ]
    overlap = collect_sorted_rows(links.service_overlap(catalog))
    assert overlap[:2] == [(1, 2, 2, 1, 1, 0.5), (1, 3, 2, 0, 0, 0)]
    assert overlap[5:] == [(3, 4, 0, 0, 0, None)]


def test_coverage_task_memory_stays_below_one_row_per_series_day(
    spark, catalog_of, spread_out
):
    num_series, num_days = 20_000, 40
    readings_df = spark.range(num_series * num_days, numPartitions=1).selectExpr(
        "id AS popularity_measure_id",
        "1 AS pop_measure_type_id",
        f"date_add(DATE '1969-12-10', int(id div {num_series})) AS date",
        f"id % {num_series} AS recording_id",
    )
    catalog = catalog_of(**LOOKUP_TABLES, recording_source=[(5, 1, "a")])
    with measured(spark) as metrics:
        coverage_df = coverage.snapshot_coverage(
            catalog.replace(popularity_measure=readings_df)
        )
    counts = collect_sorted_rows(
        coverage_df.filter("pop_measure_type_id = 1").drop("pop_date")
    )
    assert counts == [(1, 1, 1, 0, 0, num_series - 1)] * num_days
    assert 0 < metrics.task_memory < 32 * num_series * num_days
