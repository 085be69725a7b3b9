"""Tests that approximate summaries stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ritornel import open_catalog
from ritornel.crosscheck import load_statement
from ritornel.plans.trends import summaries
from tests.comparison import fetch_rows, collect_sorted_rows
from tests.tables import make_timestamp

DATA_DIR_FIXTURES = ["crowded_dir", "awkward_dir", "empty_dir"]
SORTED_VALUES_SQL = """
    SELECT pop_measure_type_id, date::DATE, list(value ORDER BY value)
    FROM popularity_measure WHERE date IS NOT NULL AND value IS NOT NULL
    GROUP BY 1, 2 ORDER BY 1, 2
"""


@pytest.fixture
def crowded_dir(folder_of):
    """Write more readings for one day than a sketch retains, with values beyond double precision."""
    return folder_of(
        song=[(song_id, song_id // 3) for song_id in range(20_000)],
        recording=[(recording_id, recording_id // 2) for recording_id in range(50_000)],
        popularity_measure=[
            (n, 1, make_timestamp(1), 2**60 + n * n % 99_991, n) for n in range(60_000)
        ],
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_weekly_reach_is_within_five_percent_of_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = sorted(fetch_rows(data_dir, load_statement("exact_weekly_reach")))
    actual = collect_sorted_rows(summaries.weekly_reach(open_catalog(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_percentiles_are_observed_values_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = fetch_rows(data_dir, SORTED_VALUES_SQL)
    actual = collect_sorted_rows(
        summaries.value_percentiles(open_catalog(spark, data_dir).popularity_measure)
    )
    assert [row[:3] for row in actual] == [
        (*group[:2], len(group[2])) for group in groups
    ]
    for row, (_, _, values) in zip(actual, groups):
        for percentile, value in zip(summaries.PERCENTILES, row[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            target_rank = percentile / 100 * len(values)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank <= target_rank + tolerance
                and max_rank >= target_rank - tolerance
            )
