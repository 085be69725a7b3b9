"""Tests for reports: hand-computed results, sort order, the report book and SQL functions."""

from datetime import date
from random import Random

from ritornel import open_catalog
from ritornel.operators.series import summarize_series
from ritornel.plans.reports import book, changes, charts, jobs, leaderboards, lookups
from ritornel.plans.reports.sql_functions import register_reports
from ritornel.schemas import CATALOG_TABLES
from tests.comparison import collect_sorted_rows
from tests.effort import measured
from tests.tables import LOOKUP_TABLES, make_timestamp

SINGLE_WORK_TABLES = {
    **LOOKUP_TABLES,
    "composer": [(1, "C")],
    "performer": [(1, "b"), (2, "Z"), (3, "b")],
    "song": [(1, 1, 'Mass: No. 7. "It\'s Café"'), (2, None, "Anonymous")],
    "recording": [(1, 1), (2, 2), (3, 1)],
    "recording_performer": [(1, 1), (1, 2), (1, 3), (2, 1), (3, 99)],
}


def test_charts_rank_only_latest_day_readings_with_complete_metadata(catalog_of):
    readings = [
        (1, 1, make_timestamp(2), 99, 2),
        (2, 1, make_timestamp(2), 98, 3),
        (3, 1, make_timestamp(2), 5, 1),
        (4, 1, make_timestamp(1), 50, 1),
        (5, 2, make_timestamp(1), 50, 1),
    ]
    chart = charts.top_recordings(
        catalog_of(**SINGLE_WORK_TABLES, popularity_measure=readings)
    )
    actual = collect_sorted_rows(
        chart, "performers", "pop_date", charts.RANK_COLUMN, "measure_type", "value"
    )
    assert actual == [("Z, b, b", date(2023, 12, 2), 1, "rank", 5)]


def test_daily_rank_breaks_ties_by_lowest_id_and_ranks_nulls_lowest(catalog_of):
    readings = [
        (1, 1, make_timestamp(1), 7, 1),
        (2, 1, make_timestamp(1), 7, 1),
        (3, 1, make_timestamp(1), None, 1),
    ]
    ranked = charts.daily_rank(
        catalog_of(**SINGLE_WORK_TABLES, popularity_measure=readings)
    )
    actual = collect_sorted_rows(
        ranked, "popularity_measure_id", "top_rank", "bottom_rank"
    )
    assert actual == [(1, 1, 2), (2, 2, 3), (3, 3, 1)]


def test_leaderboard_minimum_is_exclusive_and_average_rounds_half_up(catalog_of):
    catalog = catalog_of(
        composer=[(1, "A"), (2, "B")],
        song=[(1, 1), (2, 1), (3, 2)],
        recording=[(1, 1), (2, 2), (3, 3)],
        popularity_measure=[
            (1, 1, None, 10, 1),
            (2, 1, make_timestamp(1), 11, 2),
            (3, 1, make_timestamp(1), 99, 3),
        ],
    )
    assert collect_sorted_rows(leaderboards.top_composers(catalog)) == [
        (1, 1, "A", 11, 2)
    ]
    assert collect_sorted_rows(
        leaderboards.top_composers(catalog, minimum=0, limit=1)
    ) == [(1, 1, "B", 99, 1)]


def test_popularity_change_counts_once_per_service_with_single_track_id(catalog_of):
    values_by_recording = {1: [50, 100], 2: [100, 80], 3: [10, 0], 4: [10, 20], 5: [7]}
    links = [
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 1, "c"),
        (2, 1, "c"),
        (3, 1, "d"),
        (5, 1, "g"),
    ]
    catalog = catalog_of(
        composer=[(1, "C")],
        song=[(1, 1)],
        recording=[(recording_id, 1) for recording_id in values_by_recording],
        recording_source=[*links, (4, 1, "e"), (4, 1, "E")],
        popularity_measure=[
            (10 * recording_id + day, 2, make_timestamp(day), value, recording_id)
            for recording_id, values in values_by_recording.items()
            for day, value in enumerate(values, start=1)
        ],
    )
    actual = collect_sorted_rows(changes.composer_popularity_change(catalog, 2))
    assert actual == [(2, 1, "C", make_timestamp(1), make_timestamp(2), 18.75, 5)]


def test_readings_with_equal_timestamps_are_ordered_by_id(catalog_of):
    readings = [
        (n, 1, make_timestamp(day), 10 * n, 1)
        for n, day in [(2, 1), (1, 1), (4, 2), (3, 2)]
    ]
    series = summarize_series(
        catalog_of(popularity_measure=readings).popularity_measure
    )
    assert collect_sorted_rows(changes.series_endpoints(series)) == [
        (1, 1, 10, 40, make_timestamp(1), make_timestamp(2), 4, 75.0)
    ]


def test_biggest_movers_has_no_duplicates_when_top_and_bottom_overlap(catalog_of):
    ids = range(1, 26)
    catalog = catalog_of(
        composer=[(n, f"C{n}") for n in ids],
        song=[(n, n) for n in ids],
        recording=[(n, n) for n in ids],
        recording_source=[(n, 1, str(n)) for n in ids],
        popularity_measure=[
            (
                1000 * measure_type_id + 10 * n + day,
                measure_type_id,
                make_timestamp(day),
                value,
                n,
            )
            for measure_type_id, size in ((1, 15), (2, 25))
            for n in ids[:size]
            for day, value in ((1, n), (2, 100))
        ],
    )
    movers = changes.biggest_movers(catalog).select(
        "pop_measure_type", "position", "composer_id"
    )
    expected = [(1, n, n) for n in ids[:15]] + [
        (2, n, n) for n in [*ids[:10], *ids[15:]]
    ]
    assert movers.collect() == expected


def test_reports_are_sorted(spark, awkward_dir):
    catalog = open_catalog(spark, awkward_dir)
    measure_column = "pop_measure_type_id"
    rank_column = charts.RANK_COLUMN
    cases = [
        (
            charts.bottom_recordings(catalog),
            lambda row: (row.service_name.lower(), row[rank_column]),
        ),
        (
            leaderboards.top_performers(catalog),
            lambda row: (row[measure_column], row.source_rank),
        ),
        (
            lookups.song_history(catalog),
            lambda row: (row[measure_column], row.date or make_timestamp(0)),
        ),
        (
            changes.performer_popularity_change(catalog, 1).dropna(),
            lambda row: -row.avg_change,
        ),
    ]
    for report, sort_key in cases:
        keys = [sort_key(row) for row in report.collect()]
        assert len(set(keys)) > 5 and keys == sorted(keys)


def test_sql_functions_match_reports_and_can_be_redefined(
    spark, awkward_dir, catalog_of
):
    register_reports(
        catalog_of(
            **SINGLE_WORK_TABLES, popularity_measure=[(1, 1, make_timestamp(1), 5, 1)]
        )
    )
    history = spark.sql(
        "SELECT * FROM song_history(:title)", {"title": 'mass: no. 7. "it\'s cafe"'}
    )
    assert collect_sorted_rows(history) == [
        (1, 'Mass: No. 7. "It\'s Café"', 5, "Delta", make_timestamp(1))
    ]

    catalog = open_catalog(spark, awkward_dir)
    register_reports(catalog)
    reports_by_call = {
        "top_recordings()": charts.top_recordings(catalog),
        "bottom_recordings()": charts.bottom_recordings(catalog),
        "top_composers()": leaderboards.top_composers(catalog),
        "top_performers(2, num_entries => 3)": leaderboards.top_performers(
            catalog, 2, 3
        ),
        "song_history('INTERLUDE')": lookups.song_history(catalog, ["Interlude"]),
        "composer_popularity_change(9)": changes.composer_popularity_change(catalog, 9),
        "performer_popularity_change(3)": changes.performer_popularity_change(
            catalog, 3
        ),
    }
    for call, report in reports_by_call.items():
        result = spark.sql(f"SELECT * FROM {call}")
        assert result.dtypes == report.dtypes
        assert collect_sorted_rows(result) == collect_sorted_rows(report) != []
    assert all(map(spark.catalog.tableExists, CATALOG_TABLES))


def test_report_book_filters_by_name_or_id_and_is_overwritten_on_publish(
    spark, store, awkward_dir, catalog_of
):
    first_version = jobs.publish_report_book(store, open_catalog(spark, awkward_dir))
    assert first_version.partitions("top_recordings") == ["1", "2", "3", "4", "5"]
    chart = book.read_report(first_version, "top_recordings")
    ranks = chart.select("pop_measure_type_id", charts.RANK_COLUMN).collect()
    assert ranks == sorted(ranks)
    assert not any(
        book.read_report(first_version, name).isEmpty() for name in book.REPORT_SPECS
    )
    service_rows = collect_sorted_rows(book.slice_report(chart, service="lambda"))
    assert service_rows == collect_sorted_rows(
        chart.filter("pop_measure_type_id IN (3, 4)")
    )
    by_name, by_id = (
        collect_sorted_rows(book.slice_report(chart, measure=key))
        for key in ("plays", 3)
    )
    assert (
        by_name
        == by_id
        == collect_sorted_rows(first_version.read("top_recordings", [3]))
    )

    smaller_catalog = catalog_of(
        **SINGLE_WORK_TABLES, popularity_measure=[(1, 2, make_timestamp(1), 5, 1)]
    )
    jobs.publish_report_book(store, smaller_catalog)
    assert store.latest().partitions("top_recordings") == ["2"]
    assert store.latest().partitions("top_composers") == []


def test_measure_details_does_not_shuffle_titles_for_each_day(
    spark, store, catalog_of, spread_out
):
    # Use synthetic titles made of random hex digits because they compress poorly.
    titles = [Random(n).randbytes(200).hex() for n in range(100)]
    num_days = 7
    tables = SINGLE_WORK_TABLES | {
        "song": [(n, 1, title) for n, title in enumerate(titles)],
        "recording": [(n, n) for n in range(100)],
        "recording_performer": [(n, 1) for n in range(100)],
        "popularity_measure": [
            (n, 1, make_timestamp(4 + n // 100), n, n % 100)
            for n in range(100 * num_days)
        ],
    }
    with measured(spark) as metrics:
        version = jobs.publish_measure_details(store, catalog_of(**tables))
    details = version.read(jobs.MEASURE_DETAILS)
    assert sorted(
        title for (title,) in collect_sorted_rows(details, "title")
    ) == sorted(titles * num_days)
    assert (
        len(details.inputFiles())
        == len(version.partitions(jobs.MEASURE_DETAILS))
        == num_days
    )
    assert 0 < metrics.shuffled_bytes < 8 * sum(map(len, titles))
