"""Cross-check every query expressible in SQL against its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ritornel.crosscheck import load_statement
from ritornel.plans.backfill import queries as backfill
from ritornel.plans.bootstrap import queries as bootstrap
from ritornel.plans.dedupe import queries as dedupe
from ritornel.plans.fetching import queries as fetching
from ritornel.plans.ingest import queries as ingest
from ritornel.plans.models import queries as models
from ritornel.plans.network import queries as network
from ritornel.plans.quality import queries as quality
from ritornel.plans.reports import queries as reports
from ritornel.plans.revisions import queries as revisions
from ritornel.plans.routines import queries as routines
from ritornel.plans.snapshot import queries as snapshot
from ritornel.plans.trends import queries as trends
from ritornel.streaming import queries as streaming
from tests.comparison import assert_matches_sql, assert_matches_sql_up_to_new_ids

SQL_NAMES_BY_QUERY = {
    bootstrap.create_catalog_store: "table_profiles",
    ingest.ingest_chart_tracks: "ingest_chart_tracks",
    ingest.ingest_playlist_tracks: "ingest_playlist_tracks",
    ingest.ingest_tag_tracks: "ingest_tag_tracks",
    ingest.ingest_list_tracks: "ingest_list_tracks",
    ingest.upsert_crawled_tracks: "upsert_crawled_tracks",
    ingest.resolve_performers: "resolve_performers",
    ingest.resolve_recordings: "resolve_recordings",
    ingest.stage_all_tracks: "stage_all_tracks",
    ingest.validate_crawl_responses: "validate_crawl_responses",
    ingest.missing_crawl_requests: "missing_crawl_requests",
    ingest.find_genre_playlists: "find_genre_playlists",
    dedupe.dedupe_catalog: "dedupe_catalog",
    dedupe.dedupe_composers: "dedupe_composers",
    dedupe.dedupe_performers: "dedupe_performers",
    dedupe.dedupe_songs: "dedupe_songs",
    dedupe.dedupe_recordings: "dedupe_recordings",
    dedupe.dedupe_recording_sources: "dedupe_recording_sources",
    dedupe.dedupe_report: "dedupe_report",
    dedupe.duplicate_groups: "duplicate_groups",
    dedupe.title_merge_conflicts: "title_merge_conflicts",
    dedupe.linked_recording_groups: "linked_recording_groups",
    dedupe.name_variant_groups: "name_variant_groups",
    dedupe.near_duplicate_titles: "near_duplicate_titles",
    dedupe.apply_reviewed_merges: "approved_merges",
    backfill.backfill_composers: "backfill_composers",
    backfill.backfill_metrics: "backfill_metrics",
    backfill.build_search_queries: "build_search_queries",
    backfill.song_documents: "song_documents",
    snapshot.popularity_snapshot: "popularity_snapshot",
    snapshot.quarantine_snapshot_failures: "quarantine_snapshot_failures",
    snapshot.fetch_work_list: "fetch_work_list",
    snapshot.upsert_daily_readings: "upsert_daily_readings",
    reports.top_recordings: "top_recordings",
    reports.bottom_recordings: "bottom_recordings",
    reports.daily_rank: "daily_rank",
    reports.top_composers: "top_composers",
    reports.top_performers: "top_performers",
    reports.song_history: "song_history",
    reports.composer_discography: "composer_discography",
    reports.series_endpoints: "series_endpoints",
    reports.composer_popularity_change: "composer_popularity_change",
    reports.performer_popularity_change: "performer_popularity_change",
    reports.changes_for_all_measures: "changes_for_all_measures",
    reports.biggest_movers: "biggest_movers",
    reports.measure_details: "measure_details",
    reports.publish_report_book: "report_book_contents",
    reports.sql_reports: "long_leaderboards",
    routines.rebuild_catalog_from_crawl: "rebuild_catalog_from_crawl",
    routines.catalog_maintenance_cycle: "catalog_maintenance_cycle",
    routines.nightly_refresh_chart: "nightly_refresh_chart",
    routines.cleaned_leaderboards: "cleaned_leaderboards",
    routines.cleaned_composer_changes: "cleaned_composer_changes",
    backfill.song_document_pages: "song_pages",
    fetching.publish_fetch_queue: "fetch_queue",
    revisions.repair_catalog_references: "repair_report",
    revisions.catalog_version_diff: "merge_changes",
    trends.genre_popularity_index: "popularity_index",
    trends.daily_series_trend: "daily_series_trend",
    trends.fill_daily_series: "fill_daily_series",
    trends.popularity_spikes: "popularity_spikes",
    trends.series_trend_lines: "series_trend_lines",
    trends.chart_movements: "chart_movements",
    trends.holiday_lift: "holiday_lift",
    trends.weekly_composer_trends: "weekly_composer_trends",
    trends.popularity_by_decade: "popularity_by_decade",
    trends.measure_agreement: "measure_agreement",
    trends.approx_heavy_keys: "heavy_keys",
    quality.catalog_integrity_audit: "catalog_integrity_audit",
    quality.link_ambiguity: "link_ambiguity",
    quality.service_overlap: "service_overlap",
    quality.snapshot_coverage: "snapshot_coverage",
    network.collaboration_distance: "collaboration_distance",
    models.impute_missing_measure: "impute_missing_measure",
    streaming.stream_popularity_snapshot: "popularity_snapshot",
    streaming.stream_track_registry: "track_registry",
    streaming.stream_current_popularity: "current_popularity",
    streaming.stream_daily_measure_stats: "daily_measure_stats",
    streaming.stream_daily_charts: "daily_charts",
    streaming.stream_composer_leaderboard: "composer_leaderboard",
    streaming.stream_fetch_retries: "failing_bursts",
}

# These queries assign ids in nondeterministic order; their reference SQL shows one valid assignment.
GENERATED_ID_COLUMNS = {
    ingest.ingest_chart_tracks: "recording_id",
    ingest.ingest_playlist_tracks: "recording_id",
    ingest.ingest_tag_tracks: "recording_id",
    ingest.ingest_list_tracks: "recording_id",
    ingest.upsert_crawled_tracks: "recording_id",
    ingest.resolve_performers: "performer_id",
    ingest.resolve_recordings: "recording_id",
    snapshot.popularity_snapshot: "popularity_measure_id",
    streaming.stream_popularity_snapshot: "popularity_measure_id",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def checks(request, spark):
    """Yield a future per selected query on one dataset. The tables are small, so checks run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    )

    def check_query(query) -> None:
        result = query(spark, data_dir)
        sql = load_statement(SQL_NAMES_BY_QUERY[query])
        if query in GENERATED_ID_COLUMNS:
            assert_matches_sql_up_to_new_ids(
                result, data_dir, sql, GENERATED_ID_COLUMNS[query]
            )
        else:
            assert_matches_sql(result, data_dir, sql)

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(check_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_NAMES_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query):
    checks[query].result()
