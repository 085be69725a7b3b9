"""Read-only CLI commands."""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ritornel.plans.dedupe import review, variants
from ritornel.plans.models import composers, forecast, imputation, matching, shapes
from ritornel.plans.network import communities, distance, influence
from ritornel.plans.quality import coverage, links
from ritornel.plans.reports import changes, charts, leaderboards, lookups
from ritornel.plans.reports.book import REPORT_SPECS, read_report, slice_report
from ritornel.plans.reports.sql_functions import register_reports
from ritornel.plans.trends import comparisons, curves, movements, summaries
from ritornel.sources.catalog_store import open_catalog
from ritornel.sources.store import Store
from ritornel.streaming.state import RUNNING_TABLES

# Plans that can be run by name, keyed by input table. Plans under None take the whole catalog.
_REPORTS_BY_TABLE: dict[str | None, tuple[Callable[..., DataFrame], ...]] = {
    None: (
        charts.top_recordings,
        charts.bottom_recordings,
        charts.daily_rank,
        leaderboards.top_composers,
        leaderboards.top_performers,
        lookups.song_history,
        lookups.composer_discography,
        changes.composer_popularity_change,
        changes.performer_popularity_change,
        changes.changes_for_all_measures,
        changes.biggest_movers,
        comparisons.holiday_lift,
        comparisons.weekly_composer_trends,
        comparisons.popularity_by_decade,
        comparisons.measure_agreement,
        summaries.weekly_reach,
        summaries.heavy_keys,
        review.duplicate_groups,
        review.title_merge_conflicts,
        variants.linked_recording_groups,
        coverage.snapshot_coverage,
        links.service_overlap,
        influence.performer_influence,
        distance.collaboration_distance,
        communities.performer_communities,
        composers.predict_missing_composers,
        matching.match_recordings,
        matching.match_quality,
    ),
    "popularity_measure": (
        curves.daily_series_trend,
        curves.fill_daily_series,
        curves.popularity_spikes,
        curves.series_trend_lines,
        movements.chart_movements,
        summaries.value_percentiles,
        forecast.forecast_popularity,
        imputation.impute_missing_measure,
        shapes.cluster_trend_shapes,
    ),
    "performer": (variants.name_variant_groups,),
    "song": (variants.near_duplicate_titles,),
    "recording_source": (links.link_ambiguity,),
}
REPORTS = {
    plan.__name__: (plan, table)
    for table, plans in _REPORTS_BY_TABLE.items()
    for plan in plans
}


def _save_or_show(df: DataFrame, rows: int, save_to: str | None) -> None:
    if save_to:
        df.write.parquet(save_to)
    else:
        df.show(rows, truncate=False)


def run_report(
    spark: SparkSession,
    report: str,
    catalog: str,
    minimum: int | None = None,
    limit: int | None = None,
    measure: int | None = None,
    titles: Sequence[str] | None = None,
    name: str | None = None,
    rows: int = 100,
    save_to: str | None = None,
) -> None:
    """Run a report or analysis by name."""
    plan, table = REPORTS[report]
    options = dict(
        minimum=minimum, limit=limit, measure=measure, titles=titles, name=name
    )
    kwargs = {option: value for option, value in options.items() if value is not None}
    try:
        inspect.signature(plan).bind(catalog, **kwargs)
    except TypeError as error:
        raise SystemExit(f"{report}: {error}") from None
    source_catalog = open_catalog(spark, catalog)
    _save_or_show(
        plan(source_catalog.table(table) if table else source_catalog, **kwargs),
        rows,
        save_to,
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    catalog: str,
    rows: int = 100,
    save_to: str | None = None,
) -> None:
    """Run SQL against the catalog's tables and report functions."""
    register_reports(open_catalog(spark, catalog))
    _save_or_show(spark.sql(statement), rows, save_to)


def run_show(
    spark: SparkSession,
    table: str,
    store: str,
    version: int | None = None,
    service_name: str | None = None,
    measure: int | None = None,
    measure_name: str | None = None,
    rows: int = 100,
    save_to: str | None = None,
) -> None:
    """Show a published table or report, optionally filtered by service or measure."""
    source_store = Store.existing(spark, store)
    store_version = (
        source_store.latest() if version is None else source_store.version(version)
    )
    if table not in store_version.tables:
        raise SystemExit(
            f"No table {table}. There are: {', '.join(sorted(store_version.tables))}"
        )
    measure_filter = measure_name if measure is None else measure
    if table in RUNNING_TABLES:
        df = RUNNING_TABLES[table].read(store_version)
    else:
        df = (
            read_report(store_version, table)
            if table in REPORT_SPECS
            else store_version.read(table)
        )
    _save_or_show(slice_report(df, service_name, measure_filter), rows, save_to)


def run_versions(spark: SparkSession, store: str) -> None:
    """List a store's versions and the jobs that created them."""
    source_store = Store.existing(spark, store)
    for version_number in source_store.version_numbers():
        print(version_number, source_store.version(version_number).job)


def run_unused(spark: SparkSession, store: str, keep: int = 1) -> None:
    """List the folders not referenced by a store's latest versions."""
    for folder in Store.existing(spark, store).unused_folders(keep):
        print(folder)


COMMANDS = (run_report, run_sql, run_show, run_versions, run_unused)
