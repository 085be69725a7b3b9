"""Build the report book: all standard reports for a catalog, broken down by measure."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ritornel.catalog import Catalog
from ritornel.operators.frames import union_all
from ritornel.operators.series import summarize_series
from ritornel.plans.reports import changes, charts, leaderboards, lookups
from ritornel.plans.reports.details import measure_labels
from ritornel.session import map_concurrently
from ritornel.sources.scratch import materialize
from ritornel.sources.store import Version

MEASURE_ID_COLUMN = "pop_measure_type_id"
_LABEL_COLUMNS = ["measure_type", "service_name"]


class ReportSpec(NamedTuple):
    """A report's primary metric column and the SQL expression that sorts rows within a measure."""

    figure: str
    order: str


REPORT_SPECS = {
    "top_recordings": ReportSpec("value", charts.RANK_COLUMN),
    "bottom_recordings": ReportSpec("value", charts.RANK_COLUMN),
    "top_composers": ReportSpec("avg_popularity", "source_rank"),
    "top_performers": ReportSpec("avg_popularity", "source_rank"),
    "song_history": ReportSpec("popularity_value", "date"),
    "changes_for_all_measures": ReportSpec(
        "avg_change", "struct(entity, -avg_change, entity_id)"
    ),
    "biggest_movers": ReportSpec("avg_change", "position"),
}


def build_report_book(
    catalog: Catalog, titles: Sequence[str] = lookups.FOLLOWED_TITLES, limit: int = 10
) -> dict[str, DataFrame]:
    """Build all reports, keyed by name, with the measure id, name and service on each row.

    The four full-history reports share one scan of the readings, and the two charts share another.
    ``biggest_movers`` is derived from ``changes_for_all_measures``.
    """
    shared_inputs = summarize_series(
        catalog.popularity_measure
    ), charts.latest_candidates(catalog)
    series, candidates = map_concurrently(catalog.spark, materialize, shared_inputs)
    # Reports are sorted on read, and the rebalance hint lets Spark skip this report's own sort.
    all_changes = materialize(
        changes.changes_for_all_measures(catalog, series).hint("rebalance")
    )
    labels = measure_labels(catalog, "left")
    build_chart = partial(
        charts.latest_chart, catalog, limit=limit, candidates=candidates
    )
    builders = {
        "top_recordings": lambda: build_chart(charts.top_chart_order()),
        "bottom_recordings": lambda: build_chart(charts.bottom_chart_order()),
        "top_composers": lambda: leaderboards.top_composers(
            catalog, limit=limit, series=series
        ),
        "top_performers": lambda: leaderboards.top_performers(
            catalog, limit=limit, series=series
        ),
        "song_history": lambda: lookups.song_history(catalog, titles),
        "changes_for_all_measures": lambda: all_changes,
        "biggest_movers": lambda: changes.biggest_movers(
            catalog, limit, changes=all_changes
        ),
    }

    def build_labelled_report(name: str) -> DataFrame:
        report = builders[name]().withColumnRenamed(
            "pop_measure_type", MEASURE_ID_COLUMN
        )
        return report.drop(*_LABEL_COLUMNS).join(labels, MEASURE_ID_COLUMN, "left")

    return dict(
        zip(builders, map_concurrently(catalog.spark, build_labelled_report, builders))
    )


def read_report(version: Version, name: str) -> DataFrame:
    """Read a published report, ordered by measure and then by the report's sort expression."""
    return version.read(name).orderBy(MEASURE_ID_COLUMN, expr(REPORT_SPECS[name].order))


def slice_report(
    report: DataFrame, service: str | None = None, measure: str | int | None = None
) -> DataFrame:
    """Filter a report by an optional service name and an optional measure name or id."""
    if service is not None:
        report = report.filter(col("service_name") == service)
    if measure is not None:
        measure_col = MEASURE_ID_COLUMN if isinstance(measure, int) else "measure_type"
        report = report.filter(col(measure_col) == measure)
    return report


def summarize_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and the primary metric's min and max per report and measure."""
    metrics = union_all(
        report.select(
            lit(name).alias("report"),
            MEASURE_ID_COLUMN,
            *_LABEL_COLUMNS,
            col(REPORT_SPECS[name].figure).cast("double").alias("figure"),
        )
        for name, report in reports.items()
    )
    return metrics.groupBy("report", MEASURE_ID_COLUMN, *_LABEL_COLUMNS).agg(
        count("*").alias("num_rows"),
        F.min("figure").alias("min_figure"),
        F.max("figure").alias("max_figure"),
    )
