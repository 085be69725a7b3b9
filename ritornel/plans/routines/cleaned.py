"""Reports on the deduplicated catalog, so that popularity is not split across name variants.

Readings are first aggregated by their original recording IDs. Only those aggregates are merged,
so the raw readings are never shuffled or rewritten.
"""

from pyspark.sql import DataFrame

from ritornel.catalog import Catalog
from ritornel.operators.series import merge_series, summarize_series
from ritornel.plans.dedupe.stages import dedupe_catalog
from ritornel.plans.reports.changes import composer_changes_with_exclusions
from ritornel.plans.reports.leaderboards import combined_leaderboards
from ritornel.sources.scratch import materialize


def _merge_catalog_and_series(catalog: Catalog) -> tuple[Catalog, DataFrame]:
    merge_result = dedupe_catalog(catalog)
    series = summarize_series(catalog.popularity_measure)
    return merge_result.catalog, merge_series(
        series, merge_result.mappings["recording"]
    )


def cleaned_leaderboards(
    catalog: Catalog, minimum: int = 1, limit: int = 10
) -> DataFrame:
    """Return the composer and performer leaderboards for the deduplicated catalog."""
    deduped_catalog, series = _merge_catalog_and_series(catalog)
    return combined_leaderboards(deduped_catalog, materialize(series), minimum, limit)


def cleaned_composer_changes(catalog: Catalog) -> DataFrame:
    """Return each composer's popularity change per measure in the deduplicated catalog."""
    return composer_changes_with_exclusions(*_merge_catalog_and_series(catalog))
