"""Jobs that rebuild the catalog from a crawl and run the nightly refresh."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ritornel.catalog import Catalog
from ritornel.operators.merging import remap_foreign_key
from ritornel.operators.ranking import assign_ids
from ritornel.plans.bootstrap.seeds import register_sources
from ritornel.plans.dedupe.stages import dedupe_catalog
from ritornel.plans.ingest.jobs import validate_tracks
from ritornel.plans.ingest.loading import TRACK_NO, load_tracks
from ritornel.plans.ingest.staging import stage_all_tracks
from ritornel.plans.reports import charts
from ritornel.plans.snapshot.jobs import take_snapshot
from ritornel.sources.catalog_store import (
    require_empty_store,
    read_catalog,
    write_catalog,
)
from ritornel.sources.store import Replace, Store, Version

LATEST_CHART = "latest_chart"


class RebuildResult(NamedTuple):
    """The rebuilt catalog version, and each loaded track's ``title`` with its final ``song_id``."""

    version: Version
    titles: DataFrame


def rebuild_catalog(store: Store, crawl: DataFrame) -> RebuildResult:
    """Build a deduplicated catalog from all tracks in a crawl and write it to an empty store."""
    version = require_empty_store(store)
    staged_tracks, last_track_no = assign_ids(stage_all_tracks(crawl), TRACK_NO)
    valid_tracks, rejects = validate_tracks(crawl, staged_tracks)
    catalog = load_tracks(
        register_sources(Catalog.empty(store.spark)), valid_tracks, last_track_no
    )
    merge_result = dedupe_catalog(catalog)
    published = write_catalog(version, "rebuild", merge_result.catalog, rejects)
    titles = catalog.song.select("song_id", "title")
    return RebuildResult(
        published, remap_foreign_key(titles, "song_id", merge_result.mappings["song"])
    )


def nightly_refresh(store: Store, landing: str, limit: int = 10) -> Version:
    """Take a snapshot, then publish the latest day's top chart from the stored readings.

    Ties are broken by the lowest ``recording_id``, so the chart does not depend on fetch order.
    """
    version = take_snapshot(store, landing)
    chart = charts.latest_chart(
        read_catalog(version), charts.top_chart_order("recording_id"), limit
    )
    return version.publish("nightly_chart", {LATEST_CHART: Replace(chart)})
