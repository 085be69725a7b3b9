"""Jobs that backfill composers in a store's catalog and export its songs."""

from pyspark.sql import DataFrame

from ritornel.catalog import Catalog
from ritornel.plans.backfill import composers
from ritornel.plans.backfill.documents import PAGE_SIZE, song_documents, song_pages
from ritornel.sources.catalog_store import read_catalog, write_catalog
from ritornel.sources.scratch import materialize
from ritornel.sources.searches import SEARCH_FEED, get_rejected_searches
from ritornel.sources.store import Replace, Store, Version, Write

BACKFILL_OUTCOMES = "backfill_outcomes"
BACKFILL_METRICS = "backfill_metrics"
REJECTED_SEARCHES = "rejected_searches"
BACKFILL_TABLES = (BACKFILL_OUTCOMES, BACKFILL_METRICS, REJECTED_SEARCHES)
SONG_DOCUMENTS = "song_documents"
SONG_PAGES = "song_pages"


def fill_composers(
    catalog: Catalog, searches: DataFrame
) -> tuple[Catalog, dict[str, Write]]:
    """Return the backfilled catalog and the writes for outcomes, metrics and rejected searches."""
    consensus = materialize(
        composers.composer_consensus(catalog, SEARCH_FEED.responses(searches))
    )
    audit_writes: dict[str, Write] = {
        BACKFILL_OUTCOMES: Replace(consensus),
        BACKFILL_METRICS: Replace(composers.backfill_metrics(consensus)),
        REJECTED_SEARCHES: Replace(get_rejected_searches(searches)),
    }
    return composers.apply_composer_backfill(catalog, consensus), audit_writes


def backfill_composers(store: Store, searches: DataFrame) -> Version:
    """Publish the new composers, updated songs and new links in a single version."""
    version = store.latest()
    return write_catalog(
        version, "backfill", *fill_composers(read_catalog(version), searches)
    )


def song_outcomes(version: Version) -> DataFrame:
    """Return the latest backfill's outcome and provenance for each song that had no composer."""
    outcomes = version.read(BACKFILL_OUTCOMES).join(version.read("song"), "song_id")
    return outcomes.select(
        "song_id",
        "num_candidates",
        "status",
        "composer_name",
        "composer_id",
        "recording_id",
        "source_song_id",
    )


def export_song_documents(store: Store, catalog: Catalog) -> Version:
    """Overwrite the table of nested song documents in ``store``."""
    write = Replace(song_documents(catalog))
    return store.latest().publish("song_documents", {SONG_DOCUMENTS: write})


def export_song_pages(
    store: Store, catalog: Catalog, page_size: int = PAGE_SIZE
) -> Version:
    """Overwrite the table of paginated song documents in ``store``."""
    return store.latest().publish(
        SONG_PAGES, {SONG_PAGES: Replace(song_pages(catalog, page_size))}
    )
