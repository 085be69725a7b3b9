"""Initialize a catalog store."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritornel.catalog import Catalog
from ritornel.plans.bootstrap.constraints import reject_exact_duplicates, table_profiles
from ritornel.plans.bootstrap.seeds import register_sources
from ritornel.schemas import CATALOG_TABLES, ID_COLUMNS
from ritornel.sources.catalog_store import (
    require_empty_store,
    read_catalog,
    write_catalog,
)
from ritornel.sources.store import Replace, Store, Version

REJECTED_ROWS = "refused_rows"


class BootstrapResult(NamedTuple):
    """A store's initial version and its ``table_profiles``, with a ``num_refused`` column added."""

    version: Version
    profiles: DataFrame


def create_catalog(store: Store, source: Catalog | None = None) -> BootstrapResult:
    """Copy a catalog into a new store, or seed only services and measures if none is given.

    A null primary key, or conflicting rows for one key, raises ``KeyViolation`` and leaves the
    store empty. Exact duplicates in keyed tables are dropped and recorded in ``refused_rows``.
    """
    version = require_empty_store(store)
    source = register_sources(Catalog.empty(store.spark)) if source is None else source
    validated, rejected = reject_exact_duplicates(source.with_last_ids(*ID_COLUMNS))
    full_copy = validated.replace(
        **{name: validated.table(name) for name in CATALOG_TABLES}
    )
    new_version = write_catalog(
        version, "create", full_copy, {REJECTED_ROWS: Replace(rejected)}
    )
    rejected_counts = (
        new_version.read(REJECTED_ROWS).groupBy("table_name").agg(F.sum("num_refused"))
    )
    profiles = table_profiles(read_catalog(new_version)).drop("num_null_keys")
    summary = profiles.join(
        rejected_counts.toDF("table_name", "num_refused"), "table_name", "left"
    )
    return BootstrapResult(new_version, summary.fillna(0))
