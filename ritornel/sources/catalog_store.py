"""Read a catalog from a versioned store or a plain folder, and publish a job's changes to it."""

from collections.abc import Callable, Mapping
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ritornel.catalog import Catalog
from ritornel.operators.frames import union_all
from ritornel.schemas import CATALOG_TABLES, POPULARITY_MEASURE, Table
from ritornel.sources import files
from ritornel.sources.store import (
    Append,
    Replace,
    ReplacePartitions,
    Store,
    Version,
    Write,
)
from ritornel.sources.tables import empty_table, file_name, scan_table


def attached_tables(version: Version) -> dict[str, str]:
    """Map each table whose initial rows are still in an external folder to that folder."""
    return version.notes.get("attached", {})


def read_catalog(version: Version) -> Catalog:
    """Read the catalog as of the given store version. Missing tables are read as empty."""
    spark = version.store.spark
    attached = attached_tables(version)

    @cache
    def load_table(table: Table, last_day_only: bool = False) -> DataFrame:
        dfs = []
        if table.name in attached:
            dfs.append(scan_table(spark, attached[table.name], table))
        if table.name in version.tables:
            partitions = version.partitions(table.name)[-1:] if last_day_only else None
            dfs.append(version.read(table.name, partitions, table.stored_schema))
        return union_all(dfs) if dfs else empty_table(spark, table)

    last_ids = version.notes.get("last_ids", {})
    load_recent = partial(load_table, last_day_only=True)
    return Catalog(spark, load_table, last_ids=last_ids, stored_recently=load_recent)


def read_written_catalog(version: Version) -> Catalog:
    """Read only the rows written in ``version``, such as the tracks from a single load."""
    return Catalog(
        version.store.spark, cache(lambda table: version.written(table.name))
    )


def open_catalog(spark: SparkSession, location: str) -> Catalog:
    """Open the latest catalog in a store, or the catalog in a plain folder of Parquet tables."""
    version = Store(spark, location).latest()
    if version.number:
        return read_catalog(version)
    return Catalog(spark, cache(lambda table: scan_table(spark, location, table)))


def build_catalog_writes(catalog: Catalog) -> dict[str, Write]:
    """Build the writes for the changes made to a catalog since it was read."""
    writes: dict[str, Write] = {}
    for name, table in CATALOG_TABLES.items():
        partition_by = "pop_date" if table.day_of else None
        if name in catalog.replaced:
            writes[name] = Replace(catalog.table(name), partition_by)
        elif name in catalog.appended:
            writes[name] = Append(catalog.appended[name], partition_by)
    return writes


def build_partition_rewrites(
    version: Version, changed_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> dict[str, Write]:
    """Build a write that applies ``transform`` only to partitions with readings in ``changed_df``.

    Attached readings are not partitioned yet, so they produce no write and need a full rewrite.
    """
    name = POPULARITY_MEASURE.name
    if name in attached_tables(version) or name not in version.tables:
        return {}
    days = [
        day for (day,) in changed_df.selectExpr("string(pop_date)").distinct().collect()
    ]
    return {
        name: ReplacePartitions(transform(version.read(name, days)), "pop_date", days)
    }


def write_catalog(
    version: Version,
    job: str,
    catalog: Catalog,
    extra_writes: Mapping[str, Write] | None = None,
    **metadata: Any,
) -> Version:
    """Publish the changes to a catalog read from ``version``, together with ``extra_writes``.

    An extra write to a catalog table overrides that table's default write.
    """
    attached = attached_tables(version).items()
    return version.publish(
        job,
        {**build_catalog_writes(catalog), **(extra_writes or {})},
        attached={
            name: folder for name, folder in attached if name not in catalog.replaced
        },
        last_ids=catalog.last_ids,
        **metadata,
    )


def require_empty_store(store: Store) -> Version:
    """Return version 0, or raise if the store is not empty, for jobs that need a new catalog."""
    version = store.latest()
    if version.number:
        raise FileExistsError(f"{store.root} already holds published tables")
    return version


def attach_folder(store: Store, folder: str) -> Version:
    """Initialize a store from a plain folder without copying it. Jobs never modify the folder."""
    file_names = files.list_names(store.spark, folder)
    table_names = [
        name for name, table in CATALOG_TABLES.items() if file_name(table) in file_names
    ]
    if not table_names:
        raise FileNotFoundError(f"{folder} holds no catalog table")
    file_system, path = files.resolve_hadoop_path(store.spark, folder)
    uri = file_system.makeQualified(path).toString()
    return require_empty_store(store).publish(
        "attach", {}, attached=dict.fromkeys(table_names, uri)
    )


def create_temp_store(spark: SparkSession, folder: str) -> Store:
    """Create a temporary store backed by a plain folder, to run a job without modifying it."""
    store = Store.temporary(spark)
    attach_folder(store, folder)
    return store
