"""Row-level diffs between two catalog versions, regardless of how they were produced.

Rows are matched by primary key, or by all columns if the table has none. Comparisons are exact
and null-safe.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from ritornel.catalog import Catalog
from ritornel.operators.frames import repartition_by_row_count, union_all
from ritornel.schemas import CATALOG_TABLES, MUSIC_SERVICE, POP_MEASURE_TYPE, Table
from ritornel.sources.catalog_store import read_catalog
from ritornel.sources.store import Version

COMPARED_TABLES = [
    table
    for table in CATALOG_TABLES.values()
    if table not in (MUSIC_SERVICE, POP_MEASURE_TYPE)
]


def table_changes(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed key with its ``old_row``, ``new_row`` and row count in each version.

    Both versions are compared in a single aggregation, so heavily duplicated rows cause no skew.
    Tables with a primary key gain nothing from partial aggregation, so they are repartitioned
    first to bound task size.
    """
    key_columns = _identity_columns(table)
    columns = table.schema.names

    def build_side_aggs(side: str) -> list[Column]:
        is_side = col("side") == side
        values = (
            col(column) if column in key_columns else F.max(when(is_side, col(column)))
            for column in columns
        )
        row = struct(*(value.alias(column) for value, column in zip(values, columns)))
        row_count = count_if(is_side)
        return [
            when(row_count > 0, row).alias(f"{side}_row"),
            row_count.alias(f"{side}_copies"),
        ]

    unioned = old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )
    if table.key:
        unioned = repartition_by_row_count(unioned, key_columns)
    return (
        unioned.groupBy(*key_columns)
        .agg(*build_side_aggs("old"), *build_side_aggs("new"))
        .filter("old_copies != new_copies OR old_row IS DISTINCT FROM new_row")
    )


def apply_changes(table: Table, old: DataFrame, changes: DataFrame) -> DataFrame:
    """Rebuild a table's new version by applying ``table_changes`` output to its old version."""
    row_key = struct(*_identity_columns(table))
    old_rows = old.select(*table.schema.names)
    changed_keys = changes.select(row_key.alias("changed"))
    unchanged_rows = old_rows.join(changed_keys, row_key == col("changed"), "anti")
    new_rows = changes.filter("new_copies > 0").selectExpr(
        "*", "explode(sequence(1, new_copies))"
    )
    return unchanged_rows.union(new_rows.select("new_row.*"))


def change_log(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Combine ``table_changes`` outputs, keyed by table name, into one change log for review."""

    def build_entries(table: Table) -> DataFrame:
        diff_exprs = map(
            "if(old_row.{0} <=> new_row.{0}, NULL, '{0}')".format, table.schema.names
        )
        return changes[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"concat_ws(':', {', '.join(_identity_columns(table))}) AS row_key",
            "old_copies",
            "new_copies",
            "decode(0, old_copies, 'inserted', new_copies, 'deleted', 'updated') AS change_type",
            f"if(change_type = 'updated', concat_ws(',', {', '.join(diff_exprs)}), NULL)"
            " AS changed_columns",
        )

    return union_all(build_entries(CATALOG_TABLES[name]) for name in changes)


def without_shared_files(old: Version, new: Version) -> tuple[Catalog, Catalog]:
    """Read two versions of a store, skipping shared directories since they cannot differ.

    A table that may contain duplicates is read in full unless all its directories are shared, so
    that duplicate counts stay correct.
    """

    def read_unshared(version: Version, other: Version) -> Catalog:
        tables = dict(version.tables)
        for name in CATALOG_TABLES.keys() & tables.keys() & other.tables.keys():
            dirs = set(tables[name]["folders"])
            other_dirs = set(other.tables[name]["folders"])
            if len(CATALOG_TABLES[name].key) == 1 or dirs == other_dirs:
                tables[name] = {**tables[name], "folders": sorted(dirs - other_dirs)}
        return read_catalog(replace(version, tables=tables))

    return read_unshared(old, new), read_unshared(new, old)


def _identity_columns(table: Table) -> list[str]:
    return list(table.key or table.columns)
