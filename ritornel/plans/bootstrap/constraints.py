"""Validate catalog tables against their declared constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright
from pyspark.sql.types import StructType

from ritornel.catalog import Catalog
from ritornel.operators.frames import constant_rows, union_all
from ritornel.schemas import CATALOG_TABLES, Table
from ritornel.sources.scratch import materialize_with_count

EXACT_DUPLICATE = "exact_copy"

_REJECTED_SCHEMA = (
    "table_name STRING, refused_row STRING, num_refused BIGINT, reason STRING"
)


class KeyViolation(ValueError):
    """Raised when a primary key is null or shared by conflicting rows."""


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    """Profile one table, counting distinct ids with 64-bit bitmaps to reduce shuffle volume."""
    key = table.key or table.columns
    if len(key) == 1:
        bucket_key = [shiftright(key[0], 6)]
        distinct_keys = f"bit_count(bit_or(shiftleft(1L, int(`{key[0]}` & 63))))"
    else:
        bucket_key, distinct_keys = key, "1"
    has_null_key = " OR ".join(f"`{column}` IS NULL" for column in table.key) or "false"
    null_count = " + ".join(f"int(`{column}` IS NULL)" for column in table.columns)
    length_checks = [
        f"length(`{column}`) > {limit}" for column, limit in table.text_limits.items()
    ]
    aggs = {
        "num_rows": "count(*)",
        "num_keys": f"if(bool_or({has_null_key}), 0, {distinct_keys})",
        "num_null_cells": f"sum({null_count})",
        "num_too_long": f"count_if({' OR '.join(length_checks) or 'false'})",
        "num_null_keys": f"count_if({has_null_key})",
    }
    buckets = df.groupBy(*bucket_key).agg(
        *(expr(sql).alias(name) for name, sql in aggs.items())
    )
    totals = (f"coalesce(sum({name}), 0) AS {name}" for name in aggs)
    return buckets.selectExpr(f"'{table.name}' AS table_name", *totals)


def table_profiles(catalog: Catalog) -> DataFrame:
    """Count rows, distinct keys, null values, rows over a length limit and null keys per table."""
    return union_all(
        _profile_table(catalog.table(name), table)
        for name, table in CATALOG_TABLES.items()
    )


def reject_exact_duplicates(catalog: Catalog) -> tuple[Catalog, DataFrame]:
    """Drop exact duplicates from keyed tables; return the catalog and the rejected rows as JSON.

    Raises ``KeyViolation`` if a key is null or shared by conflicting rows. Only tables with
    duplicate keys incur a full shuffle.
    """
    violations, deduplicated = [], {}
    rejected = [constant_rows(catalog.spark, [], StructType.fromDDL(_REJECTED_SCHEMA))]
    for profile in (
        table_profiles(catalog).drop("num_null_cells", "num_too_long").collect()
    ):
        table = CATALOG_TABLES[profile.table_name]
        if profile.num_null_keys:
            violations.append(
                f"{table.name} has {profile.num_null_keys} rows with a null key"
            )
        elif table.key and profile.num_rows > profile.num_keys:
            row_counts = catalog.table(table.name).groupBy(*table.schema.names).count()
            deduplicated[table.name], num_distinct = materialize_with_count(row_counts)
            rejected.append(_rejected_duplicates(deduplicated[table.name], table))
            if conflicts := num_distinct - profile.num_keys:
                violations.append(
                    f"{table.name} has {conflicts} different rows that repeat a key"
                )
    if violations:
        raise KeyViolation("; ".join(violations))
    return catalog.replace(**deduplicated), union_all(rejected)


def _rejected_duplicates(row_counts: DataFrame, table: Table) -> DataFrame:
    return row_counts.filter("count > 1").selectExpr(
        f"'{table.name}' AS table_name",
        f"to_json(struct({', '.join(table.schema.names)})) AS refused_row",
        "count - 1 AS num_refused",
        f"'{EXACT_DUPLICATE}' AS reason",
    )
