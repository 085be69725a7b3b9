"""Deduplication using id mappings, which hold one ``(old_id, new_id)`` row per merged duplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ritornel.operators.joins import skew_join


def build_survivor_mapping(
    rows: DataFrame, id_col: str, key: Column, is_preferred: Column | None = None
) -> DataFrame:
    """Map rows with the same ``key`` to a single surviving id.

    The survivor is the lowest id that satisfies ``is_preferred``, falling back to the lowest id.
    Rows with a null key are never merged.
    """
    keyed = rows.select(
        col(id_col).alias("old_id"),
        key.alias("key"),
        (lit(True) if is_preferred is None else is_preferred).alias("preferred"),
    )
    survivor_id = coalesce(
        F.min(when(col("preferred"), col("old_id"))), F.min("old_id")
    )
    duplicate_groups = (
        keyed.groupBy("key")
        .agg(survivor_id.alias("new_id"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    joined = skew_join(keyed, duplicate_groups, "key")
    return joined.filter(col("old_id") != col("new_id")).select("old_id", "new_id")


def remap_foreign_key(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ids in ``column`` with their surviving ids. Null and dangling keys are unchanged."""
    lookup = mapping.select(
        col("old_id").alias(column), col("new_id").alias("_survivor")
    )
    joined = skew_join(rows, lookup, column, "left")
    return joined.withColumn(column, coalesce("_survivor", column)).drop("_survivor")


def drop_merged_rows(rows: DataFrame, id_col: str, mapping: DataFrame) -> DataFrame:
    """Drop the rows whose id appears as an ``old_id`` in ``mapping``."""
    return rows.join(mapping.select(col("old_id").alias(id_col)), id_col, "left_anti")


def chain_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two mappings into one that applies ``first`` and then ``second``."""
    return remap_foreign_key(first, "new_id", second).unionByName(second)
