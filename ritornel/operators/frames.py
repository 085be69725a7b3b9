"""Helpers for creating, combining, repartitioning and splitting DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

ROWS_PER_TASK = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    first, *rest = df_list = list(dfs)
    if not rest:
        return first
    middle = len(df_list) // 2
    left = union_all(df_list[:middle])
    right = union_all(df_list[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literals without starting a Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    typed_structs = structs.cast(f"array<{schema.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(typed_structs))


def repartition_by_row_count(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``key_cols``, targeting at most about ``ROWS_PER_TASK`` rows per partition.

    Use before aggregating on a high-cardinality key. Otherwise Spark partially aggregates in the
    scan tasks, each building a hash table of nearly all its rows. Triggers a count, so ``df``
    should be cheap to scan.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = -(-df.count() // ROWS_PER_TASK)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min_partitions, min(shuffle_partitions, parallelism)), *key_cols
    )


def quarantine_failures(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Valid rows have a null ``reason``, which is dropped."""
    return df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")
