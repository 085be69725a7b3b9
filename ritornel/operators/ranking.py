"""Exact ranks, row numbers and running totals in groups too large for one task.

A window function sends each group to a single task, which cannot handle even one day of readings
for one measure. These operators instead range-partition the rows evenly, compute within each
partition, and add an offset from the preceding partitions. The partitions are materialized because
recomputing the sort may produce different boundaries. Tied rows land in the same partition, so
choose a sort order with few ties.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from ritornel.sources.scratch import materialize

Order = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def _range_sort(df: DataFrame, order_by: Order) -> DataFrame:
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _with_partition_positions(df: DataFrame) -> DataFrame:
    """Add each row's current partition id (``_slice``) and 0-based index within it (``_place``)."""
    indexed = materialize(df.withColumn("_place", monotonically_increasing_id()))
    return indexed.withColumns(
        {
            "_slice": shiftright("_place", _ROW_BITS).cast("int"),
            "_place": col("_place").bitwiseAND((1 << _ROW_BITS) - 1),
        }
    )


def _with_partition_totals(
    df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's weight in earlier partitions, total weight and start index per partition."""
    window = Window.partitionBy(*group_cols)
    totals = (
        df.groupBy("_slice", *group_cols)
        .agg(F.sum(weight).alias("_weight"), F.min("_place").alias("_first_place"))
        .withColumns(
            {
                "_earlier": F.sum("_weight").over(window.orderBy("_slice"))
                - col("_weight"),
                "_overall": F.sum("_weight").over(window),
            }
        )
    )
    return df.join(materialize(totals), ["_slice", *group_cols])


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive ids like ``assign_ids``, but sorted by ``order_by``."""
    return assign_ids(_range_sort(df, order_by), output_col, after)


def assign_ids(df: DataFrame, output_col: str, after: int = 0) -> tuple[DataFrame, int]:
    """Assign consecutive ids from ``after + 1``, materializing the rows once without a shuffle.

    Returns the DataFrame and the last id assigned, or ``after`` if the input is empty. The ids
    are stable across repeated reads of the result.
    """
    indexed = _with_partition_positions(df)
    sizes = dict(indexed.groupBy("_slice").count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=after))
    offset = expr(f"array({', '.join(f'{number}L' for number in offsets)})[_slice]")
    return (
        indexed.select(*df.columns, (offset + col("_place") + 1).alias(output_col)),
        offsets[-1],
    )


def rank_in_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, and ``group_size``.

    The group columns must not be null.
    """
    indexed = _with_partition_totals(
        _with_partition_positions(_range_sort(df, [*group_cols, *order_by])),
        group_cols,
        lit(1),
    )
    rank = col("_earlier") + col("_place") - col("_first_place") + 1
    return indexed.select(
        *df.columns, rank.alias(output_col), col("_overall").alias("group_size")
    )


def running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, weight_col: str
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of ``weight_col`` per group.

    The group columns must not be null, and ``order_by`` must be unique within each group.
    """
    indexed = _with_partition_totals(
        _with_partition_positions(_range_sort(df, [*group_cols, *order_by])),
        group_cols,
        col(weight_col),
    )
    local_total = F.sum(weight_col).over(
        Window.partitionBy("_slice", *group_cols).orderBy("_place")
    )
    return indexed.select(
        *df.columns,
        (col("_earlier") + local_total).alias("running_total"),
        col("_overall").alias("group_total"),
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``output_col``.

    Up to the window group limit threshold, Spark keeps only each task's top rows before the
    shuffle. For larger ``k``, fall back to ranking all rows with ``rank_in_groups``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn(output_col, row_number().over(window)).filter(
            col(output_col) <= k
        )
    ranked = rank_in_groups(df, group_cols, order_by, output_col).filter(
        col(output_col) <= k
    )
    return ranked.select(*df.columns, col(output_col).cast("int"))
