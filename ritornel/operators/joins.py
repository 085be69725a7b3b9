"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit

# Row limit for broadcasting, assuming narrow rows of a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides are shuffled specifically for the join and
    the next operator does not rely on its partitioning. A plain join directly before or after an
    aggregation on the join key therefore sends the entire hot key to one task. Joining on
    ``greatest(key, key)`` gives the same result but partitions by a different expression, so
    adjacent operators cannot share the partitioning. A small side is still broadcast.

    ``rows`` may be skewed in an inner, left, semi or anti join, and ``other`` in an inner join.
    Consecutive skew joins on the same key share a partitioning, so combine the lookups first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_other_{key}" for key in join_keys}
    condition_template = "greatest(`{0}`, `{0}`) = greatest(`{1}`, `{1}`)"
    condition = expr(
        " AND ".join(map(condition_template.format, aliases, aliases.values()))
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(rows: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough, to avoid a shuffle."""
    return broadcast(rows) if num_rows <= MAX_BROADCAST_ROWS else rows


def count_by(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the row count per ``key`` in ``output_col``."""
    return rows.groupBy(key).agg(count("*").alias(output_col))


def with_child_counts(parents: DataFrame, key: str, **children: DataFrame) -> DataFrame:
    """Add a count of matching rows per child table. ``parents`` must be unique on ``key``."""
    for name, child_df in children.items():
        parents = parents.join(count_by(child_df, key, name), key, "left")
    return parents.withColumns({name: coalesce(name, lit(0)) for name in children})
