"""Rank suffixes by their leading bytes using distributed prefix doubling.

Suffixes are first sorted by a short prefix. The ranks of two adjacent prefixes identify a prefix
twice as long, so Spark repeatedly sorts and reranks positions by that rank pair until the prefixes
reach the target length. A suffix is discarded as soon as it is unique (Manber and Myers, 1993;
Dementiev et al., "Better external memory suffix array construction", 2008). Tied suffixes use the
minimum position in their group as their rank, which is sufficient for finding repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, substring

from ritornel.llm.steps import settle, repartition_for_explode
from ritornel.llm.tasks import Batches, map_batches, run_start_mask
from ritornel.operators.joins import skew_join
from ritornel.sources.scratch import release_materialized


def find_repeated_suffixes(
    strings: DataFrame, length: int, max_size: int, first_width: int
) -> DataFrame:
    """Return ``number`` and ``offset`` for each suffix whose first ``length`` bytes occur earlier.

    Each row of ``strings`` has a unique ``number``, which defines the order, and ``bytes`` of at
    most ``max_size`` in length. The initial sort compares ``first_width`` bytes.
    """
    width = min(first_width, length)
    steps = _doubling_steps(width, length)
    offsets_by_pass = _required_offsets(max_size - length + 1, steps)
    prefixes = (
        repartition_for_explode(strings, "number")
        .withColumn("offset", explode(lit(offsets_by_pass[0])))
        .filter(col("offset") + width <= F.length("bytes"))
        .select(
            (col("number") * max_size + col("offset")).alias("position"),
            substring("bytes", col("offset") + 1, width).alias("prefix"),
        )
    )
    ranked = _sort_and_rank(prefixes)
    for step, offsets in zip(steps, offsets_by_pass[1:]):
        ranks = _tied_ranks(ranked)
        is_required = pmod("position", lit(max_size)).isin(offsets)
        next_ranks = ranks.select((col("position") - step).alias("position"), "rank")
        rank_pairs = ranks.filter(is_required).join(
            next_ranks.filter(is_required), "position"
        )
        ranked, prev_ranked = (
            _sort_and_rank(rank_pairs.toDF("position", "own_rank", "next_rank")),
            ranked,
        )
        release_materialized(prev_ranked)
    return (
        _tied_ranks(ranked)
        .filter("rank < position")
        .selectExpr(
            f"position div {max_size} AS number", f"position % {max_size} AS offset"
        )
    )


def _doubling_steps(width: int, length: int) -> list[int]:
    """Return each pass's lookahead. The last pass may overlap so it ends exactly at ``length``."""
    steps = []
    while width < length:
        steps.append(min(width, length - width))
        width += steps[-1]
    return steps


def _required_offsets(num_suffixes: int, steps: list[int]) -> list[list[int]]:
    """Return, for each sort pass, the string offsets whose ranks are needed by later passes."""
    offsets_by_pass = [list(range(num_suffixes))]
    for step in reversed(steps):
        offsets_by_pass.insert(
            0,
            sorted(
                {*offsets_by_pass[0], *(offset + step for offset in offsets_by_pass[0])}
            ),
        )
    return offsets_by_pass


def _sort_and_rank(df: DataFrame) -> DataFrame:
    """Sort positions by the remaining columns and rank them within each batch.

    The range partitioning key includes the position to avoid skew from large groups of tied rows.
    A group at a batch boundary may continue in the next batch; only those rows keep their sort key.
    """
    key_df = df.drop("position")
    sorted_df = df.repartitionByRange(*key_df.columns, "position").sortWithinPartitions(
        *key_df.columns
    )
    key_fields = ", ".join(f"{name} {dtype}" for name, dtype in key_df.dtypes)
    return settle(
        map_batches(sorted_df, _rank_batches, f"position long, rank long, {key_fields}")
    )


def _rank_batches(batches: Batches) -> Batches:
    for batch in batches:
        positions, keys = batch["position"].to_numpy(), batch.drop_columns("position")
        is_group_start = run_start_mask(*keys.columns)
        group_ids = np.cumsum(is_group_start) - 1
        is_boundary = (group_ids == 0) | (group_ids == group_ids[-1])
        ranks = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
            group_ids
        ]
        boundary_keys = {
            name: pc.if_else(is_boundary, keys[name], None)
            for name in keys.column_names
        }
        ranked = pa.record_batch(
            {"position": positions, "rank": ranks, **boundary_keys}
        )
        yield ranked.filter(is_boundary | (np.bincount(group_ids) > 1)[group_ids])


def _tied_ranks(table: DataFrame) -> DataFrame:
    """Return each non-unique suffix's ``position`` and ``rank``, merging groups across batches."""
    key_cols = table.drop("position", "rank").columns
    boundary_rows = table.filter(col(key_cols[0]).isNotNull())
    groups = boundary_rows.groupBy(*key_cols).agg(
        F.min("rank").alias("rank"), count("*").alias("size")
    )
    merged_rows = skew_join(
        boundary_rows.drop("rank"), groups.filter("size > 1"), key_cols
    )
    interior_rows = table.filter(col(key_cols[0]).isNull())
    return interior_rows.select("position", "rank").union(
        merged_rows.select("position", "rank")
    )
