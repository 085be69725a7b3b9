"""Connected components of a graph given as a table of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from ritornel.operators.joins import skew_join
from ritornel.operators.merging import remap_foreign_key
from ritornel.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)


def star_edges(df: DataFrame, key_cols: list[str], node_col: str) -> DataFrame:
    """Connect nodes that share a key, using one edge ``(a, b)`` per node instead of per pair."""
    centres = df.groupBy(*key_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("highest")
    )
    shared_keys = centres.filter("a < highest")
    return skew_join(df, shared_keys, key_cols).select("a", col(node_col).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``old_id``) of the edges ``(a, b)`` to its component's lowest id (``new_id``).

    Each iteration contracts every node into the lowest-ranked node of its neighbourhood, itself
    included, and drops self-loops. Rehashing the node order each iteration shrinks the graph by a
    constant factor regardless of its shape, so even long chains converge quickly and finished
    components add no further cost (Bögeholz, Brand and Todor, "In-database connected
    component analysis", ICDE 2020).
    """
    mappings = []
    edges, num_edges = materialize_with_count(_normalise_edges(edges))
    while num_edges or not mappings:
        mapping = materialize(_choose_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabelled = remap_foreign_key(
            remap_foreign_key(edges, "a", mapping), "b", mapping
        )
        previous_edges = edges
        edges, num_edges = materialize_with_count(_normalise_edges(relabelled))
        release_materialized(previous_edges)

    *earlier_mappings, labels = mappings
    if not earlier_mappings:
        return labels
    for mapping in reversed(earlier_mappings):
        labels = remap_foreign_key(mapping, "new_id", labels)
    labels = materialize(labels)
    release_materialized(*mappings)
    min_ids = labels.groupBy("new_id").agg(F.min("old_id").alias("lowest"))
    return skew_join(labels, min_ids, "new_id").selectExpr("old_id", "lowest AS new_id")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, so any star centred on its lowest id is resolved immediately.
    """

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("old_id"), min_endpoint.alias("end")
        )
        .groupBy("old_id")
        .agg(min_by("end", sort_key("end")).alias("new_id"))
    )
