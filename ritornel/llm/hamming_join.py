"""Find 64-bit fingerprints within a small Hamming distance using a self-join of binary tries.

The join traverses a trie in pairs of nodes, counts the bits in which their paths differ, and prunes
a pair and its descendants once that distance exceeds ``budget``.

Near the top of a single trie almost no pairs are pruned, so every subtree would have to be compared
with hundreds of others. But by the pigeonhole principle, two matching fingerprints agree on at
least one of ``budget + 1`` disjoint blocks of bits. Each block is therefore the exact-match prefix
of its own trie, whose subtrees are independent and can be partitioned by ``root``. A subtree too
large for one task is split the same way on its remaining bits, so no match is lost.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ritornel.llm.tasks import Batches, map_batches
from ritornel.operators.frames import union_all
from ritornel.operators.joins import skew_join
from ritornel.sources.scratch import materialize, materialize_with_count

MAX_SUBTREE_SIZE = 8192

_PAIR_BATCH_SIZE = 1 << 16

Pairs = tuple[np.ndarray, np.ndarray]


def find_hamming_edges(
    fingerprints_df: DataFrame, budget: int, max_subtree_size: int = MAX_SUBTREE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect fingerprints at most ``budget`` bits apart.

    ``fingerprints_df`` must have a distinct ``fingerprint`` per row. Each subtree emits a spanning
    forest of its matches, so the edge count scales with the number of fingerprints, not of pairs.
    """
    if not 0 <= budget < 64:
        raise ValueError("The number of differing bits must be from 0 to 63.")
    subtrees_df = _assign_subtrees(fingerprints_df, budget, max_subtree_size)
    sorted_df = subtrees_df.repartition("root").sortWithinPartitions(
        "root", "fingerprint"
    )
    return map_batches(
        sorted_df, partial(_emit_subtree_edges, budget), "a long, b long"
    )


def _assign_subtrees(
    fingerprints_df: DataFrame, budget: int, max_size: int
) -> DataFrame:
    """Return a ``(root, fingerprint)`` row for every subtree that each fingerprint belongs to."""
    df = fingerprints_df.selectExpr("fingerprint", "0L AS root", "fingerprint AS rest")
    assigned_dfs, num_bits = [], 64
    while width := min(num_bits // (budget + 1), 32):
        branches = array(
            *(_extend_root(block * width, width) for block in range(budget + 1))
        )
        df = df.select("fingerprint", inline(branches))
        num_bits -= width
        sizes_df = df.groupBy("root").count()
        oversized_df, num_oversized = materialize_with_count(
            sizes_df.filter(col("count") > max_size)
        )
        if not num_oversized:
            break
        assigned_dfs.append(skew_join(df, oversized_df, "root", "anti"))
        df = materialize(skew_join(df, oversized_df, "root", "semi"))
    return union_all([*assigned_dfs, df]).select("root", "fingerprint")


def _extend_root(offset: int, width: int) -> Column:
    """Remove ``width`` bits starting at bit ``offset`` from ``rest`` and hash them into ``root``."""
    shifted = shiftrightunsigned("rest", offset)
    root = xxhash64("root", lit(offset), shifted.bitwiseAND((1 << width) - 1))
    high_bits = shiftleft(shiftrightunsigned(shifted, width), offset)
    rest = high_bits.bitwiseOR(col("rest").bitwiseAND((1 << offset) - 1))
    return struct(root.alias("root"), rest.alias("rest"))


def _emit_subtree_edges(budget: int, batches: Batches) -> Batches:
    for roots, fingerprints in _rebatch_by_subtree(batches):
        labels = _label_components(
            len(roots), find_near_pairs(roots, fingerprints, budget)
        )
        members = np.flatnonzero(labels != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": fingerprints[labels[members]], "b": fingerprints[members]}
        )


def _rebatch_by_subtree(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch the sorted roots and fingerprints so that no subtree spans two batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete
    yield buffer


def find_near_pairs(
    roots: np.ndarray, fingerprints: np.ndarray, budget: int
) -> Iterator[Pairs]:
    """Yield batches of index pairs for same-root fingerprints at most ``budget`` bits apart.

    The rows must be sorted by root and fingerprint. Pairing a node with itself only ever leads to
    pairs of siblings below it, so the traversal starts from those pairs.
    """
    paths, masks, children = _build_tries(roots, fingerprints.view(np.uint64))
    is_internal = children[0] >= 0
    stack = [(children[0, is_internal], children[1, is_internal])]
    while stack:
        left, right = stack.pop()
        if len(left) > _PAIR_BATCH_SIZE:
            stack.append((left[_PAIR_BATCH_SIZE:], right[_PAIR_BATCH_SIZE:]))
            left = left[:_PAIR_BATCH_SIZE]
            right = right[:_PAIR_BATCH_SIZE]
        distances = np.bitwise_count(
            (paths[left] ^ paths[right]) & masks[left] & masks[right]
        )
        left = left[distances <= budget]
        right = right[distances <= budget]
        is_shallower = masks[left] < masks[right]
        shallower = np.where(is_shallower, left, right)
        deeper = np.where(is_shallower, right, left)
        can_expand = is_internal[shallower]
        yield shallower[~can_expand], deeper[~can_expand]
        if can_expand.any():
            stack.append(
                (
                    children[:, shallower[can_expand]].ravel(),
                    np.tile(deeper[can_expand], 2),
                )
            )


def _build_tries(roots: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build path-compressed tries and return each node's path, prefix mask and children.

    The leaves come first. Node ``len(leaves) + i`` branches between leaves ``i`` and ``i + 1``.
    """
    num_leaves = len(leaves)
    suffix_masks = leaves[:-1] ^ leaves[1:]
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_masks |= suffix_masks >> shift
    heights = np.where(roots[:-1] == roots[1:], np.bitwise_count(suffix_masks), 0)
    paths = np.concatenate([leaves, leaves[:-1]])
    masks = ~np.concatenate([np.zeros_like(leaves), suffix_masks])
    children = np.full((2, len(paths)), -1)

    # For the first and last leaf of each subtree built so far, track its top node and opposite end.
    top_node = np.arange(num_leaves)
    opposite_end = np.arange(num_leaves)
    for height in np.unique(heights[heights > 0]):
        left = np.flatnonzero(heights == height)
        children[:, num_leaves + left] = top_node[left], top_node[left + 1]
        first = opposite_end[left]
        last = opposite_end[left + 1]
        top_node[first] = top_node[last] = num_leaves + left
        opposite_end[first], opposite_end[last] = last, first
    return paths, masks, children


def _label_components(num_nodes: int, edges: Iterable[Pairs]) -> np.ndarray:
    """Label each node with the lowest index in its connected component, using union-find."""
    labels = np.arange(num_nodes)
    for left, right in edges:
        while (needs_merge := labels[left] != labels[right]).any():
            left = labels[left[needs_merge]]
            right = labels[right[needs_merge]]
            np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent_labels := labels[labels], labels):
                labels = parent_labels
    return labels
