"""Batched construction and search of the nearest-neighbour graph for one shard.

Points are inserted in batches of increasing size. A greedy search of the current graph finds
candidate neighbours for each point, and robust pruning keeps a candidate only if no closer
neighbour already covers it (Subramanya et al., "DiskANN", 2019; Manohar et al., "ParlayANN", 2024).
A graph is stored as a matrix with one row of neighbour indices per point, padded with
``NO_NEIGHBOUR``. Point 0 is the entry point of every search.
"""

from typing import NamedTuple

import numpy as np

NO_NEIGHBOUR = -1

# Batches are sized so that their intermediate arrays hold about this many elements.
_MAX_BATCH_ELEMENTS = 1 << 21

# Each iteration sorts the whole beam, so wide beams expand one point per this many beam slots.
_BEAM_PER_EXPANSION = 64


class GraphSettings(NamedTuple):
    """Graph build parameters: out-degree, search beam width and pruning relaxation factor."""

    degree: int = 32
    beam: int = 64
    alpha: float = 1.2


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build a directed neighbour graph. Points should be distinct and in effectively random order.

    Each point gets an extra edge to the next point, so all points stay reachable after pruning.
    """
    num_points, degree = len(points), settings.degree
    # Allocate twice the degree so that reverse edges only occasionally trigger pruning.
    graph = np.full((num_points, 2 * degree), NO_NEIGHBOUR)
    num_inserted = 1
    while num_inserted < num_points:
        new_ids = np.arange(
            num_inserted, min(num_points, num_inserted + num_inserted // 8 + 1)
        )
        candidates = beam_search(points, graph, points[new_ids], settings.beam)
        graph[new_ids, :degree] = robust_prune(points, new_ids, candidates, settings)
        _add_reverse_edges(points, graph, new_ids, settings)
        num_inserted += len(new_ids)
    all_ids = np.arange(num_points)
    return np.column_stack(
        [robust_prune(points, all_ids, graph, settings), np.roll(all_ids, -1)]
    )


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return each query's ``beam`` nearest points found by best-first search, nearest first."""
    num_expand = max(beam // _BEAM_PER_EXPANSION, 1)
    batches = _parts(
        len(queries),
        max(num_expand * graph.shape[1] * points.shape[1], len(points) // 16),
    )
    return np.vstack(
        [
            _best_first_search(points, graph, queries[batch], beam, num_expand)
            for batch in batches
        ]
    )


def _best_first_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam: int,
    num_expand: int,
) -> np.ndarray:
    beam_ids = np.full((len(queries), beam), NO_NEIGHBOUR)
    distances = np.full(beam_ids.shape, np.inf, points.dtype)
    beam_ids[:, 0], distances[:, 0] = 0, _squared_norms(queries - points[0])
    is_open = beam_ids != NO_NEIGHBOUR
    # NO_NEIGHBOUR indexes the extra last column. Mark it as seen so padding is never visited.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [0, NO_NEIGHBOUR]] = True
    while len(active := np.flatnonzero(is_open.any(axis=1))):
        nearest = (
            active[:, None],
            np.argsort(~is_open[active], axis=1, kind="stable")[:, :num_expand],
        )
        # If too few points are open, pad with the entry point, whose neighbours are already seen.
        expanded = np.where(is_open[nearest], beam_ids[nearest], 0)
        is_open[nearest] = False
        neighbours = np.sort(graph[expanded].reshape(len(active), -1), axis=1)
        is_new = ~seen[active[:, None], neighbours]
        is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
        query_ids = active[np.nonzero(is_new)[0]]
        new_ids = neighbours[is_new]
        seen[query_ids, new_ids] = True
        new_distances = np.full(neighbours.shape, np.inf, points.dtype)
        new_distances[is_new] = _squared_norms(
            points.take(new_ids, 0) - queries.take(query_ids, 0)
        )

        merged = np.hstack([distances[active], new_distances])
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(merged, axis=1, kind="stable")[:, :beam],
        )
        distances[active] = merged[top_k]
        beam_ids[active] = np.hstack([beam_ids[active], neighbours])[top_k]
        is_open[active] = np.hstack([is_open[active], is_new])[top_k]
    return beam_ids


def robust_prune(
    points: np.ndarray,
    source_ids: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each source point's neighbours from its row of candidates, nearest first.

    Selecting a neighbour prunes every candidate that is ``alpha`` times closer to it than to the
    source point, which keeps the edge directions diverse.
    """
    selected = np.full((len(source_ids), settings.degree), NO_NEIGHBOUR)
    num_candidates = candidates.shape[1]
    for batch in _parts(
        len(source_ids), num_candidates * max(num_candidates, points.shape[1])
    ):
        candidate_ids = candidates[batch]
        rows = np.arange(len(source_ids[batch]))
        offsets = points[candidate_ids] - points[source_ids[batch], None]
        sq_dists = _squared_norms(offsets)
        dot_products = offsets @ offsets.transpose(0, 2, 1).copy()
        remaining = np.where(candidate_ids == NO_NEIGHBOUR, np.inf, sq_dists)
        for slot in range(settings.degree):
            best = remaining.argmin(axis=1)
            selected[batch, slot] = np.where(
                np.isfinite(remaining[rows, best]),
                candidate_ids[rows, best],
                NO_NEIGHBOUR,
            )
            sq_dists_to_best = (
                sq_dists + sq_dists[rows, best, None] - 2 * dot_products[rows, best]
            )
            remaining[settings.alpha**2 * sq_dists_to_best <= sq_dists] = np.inf
            remaining[rows, best] = np.inf
    return selected


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, new_ids: np.ndarray, settings: GraphSettings
) -> None:
    """Add the reverse of each new point's edges in place, pruning any rows that fill up."""
    rows, columns = np.nonzero(graph[new_ids] != NO_NEIGHBOUR)
    sources = new_ids[rows]
    targets = graph[new_ids[rows], columns]
    while len(targets):
        target_ids, first_idx = np.unique(targets, return_index=True)
        graph[target_ids, (graph[target_ids] == NO_NEIGHBOUR).argmax(axis=1)] = sources[
            first_idx
        ]
        full_rows = target_ids[graph[target_ids, -1] != NO_NEIGHBOUR]
        pruned = robust_prune(points, full_rows, graph[full_rows], settings)
        graph[full_rows] = np.hstack([pruned, np.full_like(pruned, NO_NEIGHBOUR)])
        sources = np.delete(sources, first_idx)
        targets = np.delete(targets, first_idx)


def _parts(num_rows: int, elements_per_row: int) -> list[slice]:
    batch_size = max(1, _MAX_BATCH_ELEMENTS // elements_per_row)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)
