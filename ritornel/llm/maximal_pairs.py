"""Find the runs (maximal repetitions) of a sequence from its maximal pairs.

Two equal substrings form a *maximal pair* if both their preceding and their following symbols
differ. If they start ``q`` apart and overlap, their union has period ``q`` and cannot be extended
in either direction, so it is already a complete run.

Suffixes with a common prefix form an LCP interval of the suffix array, and the intervals form a
tree. Suffixes from different children of an interval diverge right after its prefix, so only their
left symbols need comparing. The tree is traversed bottom-up, keeping each subtree's positions in
one sorted list per left symbol (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays", 2004). Pairs are searched only from the smaller child, within a bounded
distance (Brodal, Lyngsø, Pedersen and Stoye, "Finding maximal pairs with bounded gap", 1999).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np

# A subtree's sorted positions, grouped by left symbol.
PositionsByClass = dict[int, list[int]]


def find_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run, sorted by start and then period.

    Only runs with at least ``min_length`` symbols and ``min_repeats`` periods are returned.
    The last symbol must be unique, and ``min_repeats`` must be at least 2.
    """
    periods = range(1, max(min_length, 1) + 1)
    min_lcp = min(max(min_length, min_repeats * period) - period for period in periods)
    min_periods: dict[tuple[int, int], int] = {}
    for start, distance, lcp in _find_maximal_pairs(symbols, min_lcp, min_repeats - 1):
        # Multiples of a run's period yield pairs with the same extent, so keep the smallest.
        extent = start, lcp + distance
        if extent[1] >= min_length:
            min_periods[extent] = min(distance, min_periods.get(extent, distance))
    runs = ((*extent, period) for extent, period in min_periods.items())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _find_maximal_pairs(
    symbols: np.ndarray, min_lcp: int, min_ratio: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, distance, lcp)`` for maximal pairs with ``lcp >= min_ratio * distance``."""
    suffixes = _build_partial_suffix_array(symbols, min_lcp)
    sequence = symbols.tolist()
    left_symbols = [None, *sequence]
    stack: list[tuple[int, int, PositionsByClass]] = []
    for position, next_lcp in zip(
        suffixes.tolist(), _build_lcp_array(sequence, suffixes, min_lcp)
    ):
        size = 1
        classes = {left_symbols[position]: [position]}
        while stack and stack[-1][0] >= next_lcp:
            lcp, sibling_size, sibling = stack.pop()
            smaller, classes = (
                (classes, sibling) if size <= sibling_size else (sibling, classes)
            )
            size += sibling_size
            if len(classes) > 1 or smaller.keys() != classes.keys():
                for i, j in _cross_class_pairs(
                    smaller, classes, left_symbols, lcp // min_ratio
                ):
                    yield min(i, j), abs(i - j), lcp
            for symbol, positions in smaller.items():
                merged_positions = classes.setdefault(symbol, [])
                for new_position in positions:
                    insort(merged_positions, new_position)
        if next_lcp >= min_lcp:
            stack.append((next_lcp, size, classes))


def _cross_class_pairs(
    smaller: PositionsByClass,
    larger: PositionsByClass,
    left_symbols: list,
    max_distance: int,
) -> Iterator[tuple[int, int]]:
    """Yield cross-subtree position pairs within ``max_distance`` whose left symbols differ."""
    for symbol, positions in smaller.items():
        for position in positions:
            low = max(position - max_distance, 0)
            high = position + max_distance
            # A substring can have many distinct left symbols, but only a few occur in the window.
            for other_symbol in (
                larger
                if len(larger) <= max_distance
                else larger.keys() & left_symbols[low : high + 1]
            ):
                if other_symbol != symbol:
                    candidates = larger[other_symbol]
                    for other_position in candidates[
                        bisect_left(candidates, low) : bisect_right(candidates, high)
                    ]:
                        yield position, other_position


def _build_partial_suffix_array(symbols: np.ndarray, min_lcp: int) -> np.ndarray:
    """Build a suffix array covering at least the suffixes whose first ``min_lcp`` symbols recur.

    Prefix doubling sorts only the suffixes that are still tied. A suffix's rank is the start index
    of its group, so splitting one group does not affect the others.
    """
    ranks = np.zeros(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys, prefix_length, repeated = symbols, 1, tied
    while len(tied):
        order = np.argsort(keys)
        tied, indices = tied[order], np.arange(len(tied))
        is_start, was_start = _run_start_mask(keys[order]), _run_start_mask(ranks[tied])
        new_starts, old_starts = (
            np.maximum.accumulate(indices * mask) for mask in (is_start, was_start)
        )
        ranks[tied] += new_starts - old_starts
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        if prefix_length <= min_lcp:
            repeated = tied
        keys = ranks[tied] * len(symbols) + ranks[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return repeated[np.argsort(ranks[repeated])]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _build_lcp_array(
    sequence: list[int], suffixes: np.ndarray, min_lcp: int
) -> list[int]:
    """Return the longest common prefix (LCP) length of each suffix and the next in the array.

    In text order, the LCP decreases by at most one from one suffix to the next, so the total time
    is linear (Kasai et al., "Linear-time longest-common-prefix computation", 2001).
    """
    ranks = np.argsort(suffixes)
    successors = np.append(suffixes[1:], len(sequence) - 1)[ranks]
    lcp_array, lcp = [0] * len(suffixes), 0
    for rank, suffix, successor in zip(
        ranks.tolist(), suffixes[ranks].tolist(), successors.tolist()
    ):
        lcp = lcp - 1 if lcp > min_lcp else 0
        while sequence[suffix + lcp] == sequence[successor + lcp]:
            lcp += 1
        lcp_array[rank] = lcp
    return lcp_array
