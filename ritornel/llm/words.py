"""Utilities for extracting word n-grams and merging overlapping spans."""

from collections.abc import Iterator

import numpy as np

_RUN_BATCH_SIZE = 1 << 16


class Words:
    """UTF-8 text split into words on ASCII whitespace."""

    def __init__(self, text: bytes):
        self._joined = b" ".join([b"", *text.split(), b""])
        self._spaces = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord(" "))

    def __len__(self) -> int:
        return len(self._spaces) - 1

    def runs(self, starts: np.ndarray, length: int) -> Iterator[bytes]:
        """Yield the n-gram of ``length`` words at each start index, joined by single spaces."""
        joined = self._joined
        for offset in range(0, len(starts), _RUN_BATCH_SIZE):
            batch = starts[offset : offset + _RUN_BATCH_SIZE]
            begins, ends = (self._spaces[batch] + 1).tolist(), self._spaces[
                batch + length
            ].tolist()
            yield from [joined[begin:end] for begin, end in zip(begins, ends)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )


def complement_slices(spans: list[tuple[int, int]]) -> list[slice]:
    """Return the slices of a sequence that are not covered by the sorted ``spans``."""
    bounds = [0, *(bound for span in spans for bound in span), None]
    return list(map(slice, bounds[::2], bounds[1::2]))
