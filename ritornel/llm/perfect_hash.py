"""Minimal perfect hashing of a fixed set of strings, using hash-and-displace.

Keys are hashed into buckets, and each bucket is assigned a *pilot* value that maps its keys to free
slots (Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", 2009). The largest
buckets are placed first, and a single-key bucket stores its slot directly.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count, repeat

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto ``0 .. n - 1``; other strings get arbitrary slots."""

    def __init__(self, keys: Sequence[str]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice.")
        self._size = len(keys)
        self._seed = next(
            seed for seed in count() if len(set(_hash_strings(keys, seed))) == len(keys)
        )
        buckets = defaultdict(list)
        for key_hash in _hash_strings(keys, self._seed).tolist():
            buckets[key_hash % self._size].append(key_hash)

        self._pilots = np.zeros(self._size, np.int64)
        free_slots = set(range(self._size))
        for bucket, hashes in sorted(buckets.items(), key=lambda entry: -len(entry[1])):
            self._pilots[bucket] = self._place(hashes, free_slots)

    def slots(self, strings: Sequence[str]) -> np.ndarray:
        """Return the slot index of each string."""
        hashes = _hash_strings(strings, self._seed)
        pilots = self._pilots[hashes % self._size]
        return np.where(
            pilots < 0, ~pilots, self._displace(hashes, pilots.view(np.uint64))
        )

    def _place(self, hashes: list[int], free_slots: set[int]) -> int:
        """Allocate free slots to a bucket. Return its pilot, or ``~slot`` for a single key."""
        if len(hashes) == 1:
            return ~free_slots.pop()
        bucket_hashes = np.array(hashes, np.uint64)
        for pilot in count():
            slots = free_slots.intersection(
                self._displace(bucket_hashes, pilot).tolist()
            )
            if len(slots) == len(hashes):
                free_slots -= slots
                return pilot

    def _displace(self, hashes: np.ndarray, pilots: np.ndarray | int) -> np.ndarray:
        mixed = (hashes + pilots) * _MULTIPLIER
        return (((mixed ^ mixed >> 32) * _MULTIPLIER >> 32) % self._size).view(np.int64)


def _hash_strings(strings: Sequence[str], seed: int) -> np.ndarray:
    encoded = map(str.encode, strings)
    return np.fromiter(
        map(xxh3_64_intdigest, encoded, repeat(seed)), np.uint64, len(strings)
    )
