"""Minimal perfect hashing: each of n known keys has a number of its own below n."""

from __future__ import annotations

import numpy as np

#: Places per key on each level; more of them leave fewer keys for the next one.
ROOM = 2


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers distinct integer keys from 0 without gaps.

    On each level keys are hashed to a row of places.  Those alone in their place
    settle there, the others go on to the next level.  A key's number is the count of settled places
    before its own, so nothing but the places is needed to find it; ``keys`` are kept
    by number to tell known keys from others.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[np.ndarray] = []
        left = keys = np.unique(keys)
        while len(left):
            place = _place(left, len(self._levels), size := len(left) * ROOM + 1)
            alone = np.bincount(place, minlength=size) == 1
            self._levels.append(alone)
            left = left[~alone[place]]
        # The settled places before each place, over all levels.
        self._before = np.cumsum(np.concatenate([[0], *self._levels]), dtype=np.int32)
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._number(keys)] = keys

    def _number(self, keys: np.ndarray) -> np.ndarray:
        number, waiting, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, alone in enumerate(self._levels):
            place = _place(keys[waiting], level, len(alone))
            found = alone[place]
            number[waiting[found]] = self._before[start + place[found]]
            waiting, start = waiting[~found], start + len(alone)
        return number

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for those that are not known."""
        number = self._number(keys)
        return np.where(self.keys[number] == keys, number, -1) if len(self.keys) else number
