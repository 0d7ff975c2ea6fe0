"""A vectorised hash table from 64-bit keys to small numbers."""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class KeyTable:
    """Finds many keys at once; a missing key gives -1.

    The table has at least four slots for each key.  A key stands in the first
    free slot from its own on, so that most lookups end at the first slot.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._shift = np.uint64(64 - max(4, int(len(keys) * 4).bit_length()))
        size = 1 << (64 - int(self._shift))
        self._keys = np.zeros(size, np.uint64)
        self._values = np.full(size, -1, np.int32)
        for key, value, slot in zip(keys, values, self._slots(keys).tolist()):
            while self._values[slot] >= 0:
                slot = (slot + 1) % size
            self._keys[slot], self._values[slot] = key, value

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self._values[slots]
        left = np.flatnonzero((self._keys[slots] != keys) & (found >= 0))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) % len(self._keys)
            found[left] = self._values[slots]
            on = (self._keys[slots] != keys[left]) & (found[left] >= 0)
            left, slots = left[on], slots[on]
        return found
