"""A compact, read-only hash table with vectorised lookups."""

import numpy as np

from txnscore.llm.arrays import GOLDEN

ABSENT = -1


class HashTable:
    """Maps distinct 64-bit keys to non-negative integers, using linear probing over two flat arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = (3 * len(keys) + 1).bit_length()
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.full(1 << self.bits, ABSENT, np.int32)
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            _, first_indices = np.unique(slots, return_index=True)
            to_insert = first_indices[self.values[slots[first_indices]] == ABSENT]
            self.keys[slots[to_insert]], self.values[slots[to_insert]] = (
                keys[pending[to_insert]],
                values[pending[to_insert]],
            )
            slots = self._next(np.delete(slots, to_insert))
            pending = np.delete(pending, to_insert)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value of each key, or ``ABSENT``."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        values = self.values[slots]
        pending = np.flatnonzero((values != ABSENT) & (self.keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            values[pending] = self.values[slots]
            is_collision = (values[pending] != ABSENT) & (
                self.keys[slots] != keys[pending]
            )
            slots = slots[is_collision]
            pending = pending[is_collision]
        return values

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN) >> (64 - self.bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)
