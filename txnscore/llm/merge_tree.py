"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
stores the minimum of its children. The root therefore identifies the leftmost merge with the lowest rank. A merge
updates three leaves, each in logarithmic time, and merging stops when no ranked pair remains.

A word's symbols are stored in a circular buffer of ``width`` slots, at least one of them empty, so every symbol has two
neighbours and word boundaries need no special handling.
"""

import numpy as np
import pyarrow as pa

from txnscore.llm.arrays import expand_counts, counts_to_offsets
from txnscore.llm.hash_table import ABSENT, HashTable

EMPTY_SLOT = -1

# Buffers up to this width use the vectorised NumPy path. Longer words are rare and faster to merge one at a time.
MAX_BATCHED_WIDTH = 64
SLOTS_PER_BATCH = 1 << 17


class BpeMerger:
    """Applies a ranked list of BPE merges, each given as ``(left_id, right_id, merged_id)``."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.no_rank = len(merges)
        self.results = np.array([merged_id for _, _, merged_id in merges], np.int32)
        self.ranks = {
            (left << 32) + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self.rank_table = HashTable(
            np.array([*self.ranks], np.int64),
            np.array([*self.ranks.values()], np.int32),
        )

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply all possible merges to each word. Word ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``."""
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths[lengths > 1]).tolist():
            word_ids = np.flatnonzero(widths == width)
            for batch in np.array_split(
                word_ids,
                min(len(word_ids), 1 + len(word_ids) * width // SLOTS_PER_BATCH),
            ):
                buffer_idx, slot_idx = expand_counts(lengths[batch])
                positions = offsets[batch][buffer_idx] + slot_idx
                buffers = np.full((len(batch), width), EMPTY_SLOT, np.int32)
                buffers[buffer_idx, slot_idx] = symbols[positions]
                if width <= MAX_BATCHED_WIDTH:
                    buffers = self._merge_side_by_side(buffers)
                else:
                    buffers = np.array(
                        [self._merge_alone(buffer.tolist()) for buffer in buffers]
                    )
                symbols[positions] = buffers[buffer_idx, slot_idx]
        is_occupied = symbols != EMPTY_SLOT
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_occupied)[offsets], symbols[is_occupied]
        )

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single buffer. Each merged token is stored in the slot of its left symbol."""
        width = len(symbols)
        next_slot = [*range(1, width), 0]
        prev_slot = [width - 1, *range(width - 1)]

        def compute_leaf(slot: int) -> int:
            return (
                self.ranks.get(
                    (symbols[slot] << 32) + symbols[next_slot[slot]], self.no_rank
                )
                * width
                + slot
            )

        tree = [0] * width + [compute_leaf(slot) for slot in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < self.no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_slot[left]
            symbols[left], symbols[right] = int(self.results[rank]), EMPTY_SLOT
            next_slot[left], prev_slot[next_slot[right]] = next_slot[right], left
            for slot in (prev_slot[left], right, left):
                node, min_value = width + slot, compute_leaf(slot)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols

    def _merge_side_by_side(self, buffers: np.ndarray) -> np.ndarray:
        """Vectorised version of ``_merge_alone``. Each iteration applies one merge to every unfinished buffer."""
        n_buffers, width = buffers.shape
        height = width.bit_length() - 1
        slots = np.arange(width)
        trees = np.empty((n_buffers, 2 * width), np.int32)
        ranks = self._ranks_of(buffers.ravel(), np.roll(buffers, -1, axis=1).ravel())
        trees[:, width:] = ranks.reshape(buffers.shape) * width + slots
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        # From here on, slots and nodes use flat indices across all buffers.
        symbols, tree = buffers.ravel(), trees.ravel()
        flat_indices = np.arange(buffers.size).reshape(buffers.shape)
        next_slot = np.roll(flat_indices, -1, axis=1).ravel()
        prev_slot = np.roll(flat_indices, 1, axis=1).ravel()
        bases = flat_indices[:, 0]
        while len(bases := bases[tree[2 * bases + 1] < self.no_rank * width]):
            root = tree[2 * bases + 1]
            left = bases + (root & (width - 1))
            before, right = prev_slot[left], next_slot[left]
            after = next_slot[right]
            merged = self.results[root >> height]
            symbols[left], symbols[right] = merged, EMPTY_SLOT
            next_slot[left], prev_slot[after] = after, left
            new_ranks = (
                self._ranks_of(symbols[before], merged),
                self.no_rank,
                self._ranks_of(merged, symbols[after]),
            )
            for slot, rank in zip((before, right, left), new_ranks):
                node = bases + slot + width
                min_value = (rank * width + slot - bases).astype(np.int32)
                for _ in range(height):
                    tree[node] = min_value
                    node, min_value = (node >> 1) + bases, np.minimum(
                        min_value, tree[node ^ 1]
                    )
                tree[node] = min_value
        return symbols.reshape(buffers.shape)

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self.rank_table.get((left_ids.astype(np.int64) << 32) + right_ids)
        return np.where(ranks == ABSENT, self.no_rank, ranks)
