"""Trie-based set similarity self-join."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from txnscore.llm.arrays import expand_counts, counts_to_offsets, find_runs


class Node(NamedTuple):
    """A trie node: the items on its incoming edge, the ids of the sets in its subtree, and their pruning bounds."""

    edge: np.ndarray
    members: np.ndarray
    most_remaining: int
    least_size: int
    children: list["Node"]


class PrefixTree:
    """A path-compressed trie of sets, each given as a sorted array so that all share one global item order.

    ``sizes`` may exceed the array lengths to account for omitted items that are known to have no match. Items that
    occur in only one set are likewise omitted from the trie.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        _, items, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        set_ids = expand_counts([len(item_set) for item_set in sets])[0]
        is_shared = frequencies[items] > 1
        set_ids = set_ids[is_shared]
        items = counts_to_offsets(frequencies > 1)[items[is_shared]]
        self.sizes = sizes
        self.n_items = 64 * (np.count_nonzero(frequencies > 1) // 64 + 1)
        self.holdings = set_ids * self.n_items + items
        self.ends = np.searchsorted(set_ids, np.arange(len(sets)), side="right")
        self.bits = np.zeros((len(sets), self.n_items // 64), np.uint64)
        words, masks = _to_bitset(self.holdings)
        self.bits.ravel()[words] = masks
        self.root = _build_trie(np.split(items, self.ends[:-1]), sizes)

    def matches(
        self, min_pct: int, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield a set id, the ids of earlier sets with Jaccard similarity >= ``min_pct`` percent, and overlap sizes.

        All sets probe the trie in a single traversal. The overlap with a prefix is computed once and shared by all sets
        under it. A probe is pruned from a subtree if it would miss the threshold even when all remaining items match.

        Pairs with the same value in ``groups`` are skipped. The caller may merge groups between yields, which prunes
        entire subtrees in large clusters of near-duplicates.
        """
        set_ids = np.arange(len(self.sizes))
        stack = [(self.root, set_ids, np.zeros_like(set_ids))]
        while stack:
            node, probes, overlaps = stack.pop()
            is_candidate = probes < node.members.max()
            member_groups = groups[node.members]
            if (member_groups == member_groups[0]).all():
                is_candidate &= groups[probes] != member_groups[0]
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
            if not len(probes):
                continue

            remaining = node.most_remaining
            if len(node.edge):
                words, masks = _to_bitset(node.edge)
                overlaps += np.bitwise_count(
                    self.bits[probes[:, None], words] & masks
                ).sum(axis=1, dtype=np.int64)
                suffix_starts = np.searchsorted(
                    self.holdings, probes * self.n_items + node.edge[-1], side="right"
                )
                remaining = np.minimum(remaining, self.ends[probes] - suffix_starts)
            may_match = (overlaps + remaining) * (100 + min_pct) >= (
                self.sizes[probes] + node.least_size
            ) * min_pct
            probes, overlaps = probes[may_match], overlaps[may_match]
            if len(probes) and node.children:
                stack += [(child, probes, overlaps) for child in node.children]
            elif len(probes):
                yield int(node.members[0]), probes, overlaps


def _build_trie(paths: list[np.ndarray], sizes: np.ndarray) -> Node:
    """Build the trie. A subtree is a range of sorted paths, split where neighbours have the shortest common prefix."""
    order = np.array(
        sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    )
    lengths = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)]
    )
    roots: list[Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, lo, hi, depth = stack.pop()
        members = order[lo:hi]
        adjacent_lcps = prefix_lengths[lo : hi - 1]
        lcp = adjacent_lcps.min() if len(adjacent_lcps) else lengths[members[0]]
        node = Node(
            paths[members[0]][depth:lcp],
            members,
            lengths[members].max() - lcp,
            sizes[members].min(),
            [],
        )
        siblings.append(node)
        if len(adjacent_lcps):
            boundaries = [lo, *(lo + 1 + np.flatnonzero(adjacent_lcps == lcp)), hi]
            stack += [
                (node.children, start, stop, lcp)
                for start, stop in pairwise(boundaries)
            ]
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _to_bitset(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode sorted integers as a sparse bitset: the indices of the non-zero 64-bit words and a bitmask for each."""
    starts, _ = find_runs(items >> 6)
    return items[starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (items & 63).astype(np.uint64), starts
    )
