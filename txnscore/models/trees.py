"""A batch of decision trees as NumPy arrays, which tasks walk for many rows at once."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnscore.models.batches import take_unchecked

NODE_SCHEMA = "tree_no int, node_no int, slot int, threshold double, low_node int, high_node int, leaf_risk double"

# Rows that have reached their leaf are taken out of a walk once in so many steps.
STEPS_PER_PASS = 6


@dataclass(frozen=True)
class Trees:
    """The nodes of some trees as parallel arrays, tree after tree, each tree's root first.

    A row moves to ``children[node, 0]`` if its input ``slot`` is at most ``threshold``, else to ``children[node, 1]``.
    A leaf is its own child. ``risk`` is the share of class 1 at a node.
    """

    tree_no: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    risk: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Trees":
        """Make trees from a table with the columns of ``NODE_SCHEMA``. Roots are node 0; leaves have no slot."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        column = {
            name: nodes[name].fill_null(0).to_numpy() for name in nodes.column_names
        }
        tree_keys = column["tree_no"].astype(np.int64) << 32
        keys = tree_keys + column["node_no"]
        child_keys = tree_keys[:, None] + np.column_stack(
            [column["low_node"], column["high_node"]]
        )
        is_leaf = nodes["slot"].is_null().to_numpy()
        child_keys = np.where(is_leaf[:, None], keys[:, None], child_keys)
        children = np.searchsorted(keys, child_keys).astype(np.int32)
        if not np.array_equal(keys.take(children, mode="clip"), child_keys):
            raise ValueError("A node of the forest leads to a node that does not exist")
        ways_in = np.bincount(children[~is_leaf].ravel(), minlength=len(keys)) + (
            column["node_no"] == 0
        )
        if (ways_in != 1).any():
            raise ValueError(
                "The nodes of the forest do not form trees that start at node 0"
            )
        return cls(
            column["tree_no"],
            column["slot"],
            column["threshold"],
            children,
            column["leaf_risk"],
        )

    def to_nodes(self) -> pa.Table:
        """Lay the trees out as ``from_nodes`` reads them."""
        is_leaf = self._is_leaf()
        root = np.searchsorted(self.tree_no, self.tree_no)
        return pa.table(
            {
                "tree_no": pa.array(self.tree_no, pa.int32()),
                "node_no": pa.array(np.arange(len(root)) - root, pa.int32()),
                "slot": pa.array(self.slot, pa.int32(), mask=is_leaf),
                "threshold": pa.array(self.threshold, mask=is_leaf),
                "low_node": pa.array(
                    self.children[:, 0] - root, pa.int32(), mask=is_leaf
                ),
                "high_node": pa.array(
                    self.children[:, 1] - root, pa.int32(), mask=is_leaf
                ),
                "leaf_risk": pa.array(self.risk, mask=~is_leaf),
            }
        )

    def cut(self, max_depth: int) -> "Trees":
        """Take freshly grown trees down to a depth."""
        depth = np.full(len(self.risk), -1)
        level, is_leaf = self._roots(), self._is_leaf()
        for level_no in range(max_depth + 1):
            depth[level] = level_no
            level = self.children[level[~is_leaf[level]]].ravel()
        kept = np.flatnonzero(depth >= 0)
        children = np.where(
            (depth[kept] == max_depth)[:, None], kept[:, None], self.children[kept]
        )
        renumbered = np.searchsorted(kept, children).astype(np.int32)
        return Trees(
            self.tree_no[kept],
            self.slot[kept],
            self.threshold[kept],
            renumbered,
            self.risk[kept],
        )

    def compact(self) -> "CompactTrees":
        """Keep only what a walk needs, in under half the memory."""
        slot = self.slot.astype(
            np.promote_types(
                *map(np.min_scalar_type, (self.slot.min(), self.slot.max()))
            )
        )
        return CompactTrees(
            self._roots(),
            slot,
            _Coded.of(self.threshold),
            self.children,
            _Coded.of(self.risk),
        )

    def _roots(self) -> np.ndarray:
        return np.flatnonzero(np.append(True, self.tree_no[1:] != self.tree_no[:-1]))

    def _is_leaf(self) -> np.ndarray:
        return self.children[:, 0] == np.arange(len(self.children))


class _Coded(NamedTuple):
    """Numbers with many repeats, as their places among the distinct ones."""

    distinct: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, numbers: np.ndarray) -> "_Coded":
        coded = pa.array(numbers).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        return cls(
            distinct, coded.indices.to_numpy().astype(np.min_scalar_type(len(distinct)))
        )

    def at(self, nodes: np.ndarray) -> np.ndarray:
        return take_unchecked(self.distinct, take_unchecked(self.places, nodes))


class CompactTrees(NamedTuple):
    """``Trees`` as tasks hold them. A walk touches only the nodes that its rows pass, however large the trees are."""

    roots: np.ndarray
    slot: np.ndarray
    threshold: _Coded
    children: np.ndarray
    risk: _Coded

    def summed_risks(
        self, inputs: np.ndarray, sizes: Sequence[tuple[int, float]]
    ) -> np.ndarray:
        """For each size, a number of trees and a depth, add up the risks that rows reach. Each tree is walked once."""
        n_rows = inputs.shape[1]
        by_depth = sorted(enumerate(sizes), key=lambda size: size[1][1])
        cells = inputs.ravel()
        totals = np.zeros((len(sizes), n_rows))
        for place, root in enumerate(self.roots):
            reached, depth = np.full(n_rows, root), 0
            row, node = np.arange(n_rows), reached.copy()
            for number, (n_trees, max_depth) in by_depth:
                if place < n_trees:
                    while depth < max_depth and len(row):
                        value = cells[
                            take_unchecked(self.slot, node).astype(np.intp) * n_rows
                            + row
                        ]
                        before, depth = node, depth + 1
                        node = take_unchecked(
                            self.children, 2 * node + (value > self.threshold.at(node))
                        ).astype(np.intp)
                        if depth % STEPS_PER_PASS == 0:
                            reached[row], moved = node, np.flatnonzero(node != before)
                            row = take_unchecked(row, moved)
                            node = take_unchecked(node, moved)
                    reached[row] = node
                    totals[number] += self.risk.at(reached)
        return totals
