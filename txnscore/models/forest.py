"""Random forests, stored as a node table and broadcast to tasks in batches of trees."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.expressions import typed_literal
from txnscore.models.batches import dense_blocks
from txnscore.models.growing import grow_trees
from txnscore.models.preprocessor import Preprocessor
from txnscore.models.trees import NODE_SCHEMA, Trees
from txnscore.scratch import materialize
from txnscore.session import share

# Maximum depth at which path-encoded node IDs fit in 32 bits. Also used to represent unlimited depth.
MAX_DEPTH = 30

# Target number of nodes per broadcast, at about 14 bytes each. A larger tree gets its own broadcast.
NODES_PER_BROADCAST = 500_000
MAX_TREE_NODES = 20_000_000

# Maximum number of batches to read directly from the node table without partitioning it first.
MAX_SCANS = 16


class _TreeBatch(NamedTuple):
    trees_before: int
    trees: Broadcast


@dataclass(frozen=True)
class Forest:
    """A random forest made of the first ``n_trees`` trees in a node table, truncated to ``max_depth``.

    ``walk`` predicts one probability per forest derived from the same trees; ``size_no`` is this forest's index.
    """

    table: DataFrame
    batches: Sequence[_TreeBatch]
    walk: Callable[..., Column]
    n_trees: int
    max_depth: float = math.inf
    size_no: int = 0

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, max_tree_nodes: int = MAX_TREE_NODES
    ) -> "Forest":
        """Build a forest from a DataFrame matching ``NODE_SCHEMA``, collecting one batch of trees at a time.

        Each tree must fit in task memory. Raises ``ValueError`` before collecting if any exceeds ``max_tree_nodes``.
        """
        tree_sizes = sorted(nodes_df.groupBy("tree_no").count().collect())
        if (
            largest_tree_size := max(n_nodes for _, n_nodes in tree_sizes)
        ) > max_tree_nodes:
            raise ValueError(
                f"A tree has {largest_tree_size} nodes; limit the depth, or raise max_tree_nodes"
            )
        trees_per_batch = max(NODES_PER_BROADCAST // largest_tree_size, 1)
        batches = []
        for batch_index, batch_df in enumerate(
            _split_into_batches(
                nodes_df, [tree_id for tree_id, _ in tree_sizes], trees_per_batch
            )
        ):
            trees = Trees.from_nodes(batch_df.toArrow()).compact()
            batches.append(
                _TreeBatch(
                    batch_index * trees_per_batch, share(nodes_df.sparkSession, trees)
                )
            )
        return cls(
            nodes_df,
            batches,
            _make_predictor(batches, [(len(tree_sizes), math.inf)]),
            len(tree_sizes),
        )

    @classmethod
    def from_nodes(cls, spark: SparkSession, nodes: pa.Table) -> "Forest":
        """Build a forest from an in-memory node table, such as that of a published model."""
        trees = Trees.from_nodes(nodes)
        n_trees = len(nodes["tree_no"].unique())
        batches = [_TreeBatch(0, share(spark, trees.compact()))]
        return cls(
            spark.createDataFrame(trees.to_nodes()),
            batches,
            _make_predictor(batches, [(n_trees, math.inf)]),
            n_trees,
        )

    def cut(self, sizes: Sequence[tuple[int, int]]) -> list["Forest"]:
        """Truncate a newly trained forest to each ``(n_trees, max_depth)`` pair in ``sizes``.

        Trees are independent and grown level by level, so each result is equivalent to a forest trained at that size.
        When scored together, the forests share a single tree traversal.
        """
        predictor = _make_predictor(self.batches, sizes)
        return [
            replace(
                self,
                walk=predictor,
                n_trees=n_trees,
                max_depth=max_depth,
                size_no=size_index,
            )
            for size_index, (n_trees, max_depth) in enumerate(sizes)
        ]

    def to_table(self) -> DataFrame:
        """Return the node table in the format expected by ``from_table``."""
        if (max_depth := self.max_depth) == math.inf:
            return self.table
        nodes_by_tree = self.table.filter(F.col("tree_no") < self.n_trees).groupBy(
            "tree_no"
        )
        return nodes_by_tree.applyInArrow(
            lambda nodes: Trees.from_nodes(nodes).cut(max_depth).to_nodes(), NODE_SCHEMA
        )

    def probability(self, preprocessor: Preprocessor) -> Column:
        """Return the class 1 probability for each encoded row.

        Uses a UDF because a forest expressed as nested conditions is too large to compile.
        """
        return self.walk(*preprocessor.sparse_row(), F.lit(preprocessor.width))[
            self.size_no
        ]


def fit_forest(
    train_df: DataFrame,
    preprocessor: Preprocessor,
    n_trees: int,
    max_depth: int,
    seed: int,
    max_tree_nodes: int = MAX_TREE_NODES,
) -> Forest:
    """Fit a random forest using bootstrap samples, Gini impurity and sqrt(n_features) candidate features per node.

    Every category is a split candidate, however rare. Numeric features use 32 quantile bins computed over all rows.
    The result is deterministic for a given dataset and seed, regardless of row order, partitioning or cluster.
    """
    if n_trees < 1 or not 1 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"A forest has at least one tree, and a depth from 1 to {MAX_DEPTH}"
        )
    return Forest.from_table(
        grow_trees(train_df, preprocessor, n_trees, max_depth, seed, max_tree_nodes),
        max_tree_nodes,
    )


def _split_into_batches(
    nodes_df: DataFrame, tree_ids: list[int], trees_per_batch: int
) -> list[DataFrame]:
    """Split the node table into batches of ``trees_per_batch`` trees.

    Above ``MAX_SCANS`` batches, the table is materialised and partitioned by batch to avoid a full scan for each one.
    """
    n_batches = math.ceil(len(tree_ids) / trees_per_batch)
    tree_index = (
        F.array_position(typed_literal(tree_ids, "array<int>"), F.col("tree_no")) - 1
    )
    if tree_ids == [*range(len(tree_ids))]:
        tree_index = F.col("tree_no")
    batched_df = nodes_df.withColumn("_batch", F.floor(tree_index / trees_per_batch))
    if n_batches > MAX_SCANS:
        batched_df = materialize(batched_df, partition_by="_batch")
    return [
        batched_df.filter(F.col("_batch") == batch_index).drop("_batch")
        for batch_index in range(n_batches)
    ]


def _make_predictor(
    batches: Sequence[_TreeBatch], sizes: Sequence[tuple[int, float]]
) -> Callable[..., Column]:
    @F.arrow_udf("array<double>")
    def predict_probabilities(
        slots: pa.Array, encoded: pa.Array, width: pa.Array
    ) -> pa.Array:
        totals = np.zeros((len(sizes), len(slots)))
        for row_slice, features in dense_blocks(slots, encoded, width[0].as_py()):
            for tree_offset, trees in batches:
                totals[:, row_slice] += trees.value.summed_risks(
                    features,
                    [(n_trees - tree_offset, depth) for n_trees, depth in sizes],
                )
        probabilities = totals.T / [n_trees for n_trees, _ in sizes]
        return pa.ListArray.from_arrays(
            np.arange(len(slots) + 1) * len(sizes), probabilities.ravel()
        )

    return predict_probabilities
