"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. ``shingle_sets`` deduplicates identical sets to one representative, sorts every set by a global order, and assigns
   it to the blocks in which it could match a similar set.
2. The sets in a block are indexed in a ``PrefixTree``, which is traversed to find the matching pairs (edges).
3. A block too large for one task is split into chunks, and each task processes a *tile* of two chunks.

A document's set holds its distinct sequences of ``width`` words, with ASCII letters lowercased. A text with fewer words
is a single shingle, and one that is null or has no words never matches. Two sets match if their intersection is at
least ``percent`` of their union. Duplicate rows count as one document. Rows with a null ``doc_id``, and rows that share
an id but have different sets, never match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from txnscore.llm.components import connected_components
from txnscore.llm.documents import document_id, settle, unnest_row, nest_row
from txnscore.llm.prefix_tree import PrefixTree
from txnscore.llm.shingle_sets import ShingledCorpus
from txnscore.operators.joins import lookup_join

SHINGLES_PER_CHUNK = 500_000

# Each set counts as at least this many shingles, which also bounds the number of sets per chunk.
MIN_WEIGHT = 256

_LINKS_SCHEMA = "block bigint, doc_id bigint, linked_to bigint, in_core boolean"


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    piece_shingles: int = SHINGLES_PER_CHUNK,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the row's component (its own if unmatched).

    Only enough edges to connect each component are computed, so the cost of a near-duplicate cluster is linear in its
    size. ``piece_shingles`` bounds task memory and does not affect the result. See the module docstring for edge cases.
    """
    corpus, blocks = _build_blocks(docs, percent, width, piece_shingles)
    components = connected_components(blocks.spanning_links()).toDF(
        "representative", "component"
    )
    classes = corpus.classes.join(components, "representative", "left")
    classes = classes.select(
        "digest", F.coalesce("component", "representative").alias("component")
    )
    component_lookup = lookup_join(corpus.sets, classes, "digest")
    component_lookup = settle(
        component_lookup.select(
            F.struct("doc_id", "text_hash").alias("key"), "size", "component"
        )
    )
    joined = nest_row(
        docs, key=F.struct(document_id(), F.xxhash64("text").alias("text_hash"))
    ).join(component_lookup, "key")
    return unnest_row(
        joined,
        n_shingles=F.col("size"),
        component_id=F.coalesce("component", "key.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return the original rows for the minimum ``doc_id`` of each component, plus all rows with a null id."""
    grouped = group_near_duplicates(
        nest_row(docs, doc_id=document_id(), text=F.col("text")), percent, width
    )
    return unnest_row(grouped.filter("component_id <=> doc_id"))


def similar_pairs(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    piece_shingles: int = SHINGLES_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and a mapping from each document to its set's representative.

    The first DataFrame has ``left_id``, ``right_id`` (the larger), ``intersection`` and ``union`` for representatives.
    The second has ``doc_id`` and ``representative``. The pair count is quadratic in the size of a near-duplicate
    cluster; ``group_near_duplicates`` avoids that cost when only the clusters are needed.
    """
    corpus, blocks = _build_blocks(docs, percent, width, piece_shingles)
    members = lookup_join(
        corpus.sets.select("doc_id", "digest").dropna().distinct(),
        corpus.classes,
        "digest",
    )
    return blocks.all_links(), members.select("doc_id", "representative")


class _Blocks:
    """Candidate sets assigned to blocks and, within each block, to chunks of bounded weight."""

    def __init__(self, sets: DataFrame, percent: int, piece_shingles: int):
        self.sets = sets
        self.percent = percent
        self.piece_shingles = piece_shingles
        weight = F.greatest("size", F.lit(MIN_WEIGHT)).alias("weight")
        assignments = sets.select(
            "doc_id", "size", weight, F.inline(F.arrays_zip("blocks", "skipped"))
        )
        assignments = assignments.withColumnRenamed("blocks", "block")
        block_stats = assignments.groupBy("block").agg(
            F.count("*").alias("n_sets"),
            self._piece_count().alias("n_pieces"),
            F.min(F.struct("skipped", "doc_id")).alias("pivot"),
        )
        # Positional filter: shingles before the first shared one count towards the union but not the intersection.
        max_overlap = F.col("size") - F.col("skipped")
        min_union = F.col("size") + F.col("pivot.skipped")
        assignments = lookup_join(
            assignments, block_stats.filter("n_sets > 1"), "block"
        )
        assignments = assignments.filter(100 * max_overlap >= percent * min_union)
        is_pivot = F.col("doc_id") == F.col("pivot.doc_id")
        self.seats = settle(
            assignments.select(
                "block", "doc_id", "weight", "n_pieces", is_pivot.alias("in_core")
            )
        )

    def spanning_links(self) -> DataFrame:
        """Return enough edges to produce the same connected components as the full edge set.

        The first pass self-joins each chunk together with its block's pivot. Sets connected to the pivot form the
        block's core and need no further comparison with each other. The second pass probes every chunk with only the
        non-core sets.
        """
        first_pass_tiles = F.when(
            F.col("in_core"), _probe_side_tiles(F.lit(0))
        ).otherwise(_build_side_tiles(F.lit(1)))
        edges = settle(self._link(self.seats, first_pass_tiles))
        oversized = self.seats.filter("n_pieces > 1").drop("in_core")
        if not oversized.isEmpty():
            core = (
                edges.filter("in_core").select("block", "doc_id", "in_core").distinct()
            )
            oversized = oversized.join(core, ["block", "doc_id"], "left").fillna(
                {"in_core": False}
            )
            probe_chunk_counts = (
                oversized.filter("NOT in_core")
                .groupBy("block")
                .agg(self._piece_count().alias("n_parties"))
            )
            oversized = lookup_join(oversized, probe_chunk_counts, "block").filter(
                "n_parties > 0"
            )
            build_tiles = _build_side_tiles(F.col("n_parties"))
            probe_tiles = _probe_side_tiles(_doc_salt("n_parties"))
            tiles = F.when(F.col("in_core"), build_tiles).otherwise(
                F.array_union(build_tiles, probe_tiles)
            )
            edges = edges.unionByName(settle(self._link(oversized, tiles)))
        return edges.select("doc_id", "linked_to")

    def all_links(self) -> DataFrame:
        """Return all matching pairs, using one tile for each pair of chunks in a block."""
        chunk = _doc_salt("n_pieces")
        percent = self.percent
        tiles = F.transform(
            _index_range(F.col("n_pieces")),
            lambda other: _tile_id(F.least(chunk, other), F.greatest(chunk, other)),
        )
        schema = "left_id bigint, right_id bigint, intersection bigint, union bigint"
        return (
            self._deal(self.seats, tiles)
            .applyInArrow(lambda tile: _find_tile_pairs(tile, percent), schema)
            .distinct()
        )

    def _link(self, assignments: DataFrame, tiles: Column) -> DataFrame:
        percent = self.percent
        return self._deal(assignments, tiles).applyInArrow(
            lambda tile: _find_tile_components(tile, percent), _LINKS_SCHEMA
        )

    def _deal(self, assignments: DataFrame, tiles: Column) -> GroupedData:
        exploded = assignments.join(
            self.sets.select("doc_id", "size", "shingles"), "doc_id"
        ).withColumn("tile", F.explode(tiles))
        return exploded.select(
            "block", "tile", "doc_id", "size", "shingles", "in_core"
        ).groupBy("block", "tile")

    def _piece_count(self) -> Column:
        return F.least(F.ceil(F.sum("weight") / self.piece_shingles), F.count("*"))


def _build_blocks(
    docs: DataFrame, percent: int, width: int, piece_shingles: int
) -> tuple[ShingledCorpus, _Blocks]:
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and a shingle has at least one word"
        )
    corpus = ShingledCorpus(docs, width)
    return corpus, _Blocks(corpus.ordered_sets(percent), percent, piece_shingles)


def _doc_salt(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _tile_id(build_chunk: Column, probe_chunk: Column) -> Column:
    return probe_chunk * F.col("n_pieces") + build_chunk


def _build_side_tiles(n_probe_chunks: Column) -> Column:
    """Return the ids of the tiles that pair a set's build chunk with each probe chunk."""
    return F.transform(
        _index_range(n_probe_chunks),
        lambda probe_chunk: _tile_id(_doc_salt("n_pieces"), probe_chunk),
    )


def _probe_side_tiles(probe_chunk: Column) -> Column:
    """Return the ids of the tiles that pair ``probe_chunk`` with each build chunk."""
    return F.transform(
        _index_range(F.col("n_pieces")),
        lambda build_chunk: _tile_id(build_chunk, probe_chunk),
    )


def _build_prefix_tree(tile: pa.Table) -> PrefixTree:
    return PrefixTree(list(tile["shingles"].to_numpy()), tile["size"].to_numpy())


def _find_tile_components(tile: pa.Table, percent: int) -> pa.Table:
    """Link each set to the minimum id of its component within the tile. Core sets start in the same component."""
    tile = tile.sort_by("doc_id")
    labels = np.arange(len(tile))
    core = np.flatnonzero(tile["in_core"].to_numpy())
    labels[core] = core[:1]
    for index, matches, _ in _build_prefix_tree(tile).matches(percent, labels):
        labels_to_merge = np.append(labels[matches], labels[index])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    columns = [
        tile["block"],
        tile["doc_id"],
        tile["doc_id"].take(labels),
        np.isin(labels, labels[core[:1]]),
    ]
    return pa.table(columns, ["block", "doc_id", "linked_to", "in_core"])


def _find_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    pairs = [np.empty((4, 0), np.int64)]
    for index, matches, overlaps in _build_prefix_tree(tile).matches(
        percent, np.arange(len(tile))
    ):
        unions = sizes[matches] + sizes[index] - overlaps
        pairs.append(
            np.array(
                [
                    doc_ids[matches],
                    np.full_like(matches, doc_ids[index]),
                    overlaps,
                    unions,
                ]
            )
        )
    return pa.table(
        list(np.concatenate(pairs, axis=1)),
        ["left_id", "right_id", "intersection", "union"],
    )
