"""Build per-document word shingle sets, globally ordered by ascending document frequency.

Each shingle is a 56-bit hash. Its sort key stores the approximate document frequency in the top byte. Shingles unique
to one document cannot produce a match, so they only contribute to the set size. Most documents consist almost entirely
of unique shingles and are filtered out at this stage.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txnscore.llm.arrays import ngram_hashes, find_runs, sorted_distinct, split_words
from txnscore.llm.buckets import (
    PACKED_SCHEMA,
    bucket_count,
    bucket_by_hash,
    bucket_by_id,
    pack,
    unpack,
)
from txnscore.llm.documents import limit_arrow_batch_size, document_id, settle
from txnscore.llm.hash_table import ABSENT, HashTable
from txnscore.session import share

SHINGLE_BITS = 56

# A shingle is hot if its document frequency reaches HOT_MIN_DOC_FREQ, counting only batches where it reaches
# HOT_MIN_BATCH_DOC_FREQ. Postings for the hottest shingles are spread across all buckets to avoid skew. Postings for
# any other shingle go to a single bucket. The result is the same either way.
HOT_MIN_BATCH_DOC_FREQ = 4
HOT_MIN_DOC_FREQ = 1_000
MAX_HOT_SHINGLES = 1 << 18

_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("doc_id", "text_hash", "size", "shingle", "n_holders")
    }
    | {"digest": pa.binary()}
)
_ORDERED_SETS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "size": pa.int64()}
    | {name: pa.list_(pa.int64()) for name in ("shingles", "blocks", "skipped")}
)


class ShingledCorpus:
    """Statistics for each document's set of ``width``-word shingles, computed in a single pass.

    - ``sets``: the set's ``size`` and ``digest`` per ``doc_id`` and ``text_hash``. The digest is null if the set is
      empty, or if the ID is null or maps to multiple distinct sets. These rows are excluded from matching.
    - ``classes``: the ``size`` and minimum document ID (``representative``) per ``digest``.
    """

    def __init__(self, docs: DataFrame, width: int):
        limit_arrow_batch_size(docs.sparkSession)
        self.width = width
        self.texts = docs.select(document_id(), "text")
        hashed_df = self.texts.withColumn("text_hash", F.xxhash64("text"))
        self.survey = settle(
            hashed_df.mapInArrow(
                partial(_compute_shingle_stats, width=width),
                from_arrow_schema(_SHINGLE_STATS_SCHEMA),
            )
        )

        doc_stats_df = self.survey.where("shingle IS NULL").select(
            "doc_id", "text_hash", "size", "digest"
        )
        id_status_df = doc_stats_df.groupBy("doc_id").agg(
            (F.min(F.xxhash64("digest")) == F.max(F.xxhash64("digest"))).alias(
                "is_clear"
            )
        )
        digest = F.when(F.col("is_clear") & (F.col("size") > 0), F.col("digest"))
        self.sets = settle(
            doc_stats_df.distinct()
            .join(id_status_df, "doc_id", "left")
            .withColumn("digest", digest)
            .drop("is_clear")
        )
        valid_df = self.sets.where("digest IS NOT NULL")
        self.classes = valid_df.groupBy("digest", "size").agg(
            F.min("doc_id").alias("representative")
        )

    def ordered_sets(self, threshold_percent: int) -> DataFrame:
        """Return representatives with enough shared shingles to potentially reach ``threshold_percent`` similarity.

        ``shingles`` holds the sort keys of the shared shingles. Any two sets that meet the threshold share a shingle in
        their prefixes. That shingle's minimum document ID is the blocking key, so their ``blocks`` overlap. For each
        block, ``skipped`` is the number of shingles in the set that precede the first one mapped to that block.
        """
        n_buckets = bucket_count(self.survey.agg(F.sum("size")).first()[0] or 0)
        hot = share(self.texts.sparkSession, _HotShingles(self.survey))
        postings_df = self.texts.mapInArrow(
            partial(_emit_postings, width=self.width, hot=hot, n_buckets=n_buckets),
            PACKED_SCHEMA,
        )
        shared_df = postings_df.groupBy("bucket").applyInArrow(
            lambda postings: _find_shared_shingles(postings, hot.value, n_buckets),
            PACKED_SCHEMA,
        )
        sizes_df = self.classes.select("representative", "size").mapInArrow(
            partial(_emit_set_sizes, n_buckets=n_buckets), PACKED_SCHEMA
        )
        cogrouped = shared_df.groupBy("bucket").cogroup(sizes_df.groupBy("bucket"))
        schema = from_arrow_schema(_ORDERED_SETS_SCHEMA)
        return settle(
            cogrouped.applyInArrow(
                lambda postings, set_sizes: _build_ordered_sets(
                    postings, set_sizes, threshold_percent
                ),
                schema,
            )
        )


class _HotShingles:
    """Lookup of document frequency and minimum document ID for up to ``MAX_HOT_SHINGLES`` hot shingles."""

    def __init__(self, stats_df: DataFrame):
        totals = stats_df.where("shingle IS NOT NULL").groupBy("shingle")
        totals = totals.agg(
            F.sum("n_holders").alias("n_holders"), F.min("doc_id").alias("first_holder")
        )
        hot_df = totals.where(F.col("n_holders") >= HOT_MIN_DOC_FREQ).orderBy(
            F.desc("n_holders"), "shingle"
        )
        hot_table = hot_df.limit(MAX_HOT_SHINGLES).toArrow()
        self.numbers = HashTable(
            hot_table["shingle"].to_numpy(), np.arange(len(hot_table))
        )
        self.n_holders = hot_table["n_holders"].to_numpy()
        self.first_holder = hot_table["first_holder"].to_numpy()


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A text shorter than ``width`` words forms a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, width)
    ngrams_by_doc = (
        (
            ngrams[start : end - width + 1]
            if end - start >= width
            else ngram_hashes(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(words.bounds.tolist())
    )
    return [
        sorted_distinct(doc_ngrams >> (64 - SHINGLE_BITS)).view(np.int64)
        for doc_ngrams in ngrams_by_doc
    ]


def _flatten(
    shingle_sets: list[np.ndarray], doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(shingle_sets), np.repeat(
        doc_ids, [len(shingle_set) for shingle_set in shingle_sets]
    )


def _count_doc_frequencies(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, inverse indices, document frequencies and minimum document IDs."""
    order = np.argsort(shingles)
    starts, doc_freqs = find_runs(shingles[order])
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(starts)), doc_freqs)
    return (
        shingles[order[starts]],
        inverse,
        doc_freqs,
        np.minimum.reduceat(doc_ids[order], starts),
    )


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text, plus one per shingle found in at least ``HOT_MIN_BATCH_DOC_FREQ`` texts of a batch."""

    def make_batch(**columns) -> pa.RecordBatch:
        return pa.record_batch(
            dict.fromkeys(_SHINGLE_STATS_SCHEMA.names, [None] * len(columns["doc_id"]))
            | columns,
            _SHINGLE_STATS_SCHEMA,
        )

    for batch in batches:
        shingle_sets = _shingle_sets(batch["text"], width)
        digests = [
            hashlib.sha256(shingle_set).digest()[:16] for shingle_set in shingle_sets
        ]
        yield make_batch(
            doc_id=batch["doc_id"],
            text_hash=batch["text_hash"],
            size=[*map(len, shingle_sets)],
            digest=digests,
        )
        shingles, _, doc_freqs, min_doc_ids = _count_doc_frequencies(
            *_flatten(shingle_sets, batch["doc_id"].fill_null(0).to_numpy())
        )
        is_frequent = doc_freqs >= HOT_MIN_BATCH_DOC_FREQ
        yield make_batch(
            doc_id=min_doc_ids[is_frequent],
            shingle=shingles[is_frequent],
            n_holders=doc_freqs[is_frequent],
        )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, hot: Broadcast, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit (shingle, document ID) postings bucketed by shingle, or by document ID for hot shingles."""
    for batch in batches:
        valid_rows = batch.filter(batch["doc_id"].is_valid())
        if len(valid_rows):
            doc_ids, first_indices = np.unique(
                valid_rows["doc_id"].to_numpy(), return_index=True
            )
            shingles, posting_doc_ids = _flatten(
                _shingle_sets(valid_rows["text"].take(first_indices), width), doc_ids
            )
            buckets = bucket_by_hash(shingles, n_buckets)
            is_hot = hot.value.numbers.get(shingles) != ABSENT
            buckets[is_hot] = bucket_by_id(posting_doc_ids[is_hot], n_buckets)
            yield pack(buckets, shingles, posting_doc_ids)


def _find_shared_shingles(
    postings: pa.Table, hot: _HotShingles, n_buckets: int
) -> pa.Table:
    """Rebucket postings of shared shingles by document, with each shingle's sort key and minimum document ID."""
    shingles, doc_ids = unpack(postings, 2)
    distinct_shingles, inverse, doc_freqs, min_doc_ids = _count_doc_frequencies(
        shingles, doc_ids
    )
    hot_indices = hot.numbers.get(distinct_shingles)
    is_hot = hot_indices != ABSENT
    doc_freqs[is_hot], min_doc_ids[is_hot] = (
        hot.n_holders[hot_indices[is_hot]],
        hot.first_holder[hot_indices[is_hot]],
    )
    is_shared = doc_freqs[inverse] > 1
    doc_ids = doc_ids[is_shared]
    inverse = inverse[is_shared]
    sort_keys = (
        (2 * np.log2(doc_freqs[inverse])).astype(np.int64) << SHINGLE_BITS
    ) + distinct_shingles[inverse]
    return pa.table(
        pack(bucket_by_id(doc_ids, n_buckets), doc_ids, sort_keys, min_doc_ids[inverse])
    )


def _emit_set_sizes(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["representative"].to_numpy()
        yield pack(bucket_by_id(doc_ids, n_buckets), doc_ids, batch["size"].to_numpy())


def _build_ordered_sets(
    postings: pa.Table, set_sizes: pa.Table, threshold_percent: int
) -> pa.Table:
    """Sort the shared shingles of each representative in a bucket and derive blocking keys from its prefix."""
    posting_doc_ids, sort_keys, min_doc_ids = unpack(postings, 3)
    doc_ids, sizes = unpack(set_sizes, 2)
    order = np.argsort(posting_doc_ids)
    starts, ends = (
        np.searchsorted(posting_doc_ids, doc_ids, side, order)
        for side in ("left", "right")
    )
    min_overlaps = -(-threshold_percent * sizes // 100)
    records = []
    for doc_index in np.flatnonzero(ends - starts >= min_overlaps):
        posting_indices = order[starts[doc_index] : ends[doc_index]]
        shingles, first_indices = np.unique(
            sort_keys[posting_indices], return_index=True
        )
        prefix = posting_indices[
            first_indices[: max(0, len(shingles) - min_overlaps[doc_index] + 1)]
        ]
        blocks, prefix_positions = np.unique(min_doc_ids[prefix], return_index=True)
        values = (
            doc_ids[doc_index],
            sizes[doc_index],
            shingles,
            blocks,
            prefix_positions + sizes[doc_index] - len(shingles),
        )
        records.append(dict(zip(_ORDERED_SETS_SCHEMA.names, values)))
    return pa.Table.from_pylist(records, _ORDERED_SETS_SCHEMA)
