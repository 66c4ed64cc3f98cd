"""Substring deduplication: remove passages that already occur in an earlier document.

Nearly all word windows in a corpus are unique, and grouping all of them would shuffle several times the corpus size.
Instead, the first pass computes an upper bound on each window's count with a count-min sketch, and the second pass
groups only the candidate duplicates.

Each window is keyed in the sketch by its *anchor* (minimizer), the minimum hash of its shorter word n-grams. Identical
windows have identical anchors, so there are no false negatives. Adjacent windows usually share an anchor too, and each
such run is counted once, which makes the sketch about 15 times smaller.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrays import (
    expand_counts,
    ngram_hashes,
    mix64,
    find_runs,
    sliding_min,
    split_words,
)
from txnscore.llm.buckets import (
    PACKED_SCHEMA,
    bucket_count,
    bucket_by_hash,
    bucket_by_id,
    pack,
    unpack,
)
from txnscore.llm.count_min import CountMinSketch
from txnscore.llm.documents import (
    with_arrow_columns,
    limit_arrow_batch_size,
    document_id,
    settle,
    unnest_row,
    nest_row,
)

_RUNS_SCHEMA = (
    "doc_id bigint, anchor bigint, first int, n_windows int, repeats_in_batch boolean"
)
_SPANS_SCHEMA = "doc_id bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, counters_per_key: float = 8
) -> DataFrame:
    """Remove all words covered by a ``window``-word sequence that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word positions, end exclusive) and ``kept_text`` (the
    remaining words joined by single spaces). Words are compared without normalisation, and windows are matched against
    the original input. A smaller ``counters_per_key`` sends more candidates to the second pass but does not affect the
    result.

    Null text is treated as empty. Duplicates within a document, or between rows with the same ``doc_id``, are retained.
    Rows that share a ``doc_id`` have the same positions removed. Rows with a null ID are excluded from matching.
    """
    spans_df = find_repeated_spans(docs, window, counters_per_key)
    # Shuffle hash joins avoid sorting the texts or broadcasting a table that grows with the corpus.
    joined_df = nest_row(docs, doc_id=document_id()).join(
        spans_df.hint("shuffle_hash"), "doc_id", "left"
    )
    joined_df = joined_df.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    deduplicated_df = with_arrow_columns(
        joined_df,
        _remove_spans,
        "n_words bigint, n_removed bigint, kept_text string",
        "row.text",
        "removed_spans",
    )
    return unnest_row(
        deduplicated_df,
        **{
            name: F.col(name)
            for name in ("n_words", "n_removed", "removed_spans", "kept_text")
        }
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 50, counters_per_key: float = 8
) -> DataFrame:
    """Return ``doc_id`` and ``removed_spans`` for the documents that ``remove_repeated_passages`` shortens."""
    if window < 1:
        raise ValueError("A window has at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(document_id(), "text").filter("doc_id IS NOT NULL")
    runs_df = settle(
        texts_df.mapInArrow(partial(_emit_window_runs, window=window), _RUNS_SCHEMA)
    )

    # A very common passage (e.g. in a third of all documents) repeats within every batch, so it cannot skew a shard.
    sketch = CountMinSketch(runs_df, "anchor", runs_df.count(), counters_per_key)
    candidate_runs_df = runs_df.filter("repeats_in_batch").unionByName(
        sketch.at_least(runs_df.filter("NOT repeats_in_batch"), 2)
    )
    candidates_df = settle(
        candidate_runs_df.groupBy("doc_id").agg(
            F.collect_list(F.struct("first", "n_windows")).alias("runs"),
            F.sum("n_windows").alias("n_windows"),
        )
    )

    n_buckets = bucket_count(candidates_df.agg(F.sum("n_windows")).first()[0] or 0)
    # A window's bucket depends on its batch, so sort to keep batches deterministic across task retries.
    texts_df = texts_df.join(
        candidates_df.drop("n_windows").hint("shuffle_hash"), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    windows_df = texts_df.mapInArrow(
        partial(_emit_candidate_windows, window=window, n_buckets=n_buckets),
        PACKED_SCHEMA,
    )
    duplicates_df = windows_df.groupBy("bucket").applyInArrow(
        lambda rows: _find_duplicate_windows(rows, n_buckets), PACKED_SCHEMA
    )
    return settle(
        duplicates_df.groupBy("bucket").applyInArrow(
            lambda rows: _merge_windows_into_spans(rows, window), _SPANS_SCHEMA
        )
    )


def _emit_window_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor within a document."""
    anchor_width = max(1, 2 * window // 5)
    for batch in batches:
        words = split_words(batch["text"])
        row_indices, positions = expand_counts(
            np.maximum(np.diff(words.bounds) - window + 1, 0)
        )
        anchors = sliding_min(
            ngram_hashes(words.hashes(), anchor_width), window - anchor_width + 1
        )
        anchors = anchors[words.bounds[row_indices] + positions]
        starts, lengths = find_runs(row_indices, anchors)
        _, inverse, counts = np.unique(
            anchors[starts], return_inverse=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices[starts]),
                "anchor": mix64(anchors[starts]).view(np.int64),
                "first": positions[starts].astype(np.int32),
                "n_windows": lengths.astype(np.int32),
                "repeats_in_batch": counts[inverse] > 1,
            }
        )


def _emit_candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit every window in the candidate runs, bucketed by its 96-bit hash.

    A window that occurs in an earlier document of the same batch is a known duplicate, so it is flagged and bucketed by
    document ID instead. To limit skew, a window's hash bucket thus receives it from only one document per batch.
    """
    for batch in batches:
        words = split_words(batch["text"])
        runs = batch["runs"].flatten()
        run_indices, run_offsets = expand_counts(runs.field("n_windows").to_numpy())
        row_indices = batch["runs"].value_parent_indices().to_numpy()[run_indices]
        positions = runs.field("first").to_numpy()[run_indices] + run_offsets
        word_hashes = words.hashes()
        word_offsets = words.bounds[row_indices] + positions
        hash_high = ngram_hashes(word_hashes, window)[word_offsets]
        hash_low = ngram_hashes(mix64(word_hashes), window)[word_offsets] >> 32
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        is_duplicate = _has_earlier_document(hash_high, hash_low, doc_ids)
        buckets = np.where(
            is_duplicate,
            bucket_by_id(doc_ids, n_buckets),
            bucket_by_hash(hash_high, n_buckets),
        )
        yield pack(
            buckets,
            hash_high * ~is_duplicate,
            hash_low * ~is_duplicate,
            doc_ids,
            positions,
            is_duplicate.astype(np.int64),
        )


def _find_duplicate_windows(candidates: pa.Table, n_buckets: int) -> pa.Table:
    """Find the windows in a bucket that occur in an earlier document and rebucket them by their own document ID."""
    hash_high, hash_low, doc_ids, positions, duplicate_flags = unpack(candidates, 5)
    is_duplicate = duplicate_flags.astype(bool)
    needs_check = ~is_duplicate
    is_duplicate[needs_check] = _has_earlier_document(
        hash_high[needs_check], hash_low[needs_check], doc_ids[needs_check]
    )
    return pa.table(
        pack(
            bucket_by_id(doc_ids[is_duplicate], n_buckets),
            doc_ids[is_duplicate],
            positions[is_duplicate],
        )
    )


def _has_earlier_document(
    hash_high: np.ndarray, hash_low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    order = np.lexsort((hash_low, hash_high))
    starts, lengths = find_runs(hash_high[order], hash_low[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(np.minimum.reduceat(doc_ids[order], starts), lengths)
    return min_doc_ids < doc_ids


def _merge_windows_into_spans(duplicates: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    doc_ids, positions = unpack(duplicates, 2)
    order = np.lexsort((positions, doc_ids))
    doc_ids = doc_ids[order]
    positions = positions[order]
    starts, lengths = find_runs(
        doc_ids, np.cumsum(np.diff(positions, prepend=0) > window)
    )
    spans = pa.StructArray.from_arrays(
        [positions[starts], positions[starts + lengths - 1] + window], ["start", "end"]
    )
    doc_offsets, _ = find_runs(doc_ids[starts])
    spans_by_doc = pa.ListArray.from_arrays(np.append(doc_offsets, len(spans)), spans)
    return pa.table(
        {"doc_id": doc_ids[starts[doc_offsets]], "removed_spans": spans_by_doc}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    n_words = []
    n_removed = []
    deduplicated_texts = []
    for text, doc_spans in zip(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), spans.to_pylist()
    ):
        words = text.split()
        n_words.append(len(words))
        for span in reversed(doc_spans):
            del words[span["start"] : span["end"]]
        n_removed.append(n_words[-1] - len(words))
        deduplicated_texts.append(b" ".join(words))
    return [
        pa.array(n_words, pa.int64()),
        pa.array(n_removed, pa.int64()),
        pa.array(deduplicated_texts, pa.string()),
    ]
