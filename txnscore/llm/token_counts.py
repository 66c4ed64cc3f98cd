"""Count tokens per document, shuffling only the counts of distinct pre-tokens rather than document text.

A text's token count is the sum of its pre-tokens' encoded lengths. Lengths are looked up in two tiers: a broadcast hash
table for frequent pre-tokens, and a per-worker cache for the rest. Pre-tokens missing from both are encoded on demand,
so the tiers affect only performance, never the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrays import hash_slices, text_bytes
from txnscore.llm.bpe import Tokenizer
from txnscore.llm.documents import (
    with_arrow_columns,
    limit_arrow_batch_size,
    text_or_empty,
)
from txnscore.llm.hash_table import ABSENT, HashTable
from txnscore.llm.pre_tokens import PreTokens
from txnscore.session import share

MAX_CACHED_CHARS = 32


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    table_size: int = 80_000,
    cache_size: int = 300_000,
    sample_documents: int | None = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the number of token IDs ``bpe.encode`` produces for the full text.

    ``table_size`` limits the entries in the broadcast table, and ``cache_size`` limits those in each worker's cache.
    Pre-token frequencies are computed from all documents, or from a sample of about ``sample_documents`` if set. None
    of these three parameters affects the counts.

    Null or empty text has zero bytes and tokens. Duplicate rows are counted separately.
    """
    spark = docs.sparkSession
    length_cache = share(spark, _TokenLengthCache(tokenizer, cache_size))
    length_table = share(
        spark, _build_length_table(docs, length_cache, table_size, sample_documents)
    )

    def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
        pre_tokens = length_cache.value.tokenizer.pre_tokenizer.split(texts)
        lengths = length_table.value.get(_hash_pre_tokens(pre_tokens.distinct))
        is_miss = lengths == ABSENT
        lengths[is_miss] = length_cache.value.get(pre_tokens.distinct.filter(is_miss))
        return [pa.array(pre_tokens.add_up(lengths), pa.int64())]

    with_bytes_df = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    return with_arrow_columns(
        with_bytes_df, count_batch_tokens, "n_tokens bigint", "text"
    )


class _TokenLengthCache:
    """Per-worker cache of encoded pre-token lengths, populated on a miss and cleared when full."""

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        self.tokenizer = tokenizer
        self.capacity = capacity
        self.known: dict[str, int] = {}

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        keys = pre_tokens.to_numpy(zero_copy_only=False)
        lengths = np.array([self.known.get(key, ABSENT) for key in keys], np.int32)
        is_miss = lengths == ABSENT
        lengths[is_miss] = self.tokenizer.encode_pre_tokens(
            pre_tokens.filter(is_miss)
        ).value_lengths()
        new_entries = [
            entry
            for entry in zip(keys[is_miss], lengths[is_miss].tolist())
            if len(entry[0]) <= MAX_CACHED_CHARS
        ]
        if len(self.known) + len(new_entries) > self.capacity:
            self.known.clear()
        self.known.update(new_entries[: self.capacity])
        return lengths


def _build_length_table(
    docs: DataFrame,
    length_cache: Broadcast,
    table_size: int,
    sample_documents: int | None,
) -> HashTable:
    """Build a lookup table of encoded lengths for the most frequent pre-tokens, using map-side partial counts.

    Pre-tokens are encoded before ranking so that the sort moves only numeric columns, regardless of pre-token length.
    """

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pre_tokens = length_cache.value.tokenizer.pre_tokenizer.split(batch["text"])
            yield pa.record_batch(
                {"pre_token": pre_tokens.distinct, "n": _count_occurrences(pre_tokens)}
            )

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _hash_pre_tokens(batch["pre_token"]).view(np.int64)
            yield pa.record_batch(
                {
                    "key": keys,
                    "length": length_cache.value.get(batch["pre_token"]),
                    "n": batch["n"],
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select("text")
    if sample_documents is not None:
        texts_df = texts_df.sample(
            min(1.0, sample_documents / max(1, docs.count())), seed=0
        )
    counts_df = (
        texts_df.mapInArrow(count_pre_tokens, "pre_token string, n bigint")
        .groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
    )
    ranked_df = counts_df.mapInArrow(
        compute_lengths, "key bigint, length int, n bigint"
    ).orderBy(F.desc("n"), "key")
    entries = ranked_df.limit(table_size).toArrow()
    return HashTable(entries["key"].to_numpy(), entries["length"].to_numpy())


def _count_occurrences(pre_tokens: PreTokens) -> np.ndarray:
    """Count the occurrences of each distinct pre-token in a batch."""
    segment_counts = np.bincount(
        pre_tokens.segments_of_texts.values.to_numpy(),
        minlength=len(pre_tokens.of_segments),
    )
    weights = np.repeat(
        segment_counts, np.diff(pre_tokens.of_segments.offsets.to_numpy())
    )
    return np.bincount(
        pre_tokens.of_segments.values.to_numpy(), weights, len(pre_tokens.distinct)
    ).astype(np.int64)


def _hash_pre_tokens(pre_tokens: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(pre_tokens)
    return hash_slices(data, offsets[:-1], np.diff(offsets))
