"""Skew-tolerant deduplication for batch and streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, key: str, state_ttl: str | None = None) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame.

    By default, streaming state retains every key indefinitely. With ``state_ttl``, such as ``"30 days"``, a key expires
    that long after it is processed, which bounds the state. No rows are lost, but a duplicate arriving later is emitted.
    """
    if not df.isStreaming:
        return df.dropDuplicates([key])
    # Unlike in batch, Spark does no map-side deduplication for streams, so a burst of retries would all hit one task.
    batch_deduped_df = deduplicate_within_batches(df, key)
    if state_ttl is None:
        return batch_deduped_df.dropDuplicates([key])
    watermarked_df = batch_deduped_df.withColumn(
        "_seen_at", F.current_timestamp()
    ).withWatermark("_seen_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark([key]).drop("_seen_at")


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key within each Arrow batch."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)
