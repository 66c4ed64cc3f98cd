"""A sharded count-min sketch that scales with its input and is never collected to the driver.

A fixed-size sketch saturates on a large corpus until every key looks like a duplicate. This one uses as many fixed-size
shards as the key count requires. Each batch of keys is sketched map-side, the partial sketches are merged per shard,
and queries are shuffled to the shard that holds their key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrays import mix64
from txnscore.llm.buckets import PACKED_SCHEMA, bucket_count, pack, unpack

DEPTH = 3
KEYS_PER_SHARD = 1 << 17


class CountMinSketch:
    """Approximate counts of the 64-bit hashes in the column ``key``. Counts are never underestimated.

    ``n_keys`` is the approximate row count. With ``counters_per_key`` counters in each of the sketch's rows, a key
    that occurs once is overestimated with a probability below ``counters_per_key ** -DEPTH``.
    """

    def __init__(
        self, df: DataFrame, key: str, n_keys: int, counters_per_key: float = 8
    ):
        self.key = key
        self.n_shards = n_shards = bucket_count(n_keys, KEYS_PER_SHARD)
        self.width = width = int(counters_per_key * (n_keys // n_shards + 1)) + 1

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch[key].to_numpy()
                indices, counts = np.unique(
                    keys % n_shards * (DEPTH * width) + _counter_indices(keys, width),
                    return_counts=True,
                )
                yield pack(*np.divmod(indices, DEPTH * width), counts)

        self.partial_sketches = df.select(key).mapInArrow(sketch_batches, PACKED_SCHEMA)

    def at_least(self, df: DataFrame, min_count: int) -> DataFrame:
        """Filter to rows whose key has an estimated count of at least ``min_count`` in the merged sketch."""
        key, width = self.key, self.width

        def query_shard(partial_sketches: pa.Table, queries: pa.Table) -> pa.Table:
            indices, counts = unpack(partial_sketches, 2)
            merged = np.bincount(indices, counts, DEPTH * width)
            estimates = merged[_counter_indices(queries[key].to_numpy(), width)].min(
                axis=0
            )
            return queries.filter(estimates >= min_count).drop_columns("bucket")

        queries = df.withColumn("bucket", F.pmod(key, F.lit(self.n_shards))).groupBy(
            "bucket"
        )
        return (
            self.partial_sketches.groupBy("bucket")
            .cogroup(queries)
            .applyInArrow(query_shard, df.schema)
        )


def _counter_indices(keys: np.ndarray, width: int) -> np.ndarray:
    """Return each key's counter indices within a shard, with shape ``(DEPTH, len(keys))``."""
    return np.array(
        [row * width + mix64(keys ^ row).view(np.int64) % width for row in range(DEPTH)]
    )
