"""Hash bucketing and binary packing to shuffle per-word numeric entries without the overhead of a Spark row per entry.

Each task packs its entries for a bucket into a single row. Spark groups the rows by bucket, and the bucket count is
chosen so that each bucket fits in a worker's memory.

Larger corpora have more buckets and fewer entries per row, possibly just one. Rows of equal length are therefore
packed and unpacked in vectorized batches to avoid per-row Python overhead.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnscore.llm.arrays import mix64, counts_to_offsets, find_runs, text_bytes

PACKED_SCHEMA = "bucket bigint, entries binary"
ENTRIES_PER_BUCKET = 1 << 20


def bucket_count(n_entries: int, entries_per_bucket: int = ENTRIES_PER_BUCKET) -> int:
    """Return the bucket count, a multiple of 256 so that keys in a bucket share their low byte and compress better."""
    return 256 * max(1, math.ceil(n_entries / (256 * entries_per_bucket)))


def bucket_by_hash(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign uniformly distributed hashes to buckets. The narrow dtype lets ``pack`` use a radix sort."""
    return (hashes.view(np.uint64) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets - 1)
    )


def bucket_by_id(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign ids to buckets, hashing them first so that patterns in the ids do not cause skew."""
    return bucket_by_hash(mix64(ids), n_buckets)


def pack(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack columns of 64-bit values into one ``PACKED_SCHEMA`` row per bucket.

    Values are stored as byte planes: all first bytes, then all second bytes, and so on. Low-entropy bytes then form
    long runs, which shuffle compression encodes efficiently.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    starts, lengths = find_runs(buckets[bucket_order])
    length_order = np.argsort(lengths, kind="stable")
    starts = starts[length_order]
    lengths = lengths[length_order]
    entries = np.column_stack([column.view(np.int64) for column in columns]).view(
        np.uint8
    )
    byte_planes = []
    for run_start, n_rows in zip(*find_runs(lengths)):
        entry_idx = bucket_order[
            starts[run_start : run_start + n_rows, None] + np.arange(lengths[run_start])
        ]
        byte_planes.append(entries.take(entry_idx, axis=0).swapaxes(1, 2).tobytes())
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths) * entries.shape[1]),
        pa.py_buffer(b"".join(byte_planes)),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"bucket": buckets[bucket_order[starts]].astype(np.int64), "entries": payloads}
    )


def unpack(table: pa.Table, n_columns: int) -> list[np.ndarray]:
    """Unpack ``PACKED_SCHEMA`` rows into one array per column. Entry order is not preserved."""
    payloads = table["entries"].take(
        pc.sort_indices(pc.binary_length(table["entries"]))
    )
    data, offsets = text_bytes(payloads.combine_chunks())
    bounds = offsets // (8 * n_columns)
    value_bytes = np.empty((n_columns, bounds[-1], 8), np.uint8)
    for run_start, n_rows in zip(*find_runs(np.diff(offsets))):
        byte_planes = data[offsets[run_start] : offsets[run_start + n_rows]].reshape(
            n_rows, n_columns, 8, -1
        )
        value_bytes[:, bounds[run_start] : bounds[run_start + n_rows]] = (
            byte_planes.transpose(1, 0, 3, 2).reshape(n_columns, -1, 8)
        )
    return list(value_bytes.view(np.int64)[:, :, 0])
