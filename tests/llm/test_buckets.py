"""Tests for packing and unpacking bucketed entries, from a single bucket to nearly one bucket per entry."""

import numpy as np
import pyarrow as pa
import pytest

from txnscore.llm.buckets import bucket_by_hash, pack, unpack


def sorted_entries(columns: list[np.ndarray]) -> list[tuple]:
    return sorted(zip(*(column.tolist() for column in columns)))


@pytest.mark.parametrize("n_buckets", [1, 256, 1 << 24])
@pytest.mark.parametrize("n_columns", [1, 3])
def test_entries_round_trip_in_their_hash_bucket(n_buckets, n_columns):
    columns = list(
        np.random.default_rng(n_buckets).integers(-(2**63), 2**63, (n_columns, 2_000))
    )
    batches = [
        [column[span] for column in columns]
        for span in (slice(0, 700), slice(0, 0), slice(700, None))
    ]
    packed = pa.Table.from_batches(
        [pack(bucket_by_hash(batch[0], n_buckets), *batch) for batch in batches]
    )
    packed.validate(full=True)
    assert sorted_entries(unpack(packed, n_columns)) == sorted_entries(columns)
    for index, bucket in enumerate(packed["bucket"].to_pylist()):
        keys = unpack(packed.slice(index, 1), n_columns)[0]
        assert set(bucket_by_hash(keys, n_buckets).tolist()) == {bucket}


def test_pack_uses_byte_stream_split_layout():
    packed = pack(np.array([7, 7]), np.array([0x0201, 0x0403]))
    assert packed.to_pylist() == [
        {"bucket": 7, "entries": bytes([1, 3, 2, 4]) + bytes(12)}
    ]


def test_empty_table_unpacks_to_empty_columns():
    empty_batch = pack(*np.empty((3, 0), np.int64))
    for batches in ([], [empty_batch]):
        assert [
            len(column)
            for column in unpack(pa.Table.from_batches(batches, empty_batch.schema), 2)
        ] == [0, 0]
