"""Convert encoded rows to and from NumPy matrices for vectorised computation in Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_BLOCK_CELLS = 2**20


def dense_blocks(
    slots: pa.Array, encoded: pa.Array, width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Densify a batch of sparse rows into (row slice, matrix) blocks of bounded size, indexed by slot and row."""
    if not len(slots):
        return
    slot_indices = slots.flatten().fill_null(width).to_numpy().reshape(len(slots), -1)
    values = encoded.flatten().to_numpy().reshape(slot_indices.shape)
    rows_per_block = max(MAX_BLOCK_CELLS // (width + 1), 1)
    for start in range(0, len(slot_indices), rows_per_block):
        row_slice = slice(start, start + rows_per_block)
        # Unseen categories are written to an extra slot that is dropped from the output.
        matrix = np.zeros((width + 1, len(slot_indices[row_slice])))
        np.put_along_axis(matrix.T, slot_indices[row_slice], values[row_slice], axis=1)
        yield row_slice, matrix[:width]


def pack_rows(matrix: np.ndarray, starts: np.ndarray | None = None) -> pa.Array:
    """Serialise each row, or each group of rows beginning at an index in ``starts``, to a binary value.

    Spark transfers binary values faster than arrays.
    """
    bounds = (
        np.arange(len(matrix) + 1) if starts is None else np.append(starts, len(matrix))
    )
    offsets = pa.array(bounds * matrix[:1].nbytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(matrix.tobytes())]
    )


def unpack_rows(packed: pa.ChunkedArray, dtype: np.dtype | str | type) -> np.ndarray:
    """Deserialise packed rows into a single flat array."""
    parts = []
    for chunk in filter(len, packed.cast(pa.large_binary()).chunks):
        _, offsets, data = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        parts.append(data[start:end])
    return np.frombuffer(b"".join(parts), dtype)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.ravel()[indices]``, skipping bounds checks for speed. All indices must be valid."""
    return values.take(indices, mode="wrap")
