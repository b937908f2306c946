"""Convert between Arrow columns and flat NumPy buffers with row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def unpack_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of non-null strings. Row i ends at ``offsets[i + 1]``."""
    column = strings.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def extract_masked_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each row's maximal runs of bytes selected by ``mask``, in order, and the row index of each run."""
    is_run_start = mask.copy()
    is_run_start[1:] &= ~mask[:-1]
    row_starts = offsets[offsets < len(data)]
    is_run_start[row_starts] = mask[row_starts]
    selected = data[mask]
    row_indices = np.repeat(
        np.arange(len(offsets) - 1), count_marked_per_row(is_run_start, offsets)
    )
    return (
        pack_binary_array(
            selected, np.append(np.flatnonzero(is_run_start[mask]), len(selected))
        ),
        row_indices,
    )


def count_marked_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the bytes selected by ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def portions(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = unpack_strings(batch[column])[1]
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop
