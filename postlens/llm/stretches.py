"""Split texts into segments so that identical byte windows map to the same bucket.

A window's bucket is its minimizer: the minimum hash of the shorter substrings (anchors) it contains.
This depends only on the window's bytes, and adjacent windows usually share it. A segment is the text
covered by a run of consecutive windows with the same bucket, so each window is in exactly one segment.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from postlens.llm.buffers import portions, concat_ranges, unpack_strings
from postlens.llm.prefix_free import rolling_hashes

DigestFn = Callable[[memoryview], int]

SEGMENT_COLUMNS = "start int, size int, bucket bigint, digest bigint, may_echo boolean"
_CHUNK_BYTES = 8 << 20
# Blocks of this many windows fit in the CPU cache and bound memory use regardless of text length.
_BLOCK_WINDOWS = 1 << 16
_MAX_WINDOWS = 1024


def split_into_segments(
    batches: Iterator[pa.RecordBatch],
    window: int,
    anchor: int,
    digest: DigestFn = xxhash.xxh3_64_intdigest,
) -> Iterator[pa.RecordBatch]:
    """Replace the binary ``content`` column with ``SEGMENT_COLUMNS``, emitting one row per segment.

    ``digest`` is a hash of the segment. ``may_echo`` is true if the segment's anchor occurs in it more
    than once, which is a necessary condition for the segment to contain duplicate windows.
    """
    for batch in portions(batches, "content", _CHUNK_BYTES):
        data, offsets = unpack_strings(batch["content"])
        block_starts = range(0, len(data) - window + 1, _BLOCK_WINDOWS)
        if not block_starts:
            continue
        blocks = (
            _segment_block(data, offsets, block_start, window, anchor)
            for block_start in block_starts
        )
        starts, sizes, buckets, has_repeated_anchor = map(np.concatenate, zip(*blocks))
        content, row_ids = data.data, np.searchsorted(offsets, starts, "right") - 1
        spans = zip(starts.tolist(), (starts + sizes).tolist())
        digests = np.array(
            [digest(content[start:end]) for start, end in spans], np.uint64
        )
        passthrough = batch.drop_columns("content").take(row_ids)
        yield pa.record_batch(
            {
                **dict(zip(passthrough.column_names, passthrough.columns)),
                "start": (starts - offsets[row_ids]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "bucket": buckets.view(np.int64),
                "digest": digests.view(np.int64),
                "may_echo": has_repeated_anchor,
            }
        )


def _segment_block(
    data: np.ndarray, offsets: np.ndarray, block_start: int, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the start, size, bucket and ``may_echo`` flag of each segment in the block at ``block_start``."""
    block = data[block_start : block_start + _BLOCK_WINDOWS + window - 1]
    hashes = rolling_hashes(block, anchor)
    buckets = _sliding_minima(hashes, window - anchor + 1)
    local_offsets = (
        offsets[
            slice(*np.searchsorted(offsets, [block_start, block_start + len(block)]))
        ]
        - block_start
    )
    is_boundary = np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])
    is_boundary[
        np.concatenate([local_offsets, local_offsets - window + 1]).clip(
            0, len(buckets)
        )
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    in_one_text = (
        block_start + starts + window
        <= offsets[np.searchsorted(offsets, block_start + starts, "right")]
    )
    segments_per_run = -(-counts // _MAX_WINDOWS) * in_one_text
    shifts = concat_ranges(0, segments_per_run) * _MAX_WINDOWS
    starts = np.repeat(starts, segments_per_run) + shifts
    counts = np.repeat(counts, segments_per_run) - shifts
    sizes = np.minimum(counts, _MAX_WINDOWS) + window - 1
    has_repeated_anchor = (
        _count_occurrences(hashes, buckets[starts], starts, starts + sizes - anchor + 1)
        > 1
    )
    return block_start + starts, sizes, buckets[starts], has_repeated_anchor


def _count_occurrences(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Count each target's occurrences in ``values[start:stop]``. Targets are usually among the smallest values."""
    positions = np.flatnonzero(values <= targets.max(initial=0))
    ranks = np.unique(
        np.concatenate([targets, values[positions]]), return_inverse=True
    )[1] * (len(values) + 1)
    sorted_keys = np.sort(ranks[len(targets) :] + positions)
    base_keys = ranks[: len(targets)]
    return np.searchsorted(sorted_keys, base_keys + stops) - np.searchsorted(
        sorted_keys, base_keys + starts
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
