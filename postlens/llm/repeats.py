"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

A single suffix array over the whole corpus would shuffle every byte many times. Instead, suffixes are first
bucketed by their leading window (see ``stretches``), which shuffles only hashes. A bucket whose anchor
occurs only once cannot contain a duplicate and is skipped. The remaining text is highly repetitive. Its
buckets are grouped into shards, each shard's suffixes are sorted (see ``prefix_free``), and a window is
a duplicate if and only if it equals an adjacent window in sort order.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.binding import let
from postlens.llm.buffers import (
    sizes_to_offsets,
    pack_binary_array,
    portions,
    unpack_strings,
)
from postlens.llm.documents import keyed_texts, row_id
from postlens.llm.prefix_free import Parse, sort_windows
from postlens.llm.steps import map_parts, get_partition_count, checkpoint_step
from postlens.llm.stretches import SEGMENT_COLUMNS, DigestFn, split_into_segments
from postlens.operators.joins import lookup_join, prefilter, split_by_requests

_CHUNK_BYTES = 8 << 20
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 2 << 20,
    digest: DigestFn = xxhash.xxh3_64_intdigest,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. Substrings may overlap or repeat within a document, but
    never cross document boundaries. Duplicates are detected in the input only, not in the remaining text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (the UTF-8 text length), ``removed`` (the merged
    spans, as start and exclusive end) and ``kept`` (the remaining bytes). A span may split a multi-byte character.

    Hashes are used only for partitioning: bytes are compared before removal, so ``digest`` collisions are safe.
    Byte-identical segments are sorted only once. A bucket that still exceeds twice ``shard_bytes`` is
    repartitioned by longer anchors, and finally by full windows, so shards stay small even with heavy
    skew. Texts without a shared segment are not shuffled.

    Null text is treated as empty, and long texts are not truncated. Each row is a separate document regardless
    of its id, so duplicate rows match each other. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 2:
        raise ValueError("A repeat has at least two bytes")
    texts = keyed_texts(docs).select(
        "key", F.col("text").cast("binary").alias("content")
    )
    anchor_sizes = sorted({-(-min_bytes // 3), min_bytes * 4 // 5, min_bytes})
    spans = _find_duplicate_spans(
        texts.withColumn("copies", F.lit(1)),
        min_bytes,
        anchor_sizes,
        shard_bytes,
        digest,
    )
    spans_by_key = checkpoint_step(
        spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    candidates, unaffected = split_by_requests(texts, spans_by_key, "key")
    with_spans = candidates.join(spans_by_key, "key", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    return with_spans.select("key.doc_id", "content", "spans").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_duplicate_spans(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    shard_bytes: int,
    digest: DigestFn,
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of spans that together cover exactly the duplicate windows.

    ``texts`` must have ``key``, ``content`` (binary) and ``copies`` (the occurrence count, capped at 2).
    """
    anchor_size, *larger_anchor_sizes = anchor_sizes
    segment_fn = partial(
        split_into_segments, window=window, anchor=anchor_size, digest=digest
    )
    segment_refs = checkpoint_step(
        texts.mapInArrow(
            segment_fn, f"{texts.drop('content').schema.toDDL()}, {SEGMENT_COLUMNS}"
        )
    )
    candidate_buckets = segment_refs.groupBy("bucket").agg(
        F.sum(F.col("copies") + F.col("may_echo").cast("int")).alias("count")
    )
    candidate_buckets = checkpoint_step(
        candidate_buckets.where(F.col("count") > 1).select("bucket")
    )
    candidates = prefilter(segment_refs, candidate_buckets, "bucket").join(
        candidate_buckets, "bucket", "left_semi"
    )
    occurrences = checkpoint_step(
        candidates.select(
            F.struct("bucket", "digest").alias("stretch"), "key", "start", "size"
        )
    )
    occurrences, segments = _deduplicate_segments(texts, occurrences)

    bucket_sizes = checkpoint_step(
        segments.groupBy("key.bucket").agg(F.sum(F.length("content")).alias("bytes"))
    )
    total_bytes, max_bucket_bytes = bucket_sizes.agg(
        F.sum("bytes"), F.zeroifnull(F.max("bytes"))
    ).first()
    n_shards = get_partition_count(total_bytes, shard_bytes)
    if max_bucket_bytes <= 2 * shard_bytes or not larger_anchor_sizes:
        segment_spans = _find_spans_by_shard(segments, window, n_shards)
    else:
        skewed = bucket_sizes.where(F.col("bytes") > 2 * shard_bytes)
        same_bucket = F.col("key.bucket") == F.col("bucket")
        segment_spans = _find_spans_by_shard(
            segments.join(skewed, same_bucket, "left_anti"), window, n_shards
        ).unionByName(
            _find_duplicate_spans(
                segments.join(skewed, same_bucket, "left_semi"),
                window,
                larger_anchor_sizes,
                shard_bytes,
                digest,
            )
        )
    occurrence_spans = occurrences.join(
        segment_spans.toDF("stretch", "first", "stop"), "stretch"
    )
    start = F.col("start")
    return occurrence_spans.select(
        "key",
        (start + F.col("first")).alias("start"),
        (start + F.col("stop")).alias("end"),
    )


def _deduplicate_segments(
    texts: DataFrame, occurrences: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences and the distinct segments they reference, with the same columns as ``texts``.

    The bytes of all occurrences are compared. If different contents share a segment key (``stretch``)
    because of a hash collision, each occurrence of that key is assigned a unique one.
    """
    slices_by_key = checkpoint_step(
        occurrences.groupBy("key").agg(
            F.collect_set(F.struct("stretch", "start", "size")).alias("orders")
        )
    )

    def extract_segment(content: Column, ref: Column) -> Column:
        segment = F.substr(content, ref["start"] + 1, ref["size"])
        return F.struct(ref["stretch"].alias("key"), segment.alias("content"))

    segment_array = let(
        F.col("content"),
        lambda content: F.transform(
            "orders", lambda ref: extract_segment(content, ref)
        ),
    )
    extracted = (
        prefilter(texts, slices_by_key, "key")
        .join(slices_by_key, "key")
        .select(F.inline_outer(segment_array), "copies")
    )
    copies = F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
    segments = checkpoint_step(extracted.groupBy("key", "content").agg(copies))
    collisions = checkpoint_step(
        segments.groupBy(F.col("key").alias("stretch"))
        .count()
        .where(F.col("count") > 1)
    )
    if collisions.isEmpty():
        return occurrences, segments
    unique_key = F.col("stretch").withField(
        "digest", F.nvl2("count", row_id(), "stretch.digest")
    )
    rekeyed = (
        lookup_join(occurrences, collisions, ["stretch"])
        .withColumn("stretch", unique_key)
        .drop("count")
    )
    return _deduplicate_segments(texts, checkpoint_step(rekeyed))


def _find_spans_by_shard(segments: DataFrame, window: int, n_shards: int) -> DataFrame:
    def find_spans(shard: pa.Table) -> pa.Table:
        data, offsets = unpack_strings(shard["content"])
        starts, equals_next = sort_windows(data, Parse.of(data, offsets), window)
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[starts] = np.repeat(
            shard["copies"].to_numpy() > 1, np.diff(offsets)
        )[starts]
        is_duplicate[starts[:-1][equals_next]] = is_duplicate[
            starts[1:][equals_next]
        ] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        return pa.table(
            {
                "key": shard["key"].take(row_indices),
                "start": (run_starts - offsets[row_indices]).astype(np.int32),
                "end": (run_ends + window - 1 - offsets[row_indices]).astype(np.int32),
            }
        )

    sharded = segments.withColumn(
        "shard", F.pmod(F.xxhash64("key.bucket"), F.lit(n_shards)).cast("int")
    )
    schema = "key struct<bucket: bigint, digest: bigint>, start int, end int"
    return map_parts(sharded, "shard", n_shards, find_spans, schema)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's overlapping or adjacent ``spans`` and remove them from its ``content``."""
    for batch in portions(batches, "content", _CHUNK_BYTES):
        data, offsets = unpack_strings(batch["content"])
        row_indices = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        # Add the row index to each offset so that spans from different rows are never merged.
        shifts = offsets[:-1] + np.arange(len(batch))
        starts, ends = (
            np.sort(field.to_numpy() + shifts[row_indices])
            for field in batch["spans"].flatten().flatten()
        )
        is_run_start = starts > np.append(-1, ends[:-1])
        row_indices = row_indices[is_run_start]
        starts = starts[is_run_start] - shifts[row_indices]
        ends = ends[np.roll(is_run_start, -1)] - shifts[row_indices]
        run_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        boundaries = np.concatenate(
            [
                [0],
                (np.stack([starts, ends]) + offsets[row_indices]).T.ravel(),
                [len(data)],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(run_offsets, removed),
                "kept": pack_binary_array(
                    data[keep_mask],
                    offsets - sizes_to_offsets(ends - starts)[run_offsets],
                ),
            }
        )
