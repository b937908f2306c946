"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow R. Pagh, "Locality-sensitive hashing without false negatives" (2016).
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import label_components
from postlens.llm.documents import (
    KEY_TYPE,
    select_representatives,
    keep_representatives,
    keyed_texts,
    row_id,
)
from postlens.llm.steps import checkpoint_step
from postlens.operators.joins import lookup_join

ALL_BITS = 2**64 - 1
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_bits: int = 12,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest id in the component), ``group_size``, ``kept`` and ``key``.

    There are no false negatives. Fingerprints are deduplicated before the search, and any bucket with more than
    2 ** ``bucket_bits`` fingerprints is split by additional masks, so no task compares more than that.

    Null or blank text has fingerprint zero, which is matched like any other, and long texts are not
    truncated. Exactly one row per component is kept, even with duplicate rows or ids. Null ids
    sort last. Other columns are ignored, and empty input returns no rows.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                compute_simhash(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.binary())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "node": np.array(hashes, np.uint64).view(np.int64),
                }
            )

    hashed = keyed_texts(docs).mapInArrow(
        fingerprint_batches, f"key {KEY_TYPE}, node bigint"
    )
    fingerprints = checkpoint_step(hashed.select("*", row_id()))
    edges = link_fingerprints(fingerprints.select("node"), max_distance, bucket_bits)
    labelled = lookup_join(fingerprints, label_components(edges), ["node"])
    members = checkpoint_step(
        labelled.select(
            *fingerprints.columns, F.coalesce("component", "node").alias("group")
        )
    )
    return select_representatives(members).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group found by ``find_near_duplicates``, preserving all columns."""
    return keep_representatives(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the XXH64 hashes of the text's word shingles, after ASCII lowercasing."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def build_covering_masks(radius: int, bits: int = ALL_BITS) -> list[int]:
    """Return submasks of ``bits`` such that any set of ``radius`` bits is fully excluded by at least one mask.

    Each bit is assigned a non-zero binary vector of length ``radius`` + 1, and mask v includes the bits whose
    vector has an odd dot product with v. For any ``radius`` vectors, some non-zero v is orthogonal to them all.
    """
    vectors = range(1, 2 ** (radius + 1))
    positions = [position for position in range(64) if bits >> position & 1]
    bit_vectors = {
        position: vectors[index % len(vectors)]
        for index, position in enumerate(positions)
    }
    return [
        sum(
            1 << position
            for position, bit_vector in bit_vectors.items()
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def refine_mask(mask: int, radius: int, max_free_bits: int) -> list[int]:
    """Return supersets of ``mask`` that each exclude at most ``max_free_bits`` and cover all its pairs within ``radius``."""
    if (ALL_BITS ^ mask).bit_count() <= max(max_free_bits, radius):
        return [mask]
    extended = (
        mask | extra_bits
        for extra_bits in build_covering_masks(radius, ALL_BITS ^ mask)
    )
    refined = (
        [mask] if superset == mask else refine_mask(superset, radius, max_free_bits)
        for superset in extended
    )
    return sorted({refined_mask for masks in refined for refined_mask in masks})


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_bits: int
) -> DataFrame:
    """Return enough (``source``, ``target``) edges to connect all ``node`` fingerprints within Hamming distance ``radius``."""
    if not 0 <= radius < bucket_bits.bit_length():
        raise ValueError(
            "bucket_bits must be at least 2 ** max_distance for masks to split every bucket"
        )
    masks = build_covering_masks(radius)
    bucket = F.col("node").bitwiseAND(F.col("mask"))
    entries = fingerprints.distinct().select(
        "node", F.posexplode(_to_long_array(masks)).alias("table", "mask")
    )
    entries = entries.select("node", "table", bucket.alias("bucket"))
    bucket_sizes = entries.groupBy("bucket", "table").count().where(F.col("count") > 1)

    base_masks = F.array(*(_to_long_array([mask]) for mask in masks))
    refined_masks = F.array(
        *(_to_long_array(refine_mask(mask, radius, bucket_bits)) for mask in masks)
    )
    selected_masks = F.when(F.col("count") > 2**bucket_bits, refined_masks).otherwise(
        base_masks
    )[F.col("table")]
    buckets = (
        lookup_join(entries, bucket_sizes, ["bucket", "table"], "inner")
        .select("node", F.explode(selected_masks).alias("mask"))
        .groupBy("mask", bucket)
        .agg(F.collect_set("node").alias("nodes"))
        .where(F.size("nodes") > 1)
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for nodes in batch["nodes"]
                for edge in _build_spanning_forest(nodes.values.to_numpy(), radius)
            ]
            sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"source": sources, "target": targets})

    return buckets.select("nodes").mapInArrow(
        build_edges, "source bigint, target bigint"
    )


def _build_spanning_forest(nodes: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over one bucket. There are always fewer edges than fingerprints."""
    unvisited = np.sort(nodes)
    while len(unvisited) > 1:
        frontier = [int(unvisited[0])]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            node = frontier.pop()
            is_neighbour = (
                np.bitwise_count((unvisited ^ node).view(np.uint64)) <= radius
            )
            neighbours, unvisited = (
                unvisited[is_neighbour].tolist(),
                unvisited[~is_neighbour],
            )
            frontier += neighbours
            yield from (
                (min(node, neighbour), max(node, neighbour)) for neighbour in neighbours
            )


def _to_long_array(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))
