"""Pack tokenised documents into as few training sequences as possible."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm.bin_evolution import Island
from postlens.llm.buffers import (
    sizes_to_offsets,
    pack_binary_array,
    portions,
    concat_ranges,
)
from postlens.llm.documents import row_id, text_or_empty
from postlens.llm.steps import map_parts, get_partition_count, checkpoint_step
from postlens.llm.tokens import load_encoder
from postlens.operators.ordering import number_rows

_CHUNK_BYTES = 16 << 20
_TOKEN_ID_BYTES = 4
# A row holds an island's population or a packing migrating to it. The cost columns describe the first (best) packing.
_POPULATION_SCHEMA = pa.schema(
    {
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "bins": pa.int64(),
        "evenness": pa.int64(),
        "packings": pa.list_(pa.list_(pa.int32())),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each pool of chunks is packed on several islands with separate populations.

    In every epoch, an island produces ``children`` offspring, then its best packing migrates to the next island.
    """

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 20
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into chunks if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. Only a document's first chunk can be partial.

    A null or empty text produces one chunk containing only the EOS token. Each row is a separate document,
    regardless of its id. Other columns are ignored, and empty input returns no rows. No shuffle is needed.
    """
    encoder = load_encoder(tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", _CHUNK_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
            token_counts = np.diff(bounds) + 1
            chunk_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            ends = (
                token_counts[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pack_binary_array(
                        ids, sizes_to_offsets(lengths) * _TOKEN_ID_BYTES
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Chunks are distributed round-robin by length into bounded pools, so all pools have a similar length
    distribution. A grouping genetic algorithm packs each pool. It starts from best-fit decreasing and retains
    its best solution, so it never does worse. The search uses only lengths; other columns are shuffled once.

    All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. A chunk
    whose length is null, non-positive or at least ``capacity`` gets its own sequence. Duplicate rows are each
    packed. The result does not depend on row order or partitioning.
    """
    rows = checkpoint_step(chunks.select(F.struct("*").alias("piece"), row_id()))
    length = F.col("piece.length")
    sort_keys = rows.select(
        F.when(length.between(1, capacity), length)
        .otherwise(capacity)
        .cast("int")
        .alias("length"),
        F.xxhash64(F.to_json("piece")).alias("digest"),
        "row",
    )
    numbered = number_rows(checkpoint_step(sort_keys), [], sort_keys.columns, "rank")
    ranked = checkpoint_step(
        numbered.select("row", "length", (F.col("rank") - 1).alias("rank"))
    )
    is_full = F.col("length") == capacity
    full_chunks = ranked.where(is_full).select(
        "row", F.col("rank").alias("sequence_id"), F.lit(0).alias("offset")
    )
    packed = rows.join(
        _assign_sequences(ranked.where(~is_full), capacity, evolution).unionByName(
            full_chunks
        ),
        "row",
    )
    passthrough_cols = (
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    )
    return packed.select(
        *(F.col("piece")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence with ``sequence_id``, ``ids`` and chunk ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _assign_sequences(
    ranked: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Pack chunks that have a 0-based rank by length. A sequence's id is the minimum rank of its chunks."""
    pool_count = get_partition_count(ranked.count(), evolution.pool_size)
    first_island = (F.col("pool") * evolution.islands).cast("int")
    populations = (
        ranked.groupBy((F.col("rank") % pool_count).alias("pool"))
        .agg(F.sort_array(F.collect_list("length")).alias("lengths"))
        .withColumn(
            "island",
            F.explode(F.sequence(first_island, first_island + evolution.islands - 1)),
        )
    )
    schema = from_arrow_schema(_POPULATION_SCHEMA).toDDL()
    for epoch in range(evolution.epochs):
        evolve = partial(
            _evolve_island, capacity=capacity, evolution=evolution, epoch=epoch
        )
        populations = map_parts(
            populations, "island", pool_count * evolution.islands, evolve, schema
        )

    elites = populations.where(F.isnull("lengths")).groupBy(
        F.floor(F.col("island") / evolution.islands)
    )
    best = elites.agg(F.min(F.struct("bins", "evenness", "packings"))).toDF(
        "pool", "best"
    )
    bins = best.select(
        "pool", F.posexplode(F.col("best.packings")[0]).alias("seat", "bin")
    )
    assignments = bins.withColumn(
        "rank", F.col("seat").cast("bigint") * pool_count + F.col("pool")
    ).join(ranked, "rank")
    bin_window = Window.partitionBy("pool", "bin").orderBy("rank")
    return assignments.select(
        "row",
        F.min("rank").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )


def _evolve_island(
    rows: pa.Table, capacity: int, evolution: EvolutionConfig, epoch: int
) -> pa.Table:
    """Evolve one island. Return its population and a row that migrates its best packing to the next island."""
    island_id = rows["island"][0].as_py()
    lengths = pc.list_flatten(rows["lengths"]).to_numpy()
    island = Island(
        lengths, capacity, np.random.default_rng([evolution.seed, island_id, epoch])
    )
    if epoch:
        incoming = (
            pc.list_flatten(rows["packings"], recursive=True)
            .to_numpy()
            .reshape(-1, len(lengths))
        )
        packings = sorted(incoming, key=np.ndarray.tobytes)
    else:
        packings = island.founders(evolution.population)
    packings = island.evolve(packings, evolution.population, evolution.children)

    bins, evenness = island.cost(packings[0])
    next_island_id = (
        island_id - island_id % evolution.islands + (island_id + 1) % evolution.islands
    )
    columns = [
        [island_id, next_island_id],
        [lengths, None],
        [bins] * 2,
        [evenness] * 2,
        [packings, packings[:1]],
    ]
    return pa.table(columns, schema=_POPULATION_SCHEMA)
