"""Approximate nearest neighbour search that builds a small-world graph per shard and merges the results.

Inputs are DataFrames with ``vec_id`` and ``embedding``. A row is skipped if its id is null, or if its
vector is null, empty, all zeros or has a null or non-finite component. Rows are deduplicated.
Only vectors of the same dimension are compared. Other columns are ignored.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm.buffers import sizes_to_offsets, concat_ranges
from postlens.llm.small_world import SmallWorld
from postlens.llm.steps import (
    get_top_k,
    map_parts,
    get_partition_count,
    checkpoint_step,
)

_QUERIES_PER_BLOCK = 256
# 64 MB of doubles.
_COMPONENTS_PER_SHARD = 1 << 23
_SMALL_SHARD, _LARGE_SHARD = 8192, 49_152
_TARGET_SHARD_COUNT = 64
_SMALL_SHARD_BEAM_WIDTH = 160
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "dimension": pa.int32(),
        "degree": pa.int32(),
        "layer_sizes": pa.list_(pa.int32()),
        "neighbours": pa.list_(pa.int32()),
        "vectors": pa.list_(pa.float64()),
        "ids": pa.list_(pa.int64()),
        "id_bounds": pa.list_(pa.int64()),
    }
)


def choose_shard_size(count: int) -> int:
    """Return the number of rows per shard for a table of ``count`` rows.

    Shards stay small until there are enough to build in parallel, then grow because every query searches every shard.
    """
    return min(
        max(get_partition_count(count, _TARGET_SHARD_COUNT), _SMALL_SHARD), _LARGE_SHARD
    )


def choose_beam_width(node_count: int, shards: int, k: int) -> int:
    """Return the per-graph beam width for a top-``k`` search over ``shards`` graphs of about ``node_count`` nodes.

    For vectors with little structure, the beam must grow with the square root of the graph size to maintain recall.
    When shards far outnumber ``k``, few contain more than one true neighbour, so a narrower beam is enough.
    """
    width = _SMALL_SHARD_BEAM_WIDTH * max(1, node_count / _SMALL_SHARD) ** 0.5
    return round(width * 0.75 if shards >= 4 * k else width)


def build_index(
    embeddings: DataFrame,
    shard_size: int | None = None,
    degree: int = 16,
    beam: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Index all valid rows in shards of about ``shard_size`` rows. The result can be saved as Parquet.

    The index has one row per shard and dimension, holding the flat arrays of a ``SmallWorld``. Identical
    vectors share a node, whose ids are ``ids[id_bounds[node]:id_bounds[node + 1]]``, so a heavily duplicated
    vector cannot dominate a shard or a neighbour list. High-dimensional vectors get smaller shards, capped at
    about 64 MB. The default size comes from ``choose_shard_size``. Empty input returns an empty index.
    """
    rows = _filter_valid_embeddings(embeddings)
    count, components = rows.agg(F.count("*"), F.sum(F.size("embedding"))).first()
    shards = max(
        get_partition_count(count, shard_size or choose_shard_size(count)),
        get_partition_count(components, _COMPONENTS_PER_SHARD),
    )
    shard = F.pmod(F.xxhash64(F.lit(seed), "vec_id", "embedding"), F.lit(shards)).cast(
        "int"
    )
    build = partial(_build_shard, degree=degree, beam=beam, seed=seed)
    sharded = rows.distinct().withColumn("shard", shard)
    return checkpoint_step(
        map_parts(
            sharded, "shard", shards, build, from_arrow_schema(_INDEX_SCHEMA).toDDL()
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int | None = None
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding rows with the query's own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance in double
    precision. Ties go to the smaller id. Queries with the same id share one result list, and a query with no candidates
    returns no rows. A wider ``beam`` increases recall and cost; ``choose_beam_width`` sets the default per graph.

    Queries are streamed through each shard in blocks, so a task holds only one graph at a time.
    """
    shards = _shard_count(index)

    def search_graph(
        graph: SmallWorld, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return graph.search(
            vectors,
            max(beam or choose_beam_width(len(graph.vectors), shards, k), k + 1),
        )

    return _query_shards(
        index,
        shards,
        checkpoint_step(_filter_valid_embeddings(queries).distinct()),
        k,
        search_graph,
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = None,
    sample_size: int = 256,
) -> float | None:
    """Estimate the recall@k of ``search_index`` with the given ``beam``.

    Ground truth comes from a brute-force search of the whole index for up to ``sample_size`` queries,
    sampled by hash. Returns None if no sampled query has a candidate.
    """
    sample = checkpoint_step(
        get_top_k(
            _filter_valid_embeddings(queries).distinct(),
            sample_size,
            F.xxhash64("vec_id", "embedding"),
        )
    )
    retrieved = search_index(index, sample, k, beam).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    ground_truth = _query_shards(index, _shard_count(index), sample, k, SmallWorld.scan)
    return (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("found")))
        .first()[0]
    )


def _shard_count(index: DataFrame) -> int:
    return (index.agg(F.max("shard")).first()[0] or 0) + 1


def _query_shards(
    index: DataFrame, shards: int, queries: DataFrame, k: int, find: Callable
) -> DataFrame:
    """Search every shard with ``find`` and merge the results into the top ``k`` per query."""
    block = F.pmod(
        F.xxhash64("vec_id", "embedding"),
        F.lit(get_partition_count(queries.count(), _QUERIES_PER_BLOCK)),
    )
    blocks = (
        queries.groupBy(F.size("embedding").alias("dimension"), block)
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
        .select(
            "dimension",
            F.col("asked.vec_id").alias("ids"),
            F.flatten("asked.embedding").alias("vectors"),
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    candidates = (
        index.unionByName(blocks, allowMissingColumns=True)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "dimension", F.isnull("degree"))
        .mapInArrow(
            partial(_search_shard, k=k, find=find),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return rows.where(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _build_shard(rows: pa.Table, degree: int, beam: int, seed: int) -> pa.Table:
    graphs = []
    dimensions = pc.list_value_length(rows["embedding"]).to_numpy()
    for dimension in np.unique(dimensions):
        dimension_rows = rows.filter(dimensions == dimension)
        ids = dimension_rows["vec_id"].to_numpy()
        vectors = (
            pc.list_flatten(dimension_rows["embedding"])
            .to_numpy()
            .reshape(-1, dimension)
        )
        unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        permutation = np.random.default_rng(seed).permutation(len(unique_vectors))
        nodes = permutation.argsort()[inverse]
        graph = SmallWorld.build(unique_vectors[permutation], degree, beam, seed)
        graphs.append(
            {
                "shard": rows["shard"][0].as_py(),
                "dimension": dimension,
                "degree": degree,
                "layer_sizes": graph.layer_sizes,
                "neighbours": graph.neighbours,
                "vectors": graph.vectors.ravel(),
                "ids": ids[np.lexsort((ids, nodes))],
                "id_bounds": sizes_to_offsets(np.bincount(nodes)),
            }
        )
    return pa.Table.from_pylist(graphs, _INDEX_SCHEMA)


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int, find: Callable
) -> Iterator[pa.RecordBatch]:
    """Run each query block against its graph. Input must be sorted so that each graph precedes its blocks."""
    graph = ids = id_bounds = None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        dimension = row["dimension"].as_py()
        vectors = row["vectors"].values.to_numpy().reshape(-1, dimension)
        if row["degree"].is_valid:
            neighbours = row["neighbours"].values.to_numpy()
            graph = SmallWorld(
                vectors, row["layer_sizes"].as_py(), row["degree"].as_py(), neighbours
            )
            ids = row["ids"].values.to_numpy()
            id_bounds = row["id_bounds"].values.to_numpy()
        elif graph is not None and graph.vectors.shape[1] == dimension:
            nodes, sq_distances = find(graph, vectors)
            yield _top_k_rows(
                row["ids"].values.to_numpy(), nodes, sq_distances, ids, id_bounds, k
            )


def _top_k_rows(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    sq_distances: np.ndarray,
    ids: np.ndarray,
    id_bounds: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Expand each query's nodes into its top ``k`` rows. Only the first ``k`` + 1 ids per node are needed."""
    is_node = nodes >= 0
    counts = np.minimum(np.diff(id_bounds)[nodes[is_node]], k + 1)
    row_query_ids = np.repeat(query_ids[np.nonzero(is_node)[0]], counts)
    vec_ids = ids[concat_ranges(id_bounds[nodes[is_node]], counts)]
    scores = np.repeat(np.sqrt(sq_distances[is_node]), counts)
    order = np.lexsort((vec_ids, scores, row_query_ids))
    order = order[vec_ids[order] != row_query_ids[order]]
    top_k = order[
        concat_ranges(0, np.unique(row_query_ids[order], return_counts=True)[1]) < k
    ]
    return pa.record_batch(
        {
            "query_id": row_query_ids[top_k],
            "vec_id": vec_ids[top_k],
            "score": scores[top_k],
        }
    )
