"""Connected components for the sparse graphs produced by near-duplicate detection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.steps import map_parts, get_partition_count, checkpoint_step
from postlens.operators.graphs import connected_components
from postlens.operators.joins import lookup_join, with_group_totals

EDGES_PER_TASK = 1_000_000


def label_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a bigint (``source``, ``target``) edge list with the minimum ID in its ``component``.

    Each task first runs union-find on a bounded partition of the edges. Only trees that share a node
    across partitions go through the iterative joins that merge them.
    """
    links = checkpoint_step(links.distinct())
    num_partitions = get_partition_count(links.count(), edges_per_task)
    partitioned_df = links.withColumn(
        "part",
        F.pmod(F.xxhash64("source", "target"), F.lit(num_partitions)).cast("int"),
    )
    local_roots_df = map_parts(
        partitioned_df, "part", num_partitions, _union_find, "node bigint, root bigint"
    )
    if num_partitions == 1:
        return local_roots_df.toDF("node", "component")

    roots_df = checkpoint_step(
        with_group_totals(
            checkpoint_step(local_roots_df.distinct()), "node", least=F.min("root")
        )
    )
    is_min_root = F.col("root") == F.col("least")
    merged_df = connected_components(
        roots_df.where(~is_min_root).select("root", "least").toDF("source", "target")
    )
    labelled_df = lookup_join(
        roots_df.where(is_min_root), merged_df.toDF("root", "component"), ["root"]
    )
    return labelled_df.select(
        "node", F.coalesce("component", "root").alias("component")
    )


def _union_find(links: pa.Table) -> pa.Table:
    """Attach each root to its smallest adjacent root and compress paths until no edge connects two trees."""
    endpoint_ids = np.concatenate(
        [links["source"].to_numpy(), links["target"].to_numpy()]
    )
    nodes, edges = np.unique(endpoint_ids, return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"node": nodes, "root": nodes[parents]})
