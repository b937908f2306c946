"""Community detection on a weighted graph using greedy modularity optimisation."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlens.operators.graphs import symmetrize_edges, find_roots, relabel
from postlens.operators.joins import with_group_totals
from postlens.scratch import materialize


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of undirected (``source``, ``target``, ``weight``) edges.

    Each node is first clustered with the neighbour on its heaviest edge. The graph is then contracted to these
    communities, and smaller ones are merged into larger ones until no merge is guaranteed to increase modularity.
    """
    adjacency = _sum_edge_weights(symmetrize_edges(edges))
    total_weight = adjacency.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    label_history = [_cluster_by_heaviest_edge(adjacency).toDF("node", "label")]
    while True:
        adjacency = _sum_edge_weights(relabel(adjacency, label_history[-1]))
        observation = Observation()
        has_moved = F.bool_or(F.col("node") != F.col("label")).alias("has_moved")
        merged = materialize(
            _merge_into_larger(adjacency, total_weight).observe(observation, has_moved)
        )
        if not observation.get["has_moved"]:
            return reduce(_propagate_labels, reversed(label_history))
        label_history.append(merged)


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map an earlier pass's nodes to a later pass's labels. Folding in reverse joins the full node set only once."""
    return materialize(
        earlier.toDF("node", "old").join(later.toDF("old", "label"), "old").drop("old")
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _cluster_by_heaviest_edge(edges: DataFrame) -> DataFrame:
    """Cluster each node with the neighbour on its heaviest edge.

    Ties are broken by name, so the only possible cycles are mutual pairs, whose smaller node becomes the root.
    """
    heaviest_edges = edges.groupBy("source").agg(
        F.min_by("target", F.struct(-F.col("weight"), "target")).alias("target")
    )
    pairs = heaviest_edges.groupBy(
        F.least("source", "target"), F.greatest("source", "target")
    ).agg(
        F.max(
            F.struct(F.col("source").alias("node"), F.col("target").alias("parent"))
        ).alias("choice"),
        (F.count("*") == 2).alias("mutual"),
    )
    root = F.struct(F.col("choice.parent").alias("node"), F.lit(None).alias("parent"))
    parents = pairs.select(
        F.inline(F.array_compact(F.array("choice", F.when(F.col("mutual"), root))))
    )
    return find_roots(parents).select("node", "root")


def _merge_into_larger(edges: DataFrame, total_weight: int) -> DataFrame:
    """Run one merge pass and return each community as ``node`` with its new ``label``.

    Gains and costs are scaled by ``total_weight`` so that they remain exact integers.
    """
    volumes = materialize(
        edges.groupBy("source").agg(F.sum("weight").cast("decimal(15)").alias("volume"))
    )
    gain = F.col("weight").cast("decimal(15)") * total_weight - F.col("volume") * F.col(
        "target_volume"
    )
    candidate = F.struct(gain.alias("gain"), "target_volume", "target")
    best_candidates = (
        edges.join(volumes.toDF("target", "target_volume"), "target")
        .join(volumes, "source")
        .groupBy(F.col("source").alias("node"), "volume")
        .agg(
            F.max(
                F.when((F.col("source") != F.col("target")) & (gain > 0), candidate)
            ).alias("best")
        )
    )
    volume = F.col("volume")
    target_volume = F.col("best.target_volume")
    can_merge = (target_volume > volume) | (
        (target_volume == volume) & (F.col("best.target") > F.col("node"))
    )
    proposals = materialize(
        best_candidates.select(
            "node",
            "volume",
            F.when(can_merge, F.col("best.target"))
            .otherwise(F.col("node"))
            .alias("label"),
            F.when(can_merge, F.col("best.gain")).alias("gain"),
        )
    )
    # Accept a merge only if the target community keeps its label and the incoming communities' gains
    # exceed the worst-case cost of combining them, which assumes no edges between them.
    incoming_volume = F.when(F.isnotnull("gain"), volume)
    cost = F.sum(incoming_volume) * F.sum(incoming_volume) - F.sum(
        incoming_volume * incoming_volume
    )
    target_keeps_label = F.bool_or(F.col("node") == F.col("label"))
    evaluated = with_group_totals(
        proposals, "label", merges=target_keeps_label & (2 * F.sum("gain") > cost)
    )
    label = F.when(F.col("merges"), F.col("label")).otherwise(F.col("node"))
    return evaluated.select("node", label.alias("label"))
