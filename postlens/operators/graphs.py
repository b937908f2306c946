"""Graph algorithms built on iterative joins, with state materialized to shared storage every few joins."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlens.scratch import materialize

_HOPS_PER_PASS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve (``node``, ``parent``) pointers to one (``node``, ``root``, ``depth``) row per node.

    A root's parent is null, and every other parent must be a node. Nodes in or leading into a cycle
    are excluded. Unresolved nodes use pointer jumping, so the distance covered grows fourfold
    with each pass, and resolved nodes are never rewritten.
    """
    frontier = materialize(parents).select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.isnotnull("parent").cast("bigint").alias("depth"),
        F.isnull("parent").alias("settled"),
    )
    resolved = [frontier.where("settled")]
    while True:
        unresolved = frontier.where(~F.col("settled"))
        pointers = reduce(DataFrame.union, [*resolved, unresolved]).toDF(
            "via", "root", "onward", "settled"
        )
        for _ in range(_HOPS_PER_PASS):
            unresolved = (
                unresolved.select("node", "depth", F.col("root").alias("via"))
                .join(pointers, "via", "left")
                .select(
                    "node",
                    "root",
                    (F.col("depth") + F.col("onward")).alias("depth"),
                    "settled",
                )
            )
        observation = Observation()
        is_partial = (F.bool_or("settled") & ~F.bool_and("settled")).alias("is_partial")
        frontier = materialize(
            unresolved.hint("rebalance").observe(observation, is_partial)
        )
        resolved.append(frontier.where("settled"))
        if not observation.get["is_partial"]:
            return reduce(DataFrame.union, resolved).drop("settled")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each (``source``, ``target``) edge in both directions, preserving its other columns."""
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_columns = (name for name in edges.columns if name not in ("source", "target"))
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reversed_edge)), *other_columns
    )


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels, given as (node, label) rows."""
    for end in ("source", "target"):
        edges = (
            edges.join(labels.toDF(end, "_label"), end, "left")
            .drop(end)
            .withColumnRenamed("_label", end)
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected (``source``, ``target``) edges with the smallest node in its ``component``.

    Each node is hooked to its smallest neighbour, the resulting trees are contracted to their roots, and the
    algorithm recurses on the edges between trees. The number of trees at least halves every two rounds.
    """
    edges = materialize(edges.distinct())
    if edges.isEmpty():
        return edges.toDF("node", "component").limit(0)
    smaller_neighbour = F.when(F.col("target") < F.col("source"), F.col("target"))
    parents = symmetrize_edges(edges).groupBy("source").agg(F.min(smaller_neighbour))
    trees = find_roots(parents.toDF("node", "parent")).select("node", "root")
    root_components = connected_components(
        relabel(edges, trees).where(F.col("source") != F.col("target"))
    )
    labelled = trees.join(root_components.toDF("root", "component"), "root", "left")
    return labelled.select("node", F.coalesce("component", "root").alias("component"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct (``source``, ``target``, ``weight``) edges as (``node``, ``score``).

    A score is the sum of a node's incoming contributions plus a uniform base score from teleportation
    and dangling nodes. Scores sum to 1, so the base score is derived from the total of all contributions.
    """
    out_weights = edges.select(F.col("source").alias("node"), "weight")
    endpoints = out_weights.unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    num_nodes = max(nodes.count(), 1)
    rate = (damping * F.col("weight") / F.col("outgoing")).alias("rate")
    flows = materialize(
        edges.withColumnRenamed("source", "node")
        .join(nodes, "node")
        .select("node", "target", rate)
    )

    incoming = nodes.select("node", F.lit(0.0).alias("amount")).limit(0)
    base_score = 1 / num_nodes
    for _ in range(iterations):
        contrib = F.col("rate") * (F.zeroifnull("amount") + base_score)
        sums = (
            flows.join(incoming, "node", "left").groupBy("target").agg(F.sum(contrib))
        )
        observation = Observation()
        incoming = materialize(
            sums.toDF("node", "amount").observe(
                observation, F.sum("amount").alias("amount")
            )
        )
        base_score = (1 - (observation.get["amount"] or 0)) / num_nodes
    return nodes.join(incoming, "node", "left").select(
        "node", (F.zeroifnull("amount") + base_score).alias("score")
    )
