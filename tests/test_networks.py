"""Test graph algorithms against pure-Python reference implementations."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from postlens.operators.communities import find_communities
from postlens.operators.graphs import connected_components, find_roots
from postlens.queries.analysis import audience_communities, author_influence
from tests.brute_force.expected import normalize_key
from tests.compare import assert_same_rows, collect_rows, run_reference_sql


def make_df(session, rows, *columns):
    return session.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def components(edges):
    component_by_node = {}
    for edge in edges:
        merged = set().union(
            *(component_by_node.get(endpoint, {endpoint}) for endpoint in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def comment_weights(data_dir):
    authors = {
        post["url"]: normalize_key(post["author"])
        for post in run_reference_sql("current_posts", data_dir)
    }
    edges = (
        (normalize_key(comment["commenter"]), authors[comment["url"]])
        for comment in run_reference_sql("comment_threads", data_dir)
    )
    return Counter(
        (source, target)
        for source, target in edges
        if source and target and source != target
    )


def modularity(weights, labels):
    total_weight, volumes = weights.total(), Counter()
    for edge, weight in weights.items():
        for endpoint in edge:
            volumes[labels[endpoint]] += weight
    internal_weight = sum(
        weight
        for (source, target), weight in weights.items()
        if labels[source] == labels[target]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def test_find_roots_handles_long_chain_star_and_cycles(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 1_000))]
    star = [(n, 0) for n in range(1_000, 1_500)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    roots_df = find_roots(make_df(spark, chain + star + cycles, "node", "parent"))
    assert sorted(map(tuple, roots_df.collect())) == [
        (n, 0, n if n < 1_000 else 1) for n in range(1_500)
    ]


def test_connected_components_on_shuffled_path_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(150)),
    ]
    edges += [(999, 999), *((998, leaf) for leaf in range(600, 800))]
    assert dict(
        connected_components(make_df(spark, edges, "source", "target")).collect()
    ) == components(edges)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_influence_matches_pagerank_after_twenty_iterations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights = comment_weights(data_dir)
    out_weights = Counter()
    in_weights = Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = out_weights.keys() | in_weights.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for name, score in scores.items() if not out_weights[name]
        )
        previous_scores, scores = scores, dict.fromkeys(
            nodes, (0.15 + 0.85 * dangling_mass) / len(nodes)
        )
        for (source, target), weight in weights.items():
            scores[target] += (
                0.85 * previous_scores[source] * weight / out_weights[source]
            )
    expected = [
        {"name_key": name, "score": scores[name], "comments_received": in_weights[name]}
        for name in nodes
    ]
    assert_same_rows(author_influence(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("tables", "least_gain"), [("odd_dir", 0), ("sample_dir", 0.05)]
)
def test_community_modularity_meets_or_exceeds_heaviest_edge_baseline(
    spark, request, tables, least_gain
):
    data_dir = request.getfixturevalue(tables)
    weights = comment_weights(data_dir)
    undirected_weights = weights + Counter(
        {(target, source): weight for (source, target), weight in weights.items()}
    )
    heaviest_neighbors = dict(
        sorted(
            undirected_weights,
            key=lambda edge: (-undirected_weights[edge], edge),
            reverse=True,
        )
    )

    members = collect_rows(audience_communities(spark, data_dir))
    labels = {row["name_key"]: row["community"] for row in members}
    component_ids = components(weights)
    assert len(members) == len(labels) == len(component_ids)
    for row in members:
        community = [name for name in labels if labels[name] == row["community"]]
        assert (row["community"], row["community_size"]) == (
            min(community),
            len(community),
        )
        assert component_ids[row["name_key"]] == component_ids[row["community"]]
    baseline = modularity(weights, components(heaviest_neighbors.items()))
    assert modularity(weights, labels) >= baseline + least_gain - 1e-12


def test_cliques_joined_by_weak_bridge_form_separate_communities(spark):
    edges = [
        (a, b, 6 if a // 2 == b // 2 else 5)
        for b in range(12)
        for a in range(b)
        if a // 6 == b // 6
    ]
    labels = dict(
        find_communities(
            make_df(spark, [*edges, (0, 6, 1)], "source", "target", "weight")
        ).collect()
    )
    assert [labels[node] == labels[0] for node in range(12)] == [True] * 6 + [False] * 6
    assert len(set(labels.values())) == 2
