import math

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import queries
from postlens.llm.neighbours import (
    choose_beam_width,
    build_index,
    measure_recall,
    search_index,
    choose_shard_size,
)
from postlens.llm.small_world import SmallWorld
from tests.llm.tables import make_df, collect_sorted_tuples


def vectors(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def compute_recall(result_df, points):
    """Return recall@10 against brute-force search, also asserting that scores and ranks are correct."""
    neighbours_by_query, hits = {}, 0
    for query_id, _, vec_id, score in sorted(collect_sorted_tuples(result_df, "*")):
        neighbours_by_query.setdefault(query_id, []).append((score, vec_id))
        assert score == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-12
        )
    assert neighbours_by_query.keys() == {
        vec_id for vec_id in points if vec_id % 100 == 0
    }
    for query_id, neighbours in neighbours_by_query.items():
        nearest = sorted(
            (math.dist(points[query_id], point), candidate_id)
            for candidate_id, point in points.items()
        )
        ground_truth = [
            candidate_id for _, candidate_id in nearest if candidate_id != query_id
        ][:10]
        assert neighbours == sorted(neighbours) and len(neighbours) == 10
        hits += len({vec_id for _, vec_id in neighbours} & set(ground_truth))
    return hits / (10 * len(neighbours_by_query))


def test_graph_is_layered_and_edges_stay_within_each_layer():
    graph = SmallWorld.build(
        np.random.default_rng(0).normal(size=(1500, 8)), degree=6, beam=30, seed=0
    )
    assert (
        graph.neighbours.ndim == 1
        and len(graph.layer_sizes) > 2
        and graph.layer_sizes[0] == 1500
    )
    for level, size in enumerate(graph.layer_sizes):
        for node, row in enumerate(graph.layer(level).tolist()):
            neighbours = [neighbour for neighbour in row if neighbour >= 0]
            assert (
                len(set(neighbours)) == len(neighbours)
                and node not in neighbours
                and max(neighbours, default=0) < size
            )
            assert neighbours or size == 1


def test_sharded_search_meets_recall_target_with_duplicates_and_dense_cluster(
    cluster_like,
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 32)).astype(np.float32)
    points[::3] = points[0]
    points[1::7] = points[1] + rng.normal(scale=0.01, size=points[1::7].shape)
    vectors_df = vectors(cluster_like, list(enumerate(points.tolist())))
    index = build_index(vectors_df, shard_size=2000)
    assert sorted(
        vec_id for (ids,) in collect_sorted_tuples(index, "ids") for vec_id in ids
    ) == list(range(6000))
    assert index.count() == 3
    assert (
        compute_recall(
            search_index(index, vectors_df.where("vec_id % 100 = 0")),
            dict(enumerate(points.tolist())),
        )
        > 0.97
    )


def test_shard_size_and_beam_width_scale_with_input_size():
    assert [
        choose_shard_size(count) for count in (0, 500_000, 1_280_000, 10**10)
    ] == [8192, 8192, 20_000, 49_152]
    assert [
        choose_beam_width(node_count, shards=3, k=10)
        for node_count in (1, 8192, 4 * 8192)
    ] == [160, 160, 320]
    assert choose_beam_width(8192, shards=64, k=10) < choose_beam_width(
        8192, shards=64, k=100
    )


def test_reduced_beam_width_meets_recall_target_with_many_shards(spark):
    points = np.random.default_rng(2).normal(size=(16_000, 32)).astype(np.float32)
    vectors_df = vectors(spark, list(enumerate(points.tolist())))
    index = build_index(vectors_df, shard_size=400)
    ground_truth = np.linalg.norm(points[:20, None] - points, axis=2).argsort(axis=1)[
        :, 1:11
    ]
    results = collect_sorted_tuples(
        search_index(index, vectors_df.where("vec_id < 20")), "query_id", "vec_id"
    )
    assert (
        index.count() == 40
        and sum(vec_id in ground_truth[query_id] for query_id, vec_id in results)
        > 0.97 * 200
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (2, [1, -2]),
        (4, [1, 0]),
        (None, [1, 0]),
        (5, [1, 0, 0]),
    ]
    vectors_df = vectors(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    result_df = search_index(
        build_index(vectors_df, shard_size=2),
        vectors_df.where("vec_id = 0 or vec_id >= 5"),
    )
    assert collect_sorted_tuples(result_df, "*") == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = vectors(spark, rows)
    assert search_index(build_index(vectors_df), vectors_df).count() == 0


def test_query_meets_recall_target(spark, sample_dir, sample):
    points = {row["vec_id"]: row["embedding"] for row in sample("embeddings")}
    assert compute_recall(queries.nearest_vectors(spark, sample_dir), points) > 0.97


def test_measure_recall_matches_brute_force(spark):
    points = np.random.default_rng(5).normal(size=(1500, 48))
    column_types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    vectors_df = make_df(spark, list(enumerate(points.tolist())), **column_types)
    index = build_index(vectors_df, shard_size=800, degree=4)
    queries_df = vectors_df.where("vec_id < 30")
    ground_truth = np.linalg.norm(points[:30, None] - points, axis=2).argsort(axis=1)[
        :, 1:11
    ]
    results = collect_sorted_tuples(
        search_index(index, queries_df, beam=11), "query_id", "vec_id"
    )
    expected = (
        sum(vec_id in ground_truth[query_id] for query_id, vec_id in results)
        / ground_truth.size
    )
    assert 0 < expected < 0.9 and measure_recall(
        index, queries_df, beam=11
    ) == pytest.approx(expected)
    assert measure_recall(index, queries_df.limit(0)) is None
