import random
import re
from itertools import combinations

import pytest
import xxhash

from postlens.llm import queries
from postlens.llm.components import label_components
from postlens.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    refine_mask,
    link_fingerprints,
)
from tests.llm.tables import (
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_rows(docs):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return sort_rows(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    coarse_masks = build_covering_masks(radius)
    refined_masks = {mask: refine_mask(mask, radius, 12) for mask in coarse_masks}
    assert all(
        mask.bit_count() >= 64 - 12
        for masks in refined_masks.values()
        for mask in masks
    )
    for positions in combinations(range(64), radius):
        flipped = sum(1 << position for position in positions)
        matching = [mask for mask in coarse_masks if not mask & flipped]
        assert matching and all(
            any(not mask & flipped for mask in refined_masks[parent])
            for parent in matching
        )


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_dense_cluster_matches_all_pairs_components_with_fewer_edges(
    cluster_like, bucket_bits
):
    rng = random.Random(3)
    nodes = {
        -7 ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 5)))
        for _ in range(1500)
    }
    reference_edges = [
        (a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 2
    ]
    fingerprints_df = cluster_like.createDataFrame(
        [(node,) for node in nodes], "node bigint"
    )
    edges = collect_sorted_tuples(
        link_fingerprints(fingerprints_df, 2, bucket_bits).distinct(),
        "source",
        "target",
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, reference_edges)
    assert len(edges) < len(reference_edges)


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_components_are_independent_of_edge_partitioning(spark, links_per_task):
    nodes = random.Random(5).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[101:]),
    ]
    components_df = label_components(
        spark.createDataFrame(edges, "source bigint, target bigint"), links_per_task
    )
    assert collect_sorted_tuples(components_df, "node", "component") == sort_rows(
        reference_connected_components(nodes, edges).items()
    )


def test_handles_edge_case_texts(cluster_like):
    long_text = generate_text(1, 70_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "two words",
        "É a b",
        "é a b",
        "a\xa0b\x1cc",
        long_text,
        long_text + " more",
    ]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(make_documents(cluster_like, rows))
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == expected_rows(rows)


def test_deduplication_handles_identical_rows_and_null_ids(spark):
    docs_df = make_documents(
        spark,
        [(None, "a b c"), (4, "A B C"), (4, "A B C"), (None, "other"), (4, "else")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (4, "A B C"),
        (4, "else"),
        (None, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force_reference(spark, sample_dir, sample):
    expected = expected_rows(
        (row["doc_id"], row["text"]) for row in sample("documents")
    )
    assert (
        collect_sorted_tuples(
            queries.near_copies(spark, sample_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
