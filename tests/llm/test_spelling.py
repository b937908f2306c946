import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.llm import queries, spelling
from postlens.llm.fm_index import Intervals, BurrowsWheelerTransform
from postlens.llm.spelling import group_variants, find_single_edit_pairs, extract_words
from tests.compare import assert_same_rows
from tests.llm.tables import make_documents, make_df, sort_rows, collect_sorted_tuples


def are_one_edit_apart(word, other):
    if len(word) == len(other):
        return sum(map(str.__ne__, word, other)) == 1
    shorter, longer = sorted([word, other], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variant_groups(counts):
    """Yield the expected ``group_variants`` rows by brute-force comparison of all word pairs."""
    counts = {
        word: count for word, count in counts.items() if len(word) >= 5 and count >= 3
    }
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }
    for word, count in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, count, len(
            neighbors[word]
        ), counts.get(preferred_forms.get(word))


def make_word_occurrences(spark, counts):
    return make_df(
        spark, [(word,) for word in Counter(counts).elements()], word=pa.string()
    )


def assert_each_near_pair_once(spark, words, **options):
    vocabulary_df = make_df(
        spark, [(word, 1) for word in words], word=pa.string(), n=pa.int64()
    )
    actual = sorted(
        map(
            sorted,
            collect_sorted_tuples(
                find_single_edit_pairs(vocabulary_df, **options), "word", "other"
            ),
        )
    )
    assert actual and actual == [
        list(pair)
        for pair in combinations(sorted(words), 2)
        if are_one_edit_apart(*pair)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), min_size=4),
    st.lists(st.tuples(st.booleans(), st.integers(0, 4)), max_size=5),
)
def test_bidirectional_search_updates_forward_and_reverse_intervals(symbols, steps):
    text = np.array([*symbols, 4])
    forward_bwt = BurrowsWheelerTransform(text, 5)
    reverse_bwt = BurrowsWheelerTransform(text[::-1], 5)

    def find_ranks(sequence, pattern):
        rotations = sorted(
            np.roll(sequence, -offset)[: len(pattern)].tolist()
            for offset in range(len(sequence))
        )
        return [rank for rank, rotation in enumerate(rotations) if rotation == pattern]

    pattern, intervals = [], Intervals(
        np.array([0]), np.array([0]), np.array([len(text)])
    )
    for extend_left, symbol in steps:
        _, left_symbols, _ = forward_bwt.branch(intervals)
        assert left_symbols.tolist() == [
            candidate
            for candidate in range(5)
            if find_ranks(text, [candidate, *pattern])
        ]
        if extend_left:
            pattern, intervals = [symbol, *pattern], forward_bwt.extend(
                intervals, np.array([symbol])
            )
        else:
            pattern, intervals = [*pattern, symbol], reverse_bwt.extend(
                intervals.turned(), np.array([symbol])
            ).turned()
        assert (intervals.start + np.arange(intervals.size[0])).tolist() == find_ranks(
            text, pattern
        )
        assert (intervals.mirror + np.arange(intervals.size[0])).tolist() == find_ranks(
            text[::-1], pattern[::-1]
        )
        if not intervals.size[0]:
            break


@pytest.mark.parametrize("shard_symbols", [10**6, 300])
def test_finds_each_single_edit_pair_once_regardless_of_shard_count(
    cluster_like, shard_symbols
):
    rng = random.Random(5)
    words = {"".join(rng.choices("aab\0é😀", k=rng.randint(1, 9))) for _ in range(900)}
    assert_each_near_pair_once(cluster_like, words, shard_symbols=shard_symbols)


def test_common_prefix_does_not_cause_shard_skew(spark, monkeypatch):
    shard_sizes = []
    original_map_parts = spelling.map_parts

    def record_shard_sizes(df, *args):
        shard_sizes.extend(
            size
            for _, size in df.groupBy("shard").agg(F.sum(F.length("word"))).collect()
        )
        return original_map_parts(df, *args)

    monkeypatch.setattr(spelling, "map_parts", record_shard_sizes)
    suffixes = [
        "".join(letters)
        for length in (5, 6)
        for letters in product("abc", repeat=length)
    ]
    words = {f"common{suffix}" for suffix in suffixes}
    assert_each_near_pair_once(spark, words, shard_symbols=1000)
    assert max(shard_sizes) < 4000 < sum(map(len, words)) / 2


def test_variant_groups_match_brute_force_reference(cluster_like):
    rng = random.Random(3)
    counts = {
        "".join(rng.choices("abÉ", k=rng.randint(4, 7))): 2 ** rng.randint(0, 6)
        for _ in range(500)
    }
    expected = sort_rows(reference_variant_groups(counts))
    assert (
        collect_sorted_tuples(
            group_variants(
                make_word_occurrences(cluster_like, counts), shard_symbols=2000
            ),
            "*",
        )
        == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_resolves_preferred_forms_ties_and_roots(spark):
    counts = {
        "colour": 40,
        "color": 12,
        "colos": 6,
        "bolor": 7,
        "zebra": 9,
        "Éebra": 9,
        "debra": 3,
        "cobra": 2,
    }
    assert collect_sorted_tuples(
        group_variants(make_word_occurrences(spark, counts | {"colo": 99, None: 5})),
        "*",
    ) == sort_rows(
        [
            ("colour", None, "colour", 40, 1, None),
            ("color", "colour", "colour", 12, 3, 40),
            ("colos", "color", "colour", 6, 1, 12),
            ("bolor", None, "bolor", 7, 1, None),
            ("zebra", None, "zebra", 9, 2, None),
            ("Éebra", None, "Éebra", 9, 2, None),
            ("debra", "zebra", "zebra", 3, 2, 9),
        ]
    )


def test_handles_edge_case_documents(spark):
    long_word = "ab" * 2_000
    texts = [
        None,
        "",
        "ÉCOLE, École;Écoleā four",
        f"{long_word} " * 6 + f"{long_word}c " * 3,
        "plenty " * 300_000,
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), *[(None, "again" * 100_000)] * 3]
    ).withColumn("word", F.lit("extra"))
    expected = [
        ("École", None, 3),
        (long_word, None, 6),
        (f"{long_word}c", long_word, 3),
        ("plenty", None, 300_000),
    ]
    expected += [("again" * 100_000, None, 3)]
    assert collect_sorted_tuples(
        group_variants(extract_words(docs_df)), "word", "form", "n"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_variants(extract_words(make_documents(spark, []))).collect() == []


def test_rejects_dominance_ratio_of_one(spark):
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(make_word_occurrences(spark, {}), dominance=1)


def test_query_matches_reference_sql(spark, sample_dir, stated):
    assert_same_rows(
        queries.spelling_variants(spark, sample_dir), stated("spelling_variants")
    )
