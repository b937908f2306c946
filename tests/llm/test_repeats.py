import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import queries
from postlens.llm.buffers import unpack_strings
from postlens.llm.prefix_free import Parse, sort_windows
from postlens.llm.repeats import remove_duplicate_substrings
from postlens.llm.stretches import split_into_segments
from tests.llm.tables import (
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"abcabcab", b"bbbbbbbbbbbb"]
)
TEXTS = st.lists(
    st.lists(BYTE_FRAGMENTS, min_size=1, max_size=30).map(b"".join),
    min_size=1,
    max_size=6,
)


def sliding_windows(text, window_size):
    return [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]


def reference_removal(rows, window_size):
    """Yield (doc_id, n_bytes, removed spans, remaining bytes) per document by brute-force window counting."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, text in texts for window in sliding_windows(text, window_size)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, window_size)):
            if counts[window] > 1:
                duplicate_mask[start : start + window_size] = b"\x01" * window_size
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask)
        ], remaining


def assert_removal_matches_reference(spark, rows, window_size, **options):
    result_rows = remove_duplicate_substrings(
        make_documents(spark, rows), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_removal(rows, window_size))


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.integers(2, 40), st.integers(1, 8), st.integers(1, 12))
def test_prefix_free_parse_sorts_windows_lexicographically(
    texts, window_size, overlap, spacing
):
    data, offsets = unpack_strings(pa.array(texts))
    starts, equals_next = sort_windows(
        data, Parse.of(data, offsets, overlap, spacing), window_size
    )
    sorted_windows = [data[start : start + window_size].tobytes() for start in starts]
    assert sorted_windows == sorted(
        window for text in texts for window in sliding_windows(text, window_size)
    )
    assert equals_next.tolist() == [
        left == right for left, right in zip(sorted_windows, sorted_windows[1:])
    ]


def test_repetitive_text_produces_small_dictionary():
    data, offsets = unpack_strings(
        pa.array([f"{i} {generate_text(1, 500)}" for i in range(100)])
    )
    assert len(Parse.of(data, offsets).dictionary) < len(data) / 10


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 12), st.integers(1, 20))
def test_duplicate_windows_map_to_same_candidate_bucket(
    texts, anchor_size, extra_bytes
):
    window_size = anchor_size + extra_bytes
    buckets_by_window = {}
    weights = Counter()
    batch = pa.record_batch({"row": list(range(len(texts))), "content": texts})
    for segment in (
        row
        for segments in split_into_segments([batch], window_size, anchor_size)
        for row in segments.to_pylist()
    ):
        weights[segment["bucket"]] += 1 + segment["may_echo"]
        for window in sliding_windows(
            texts[segment["row"]][segment["start"] :][: segment["size"]], window_size
        ):
            buckets_by_window.setdefault(window, []).append(segment["bucket"])
    counts = Counter(
        window for text in texts for window in sliding_windows(text, window_size)
    )
    assert {
        window: len(buckets) for window, buckets in buckets_by_window.items()
    } == counts
    assert all(
        len(set(buckets)) == 1 and (len(buckets) == 1 or weights[buckets[0]] > 1)
        for buckets in buckets_by_window.values()
    )


def test_handles_edge_case_rows(cluster_like):
    passage = sha256(b"x").hexdigest() + generate_text(1, 99).encode().hex()[:136]
    short_text = generate_text(2, 18)
    long_text = generate_text(3, 40_000)
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:199]})"),
        (4, None),
        (5, ""),
        (6, "a" * 200),
        (7, "b" * 201),
        (8, "é" + "xyz" * 30_000),
        (9, f"{long_text} {long_text[70_000:70_300]}"),
        (10, short_text),
        (10, short_text),
        (10, short_text),
        (None, generate_text(4, 60)),
        (None, generate_text(4, 60)),
        (None, generate_text(5, 60)),
        (11, f"é{generate_text(6, 60)}é"),
        (12, f"ĩ{generate_text(6, 60)}è"),
    ]
    assert_removal_matches_reference(cluster_like, rows, 200)


def test_splitting_skewed_bucket_preserves_results(spark):
    shared_text = generate_text(0, 12)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 170, 6)} {shared_text} {generate_text(-doc_id, 6)}",
        )
        for doc_id in range(300)
    ]
    assert_removal_matches_reference(spark, rows, 90, shard_bytes=2_000)


def test_hash_collisions_do_not_affect_results(spark):
    shared_text = generate_text(0, 12)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 40, 6)} {shared_text} {generate_text(-doc_id % 50, 6)}",
        )
        for doc_id in range(120)
    ]
    assert_removal_matches_reference(spark, rows + rows[:2], 120, digest=len)


@pytest.mark.parametrize("rows", [[], [(1, "short")], [(1, generate_text(1, 200))]])
def test_handles_input_without_duplicates(spark, rows):
    assert_removal_matches_reference(spark, rows, 200)


def test_query_matches_brute_force_reference(spark, sample_dir, sample):
    reference_rows = reference_removal(
        [(row["doc_id"], row["text"]) for row in sample("documents")], 200
    )
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in reference_rows
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, sample_dir), "*"
    ) == sort_rows(expected)
