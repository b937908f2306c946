import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from postlens.llm import queries
from postlens.llm.exact_dedup import drop_duplicates, find_duplicates, hash_128
from tests.compare import assert_same_rows
from tests.llm.tables import (
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

LONG_TEXT = generate_text(1, 300_000)
ROWS = [
    (5, "a  b"),
    (3, "a\t\r\n\x0b\x0cb"),
    (4, "a\xa0b"),
    (6, " a b"),
    (7, "A b"),
    (8, None),
    (9, ""),
    (-1, "twice"),
    (-1, "twice"),
    (-1, "same id, other text"),
    (None, "a b"),
    (None, "no id"),
    (10, LONG_TEXT),
    (11, LONG_TEXT),
    (12, LONG_TEXT + "."),
]
EXPECTED = [
    (5, 3, 3, False),
    (3, 3, 3, True),
    (4, 4, 1, True),
    (6, 6, 1, True),
    (7, 7, 1, True),
    (8, 8, 2, True),
    (9, 8, 2, False),
    (-1, -1, 2, True),
    (-1, -1, 2, False),
    (-1, -1, 1, True),
    (None, 3, 3, False),
    (None, None, 1, True),
    (10, 10, 2, True),
    (11, 10, 2, False),
    (12, 12, 1, True),
]


@pytest.mark.parametrize(
    "content_hash", [hash_128, lambda content: F.length(content) % 2]
)
def test_groups_by_content_despite_hash_collisions(cluster_like, content_hash):
    result_df = find_duplicates(
        make_documents(cluster_like, ROWS), content_hash=content_hash
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(EXPECTED)
    assert collect_sorted_tuples(result_df.where("doc_id = 3"), "text_sha256") == [
        (sha256(b"a b").hexdigest(),)
    ]


def test_duplicate_groups_match_reference(spark):
    rng, groups = random.Random(1), defaultdict(list)
    rows = [
        (i, "".join(rng.choices("aé \t\n\x1c", k=rng.randrange(5)))) for i in range(600)
    ]
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text)].append(doc_id)
    expected = [(doc_id, ids[0], len(ids)) for ids in groups.values() for doc_id in ids]
    assert collect_sorted_tuples(
        find_duplicates(make_documents(spark, rows)), "doc_id", "keep_id", "group_size"
    ) == sort_rows(expected)


def test_drop_duplicates_preserves_columns_and_original_text(spark):
    docs = make_documents(
        spark, [(2, "a b", "x"), (1, "a\nb", "y"), (1, "a\nb", "z"), (None, None, None)]
    )
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "source", "key"
    ) == [(1, "a\nb", "z", "extra"), (None, None, None, "extra")]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicates(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir, stated):
    assert_same_rows(queries.exact_copies(spark, sample_dir), stated("exact_copies"))
