import pytest

from postlens.llm import documents as operations
from postlens.llm.documents import document_key, drop_rows
from postlens.llm.exact_dedup import drop_duplicates
from postlens.operators.joins import FILTER_WORDS, split_by_requests
from tests.llm.tables import make_documents, sort_rows, collect_sorted_tuples

DISTINCT_ROWS = [(i, f"text {i}") for i in range(500)]


@pytest.fixture(params=[FILTER_WORDS, 1], ids=["roomy filter", "full filter"])
def joined_rows(request, monkeypatch):
    """Return a predicate that checks how many rows pass the prefilter and reach the exact join.

    The default-size filter must pass exactly ``min_rows``; a saturated one, more than twice as many.
    """
    candidate_counts = []

    def split_spy(table, requests, key):
        candidates_df, unmatched_df = split_by_requests(
            table, requests, key, request.param
        )
        candidate_counts.append(candidates_df.count())
        return candidates_df, unmatched_df

    monkeypatch.setattr(operations, "split_by_requests", split_spy)
    return lambda min_rows: (
        candidate_counts[0] == min_rows
        if request.param > 1
        else candidate_counts[0] > 2 * min_rows
    )


def test_drop_duplicates_prefilters_rows_before_join(cluster_like, joined_rows):
    duplicates = [(1_000 + doc_id, text) for doc_id, text in DISTINCT_ROWS[:50]]
    deduplicated_df = drop_duplicates(
        make_documents(cluster_like, DISTINCT_ROWS + duplicates + DISTINCT_ROWS[48:52])
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        DISTINCT_ROWS
    )
    assert joined_rows(50 + 2 * 4)


def test_drop_rows_prefilters_rows_before_join(cluster_like, joined_rows):
    valid_rows = [*DISTINCT_ROWS, DISTINCT_ROWS[0], (None, None)]
    rejected_rows = [(i or None, "junk") for i in range(50)]
    docs = make_documents(cluster_like, valid_rows + rejected_rows + rejected_rows[:2])
    filtered_df = drop_rows(docs, docs.where("text = 'junk'").select(document_key()))
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == sort_rows(valid_rows)
    assert joined_rows(52)
