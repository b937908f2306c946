from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.llm import queries
from postlens.llm.mixing import (
    apply_mix,
    mix_documents,
    plan_mix,
    cyclic_source_weights,
)
from postlens.llm.steps import checkpoint_step
from tests.compare import collect_rows
from tests.llm.tables import make_documents, sort_rows, collect_sorted_tuples


def make_weights(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark, [(1, "", source) for source in ["b", None, "Z", "é", "", "b"]]
    )
    expected = [("", 5.0), ("Z", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]
    assert collect_sorted_tuples(
        cyclic_source_weights(docs, (5, 2, 1)), "*"
    ) == sort_rows(expected)


def test_redistributes_excess_until_no_target_exceeds_cap(cluster_like):
    doc_counts = {"a": 2, "b": 30, "c": 168}
    rows = [
        (ord(source) * 1000 + n, "w " * 5, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    docs = make_documents(cluster_like, rows)
    plan, repartitioned_plan = (
        queries.plan_source_mix(df) for df in (docs, docs.repartition(5))
    )
    totals_df = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    assert collect_sorted_tuples(totals_df, "*") == [
        ("a", 10, 30, 30, 3),
        ("b", 150, 450, 450, 3),
        ("c", 840, 520, 520, 1),
    ]
    assert collect_sorted_tuples(plan, "*") == collect_sorted_tuples(
        repartitioned_plan, "*"
    )


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    docs = make_documents(spark, [(i, "one two", "a") for i in range(6000)])
    plans = [
        plan_mix(
            docs,
            make_weights(spark, a=1),
            1.4,
            preference=F.col("doc_id") % 2,
            seed=seed,
        )
        for seed in (1, 2)
    ]
    samples = [collect_rows(plan) for plan in plans]
    for rows in samples:
        assert Counter(row["copies"] for row in rows) == {1: 3600, 2: 2400}
        for parity, probability in enumerate((0.2, 0.6)):
            group_rows = [row for row in rows if row["doc_id"] % 2 == parity]
            assert group_rows[0]["chance"] == pytest.approx(probability)
            assert sum(row["copies"] - 1 for row in group_rows) / 3000 == pytest.approx(
                probability, abs=0.025
            )
    assert (
        len(
            {
                frozenset(row["doc_id"] for row in rows if row["copies"] == 2)
                for rows in samples
            }
        )
        == 2
    )


def test_sample_selects_rows_with_lowest_odds_ratio(spark):
    docs = make_documents(spark, [(i, "one two", "a") for i in range(500)])
    plan = plan_mix(
        docs, make_weights(spark, a=1), 2.3, preference=F.col("doc_id") / 499, seed=3
    )
    rows = collect_rows(plan.withColumn("lot", F.xxhash64(F.lit(3), "key")))

    def odds_ratio(row):
        uniform = row["lot"] % 2**64 / 2**64
        probability = 0.3 + 0.3 * (row["doc_id"] / 499 - 0.5)
        return uniform / (1 - uniform) / (probability / (1 - probability))

    assert [row["copies"] for row in sorted(rows, key=odds_ratio)] == [3] * 150 + [
        2
    ] * 350


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x\ty\xa0z", "a"),
        (3, "x\ty\xa0z", "a"),
        (None, "x", "a"),
    ]
    rows += [(4, "w " * 200_000, None), (5, " ", "blank"), (6, "not wanted", "other")]
    docs = make_documents(spark, rows)
    weights = spark.createDataFrame(
        [("a", 1.0), (None, 1.0), ("blank", 1.0)], "source string, weight double"
    )
    plan = plan_mix(docs, weights)
    assert collect_sorted_tuples(
        plan, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 0, 5, 15, 0),
        (2, 0, 5, 15, 0),
        (3, 2, 5, 15, 6),
        (3, 2, 5, 15, 6),
        (4, 200_000, 200_000, 199_992, 200_000),
        (5, 0, 0, 0, 0),
        (6, 2, 2, 0, 0),
        (None, 1, 5, 15, 3),
    ]
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id")
    ) == {1: 3, 2: 3, 3: 6, 4: 1, None: 3}
    assert collect_sorted_tuples(
        mix_documents(docs, weights), "*"
    ) == collect_sorted_tuples(mixed_df, "*")


def make_varied_rows(count):
    return [
        (i, "w " * (i * 7 % 90), ["a", "b", "c", None, "a"][i % 5])
        for i in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_cutoff_sampling_matches_mix_plan(cluster_like, broadcast_bytes):
    rows = (
        make_varied_rows(1500)
        + make_varied_rows(60) * 2
        + [(7, "much copied", "b")] * 800
        + [(None, None, "c")]
    )
    docs = make_documents(cluster_like, rows).withColumns(
        dict.fromkeys(["cutoff", "origin", "n_rows", "words"], F.lit("x"))
    )
    weights = cyclic_source_weights(docs, (5, 2, 1))
    mix_options = {"share": 1.1, "preference": F.col("doc_id") % 10 / 9, "seed": 4}
    expected = collect_sorted_tuples(
        apply_mix(docs, plan_mix(docs, weights, **mix_options)), "*"
    )
    mixed_df = mix_documents(
        docs, weights, **mix_options, broadcast_bytes=broadcast_bytes
    )
    assert (
        mixed_df.dtypes == docs.dtypes
        and collect_sorted_tuples(mixed_df, "*") == expected
    )
    assert {1, 2, 3} <= set(Counter(expected).values()) and len(set(expected)) < 1500


def test_mixing_avoids_shuffling_text_and_counts_words_once(cluster_like):
    docs = checkpoint_step(make_documents(cluster_like, make_varied_rows(600)))
    mixed_df = queries.apply_source_mix(docs)
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert (
        physical_plan.count("Exchange")
        == physical_plan.count("BroadcastExchange")
        == physical_plan.count("regexp_extract_all")
        == 1
    )
    assert collect_sorted_tuples(mixed_df, "*") == collect_sorted_tuples(
        apply_mix(docs, queries.plan_source_mix(docs)), "*"
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.plan_source_mix(make_documents(spark, [])).count() == 0
    assert queries.apply_source_mix(make_documents(spark, [])).count() == 0


def test_query_samples_each_source_close_to_target_size(spark, sample_dir, sample):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split()) for row in sample("documents")
    }
    rows = collect_rows(queries.source_mix(spark, sample_dir))
    sampled_words = Counter()
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts and len(
        rows
    ) == len(word_counts)
    for row in rows:
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        sampled_words[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in rows}
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(targets))}
    words_per_weight = sum(word_counts.values()) / sum(weights.values())
    assert targets == pytest.approx(
        {source: weight * words_per_weight for source, weight in weights.items()}
    )
    assert sampled_words == pytest.approx(targets, rel=0.05)
