import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import quality, queries
from postlens.llm.lexicon import Lexicon
from postlens.llm.logistic import Logistic
from postlens.llm.quality import (
    VIEWS,
    TrainingConfig,
    apply_model,
    co_train,
    drop_low_quality,
    score_quality,
)
from tests.llm.tables import (
    make_documents,
    make_df,
    generate_text,
    collect_sorted_tuples,
)


def make_labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def generate_low_quality_text(seed, words=60):
    return generate_text(seed, words).upper().replace(" ", "!! ")


def build_feature_views(docs_df, labels_df):
    return quality.extract_view_features(
        docs_df, *quality.fit_lexicon(docs_df, labels_df)
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    targets = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    model = Logistic.fit(features, targets)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir, sample):
    docs_df, labels_df = (
        queries.read_input(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = dict(
        collect_sorted_tuples(
            score_quality(docs_df, labels_df.where("doc_id % 2 = 0")), "doc_id", "score"
        )
    )
    held_out = [
        (scores[row["doc_id"]], row["quality"])
        for row in sample("labels")
        if row["doc_id"] % 2
    ]
    assert np.mean([score >= 0.5 for score, label in held_out if label]) > 0.98
    assert np.mean([score < 0.5 for score, label in held_out if not label]) > 0.9
    assert np.mean([(score - label) ** 2 for score, label in held_out]) < 0.02


def test_rejects_text_with_randomized_letters(spark, sample_dir, sample):
    positive_ids = {row["doc_id"] for row in sample("labels") if row["quality"]}
    rng = random.Random(1)
    rows = [
        (row["doc_id"], row["text"], row["source"], row["lang"], row["n_chars"])
        for row in sample("documents")
    ]
    # The noisy documents are synthetic test data.
    noisy_rows = [
        (~n, re.sub("[a-z]", lambda _: rng.choice("qxzjkvw"), text), *meta)
        for n, text, *meta in rows
    ]
    scored_df = score_quality(
        make_documents(spark, rows + noisy_rows),
        queries.read_input(spark, sample_dir, "labels"),
    )
    keep = dict(collect_sorted_tuples(scored_df, "doc_id", "keep"))
    assert (
        np.mean([keep[~doc_id] for doc_id in positive_ids]) < 0.1
        and np.mean([keep[doc_id] for doc_id in positive_ids]) > 0.98
    )


def test_lexicon_uses_leave_one_out_features_for_training_text(spark):
    rows = [(generate_text(seed, 30).encode(), seed % 2) for seed in range(40)]
    dfs = (
        make_df(spark, subset, text=pa.binary(), label=pa.int32())
        for subset in (rows, rows[:-1])
    )
    full_lexicon, reduced_lexicon = map(Lexicon.of, dfs)
    assert full_lexicon.describe(*rows[-1]) == pytest.approx(
        reduced_lexicon.describe(rows[-1][0]), abs=0.005
    )


def test_co_training_matches_reference_implementation(spark, sample_dir, sample):
    docs_df, labels_df = (
        queries.read_input(spark, sample_dir, name) for name in ("documents", "labels")
    )
    views_df = build_feature_views(docs_df, labels_df)
    config = TrainingConfig(per_exchange=20)
    rows = (
        views_df.where("has_words")
        .selectExpr("*", "xxhash64(0, key) as lot")
        .orderBy("lot")
        .collect()
    )
    label_by_id = {row["doc_id"]: row["quality"] for row in sample("labels")}
    labelled = [
        (row, label_by_id[row.key.doc_id])
        for row in rows
        if row.key.doc_id in label_by_id
    ]
    unlabelled = [row for row in rows if row.key.doc_id not in label_by_id]
    examples = {
        view: [(row[view], label, 1) for row, label in labelled] for view in VIEWS
    }
    examples["content"] += [
        (row.noise, 0, config.pseudo_trust) for row, _ in labelled if row.noise
    ]

    def fit_models():
        return {
            view: Logistic.fit(*map(np.array, zip(*examples[view]))) for view in VIEWS
        }

    for _ in range(config.exchanges):
        used_hashes, models = set(), fit_models()
        for (teacher, model), student in zip(models.items(), reversed(VIEWS)):
            for label in (0, 1):
                logits = {
                    row.lot: model.log_odds(np.array(row[teacher])) * (2 * label - 1)
                    for row in unlabelled
                }
                confident = sorted(
                    (row for row in unlabelled if logits[row.lot] >= math.log(9)),
                    key=lambda row: -logits[row.lot],
                )
                confident = [
                    row
                    for row in confident
                    if not label
                    or models[student].log_odds(np.array(row[student])) >= 0
                ]
                pseudo_labelled = confident[
                    : math.ceil(
                        20 * np.mean([target == label for _, target in labelled])
                    )
                ]
                examples[student] += [
                    (row[student], label, config.pseudo_trust)
                    for row in pseudo_labelled
                ]
                used_hashes |= {row.lot for row in pseudo_labelled}
        unlabelled = [row for row in unlabelled if row.lot not in used_hashes]
    trained_model = co_train(views_df, labels_df, config)
    assert (
        trained_model.received["metadata"]
        == len(examples["metadata"]) - len(labelled)
        > 0
    )
    assert (
        np.corrcoef(
            trained_model.views["content"].weights, fit_models()["content"].weights
        )[0, 1]
        > 1 - 1e-6
    )


def test_co_training_learns_patterns_missing_from_labelled_data(cluster_like):
    # Labelled spam is uppercase and comes from a content farm. Pipe-separated pages share that source but have no labels.
    generators = [
        lambda seed: generate_text(seed, 60),
        lambda seed: generate_low_quality_text(seed).replace(" ", "\n"),
        lambda seed: generate_text(seed, 30).replace(" ", " |\n"),
    ]
    rows = [
        (
            n,
            generators[n % 3](n),
            *(("farm", "xx", 40) if n % 3 else ("web", "en", 400)),
        )
        for n in range(600)
    ]
    labels_df = make_labels(
        cluster_like,
        [(doc_id, 1 - doc_id % 3) for doc_id in range(570) if doc_id % 3 < 2],
    )
    views_df = build_feature_views(make_documents(cluster_like, rows), labels_df)
    baseline, co_trained = (
        co_train(views_df, labels_df, TrainingConfig(exchanges=rounds))
        for rounds in (0, 3)
    )
    assert not any(baseline.received.values()) and all(co_trained.received.values())

    def score_pipe_separated_docs(model):
        return np.mean(
            collect_sorted_tuples(
                apply_model(views_df, model).where("doc_id % 3 = 2"), "content_score"
            )
        )

    assert (
        score_pipe_separated_docs(co_trained)
        < 0.1
        < 0.5
        < score_pipe_separated_docs(baseline)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (
            doc_id,
            (generate_text if doc_id % 2 else generate_low_quality_text)(
                doc_id, 20 + doc_id**2
            ),
            "web",
        )
        for doc_id in range(60)
    ]
    edge_cases = [
        (70, None),
        (71, ""),
        (72, " \n"),
        (73, generate_text(1, 100_000)),
        (74, generate_low_quality_text(1, 100_000)),
    ]
    edge_cases += [
        (75, generate_text(2, 60)),
        (75, generate_text(2, 60)),
        (75, generate_low_quality_text(3)),
        (None, generate_text(4, 60), None, None, -5),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (3, 0),
        (None, 0),
        (5, None),
        (7, 9),
        (99, 0),
    ]
    docs_df = make_documents(spark, rows + edge_cases)
    filtered_df = drop_low_quality(docs_df, make_labels(spark, labels))
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        doc_id or 0 for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")
    ) == [0, *range(1, 60, 2), 73, 75, 75]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_documents_with_words_when_a_class_is_missing(spark, labels):
    docs_df = make_documents(spark, [(1, "words"), (2, None)]).select("doc_id", "text")
    scored_df = score_quality(docs_df, make_labels(spark, labels))
    assert collect_sorted_tuples(scored_df, "doc_id", "score", "keep") == [
        (1, 0.5, True),
        (2, 0.0, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            make_documents(spark, []), make_labels(spark, [(1, 1), (2, 0)])
        ).collect()
        == []
    )


def test_query_scores_every_document(spark, sample_dir, sample):
    scored_rows = collect_sorted_tuples(
        queries.quality_scores(spark, sample_dir), "doc_id", "score", "keep"
    )
    assert sorted(doc_id for doc_id, _, _ in scored_rows) == sorted(
        row["doc_id"] for row in sample("documents")
    )
    assert all(
        0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep in scored_rows
    )
