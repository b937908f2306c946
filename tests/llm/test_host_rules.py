import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.urls import link_host
from postlens.llm import queries
from postlens.llm.beta_prior import STRONGEST, WEAKEST, BetaPrior, fit_priors
from postlens.llm.buffers import unpack_strings
from postlens.llm.host_rules import (
    HostThresholds,
    apply_rules,
    apply_host_verdicts,
    evaluate_documents,
    score_hosts,
)
from postlens.llm.text_counts import TEXT_COUNTS, count_texts
from tests.compare import assert_same_rows, get_formatted_plan
from tests.llm.tables import (
    make_documents,
    make_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a",
    "é",
    "😀",
    "#",
    "\n",
    "\r",
    "\x0b",
    "\x1c",
    "\xa0",
    "\0",
]


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_prior(trials, events):
    rates = events / trials
    weights = np.ones(len(trials))
    for _ in range(3):
        mean = np.average(rates, weights=weights)
        adjusted_weights = weights * (1 - weights / weights.sum())
        overdispersion = np.sum(weights * (rates - mean) ** 2) / (
            mean * (1 - mean)
        ) - np.sum(adjusted_weights / trials)
        correlation = np.clip(
            overdispersion / np.sum(adjusted_weights - adjusted_weights / trials),
            1 / (STRONGEST + 1),
            1 / (WEAKEST + 1),
        )
        weights = trials / (1 + correlation * (trials - 1))
    return mean, 1 / correlation - 1


def fit_event_prior(spark, trials, events):
    groups_df = make_df(
        spark, list(zip(trials, events)), trials=pa.int64(), events=pa.int64()
    )
    return fit_priors(groups_df, "trials", ["events"])["events"]


def generate_symbol_heavy_text(seed):
    """Generate text that fails only the symbols rule."""
    return generate_text(seed, 60).replace(" ", "# ")


@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS))))
def test_text_counts_match_reference(fragment_lists):
    texts = list(map("".join, fragment_lists))
    counts = count_texts(*unpack_strings(pa.array(texts, pa.string())))
    assert list(zip(*(counts[name] for name in TEXT_COUNTS))) == list(
        map(reference_counts, texts)
    )


def test_fit_recovers_true_prior_despite_large_outlier_group(spark):
    rng = np.random.default_rng(1)
    trials = rng.integers(1, 60, 4000)
    events = rng.binomial(trials, rng.beta(2, 8, len(trials)))
    trials = np.append(trials, 60_000)
    events = np.append(events, 50_000)
    prior = fit_event_prior(spark, trials.tolist(), events.tolist())
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)
    assert (prior.mean, prior.strength) == pytest.approx(
        reference_prior(trials, events)
    )


@pytest.mark.parametrize(
    ("trials", "events", "expected"),
    [
        ([], [], BetaPrior()),
        ([8], [2], BetaPrior(0.25)),
        ([1, 1], [0, 1], BetaPrior(0.5)),
        ([5, 9], [0, 0], BetaPrior(0)),
        ([8, 8], [0, 8], BetaPrior(0.5, WEAKEST)),
        ([8, 8], [4, 4], BetaPrior(0.5, pytest.approx(STRONGEST))),
    ],
)
def test_fit_handles_degenerate_groups(spark, trials, events, expected):
    assert fit_event_prior(spark, trials, events) == expected


def test_document_verdict_uses_smoothed_host_failure_rate(cluster_like):
    rng = random.Random(2)
    host_counts = {f"site{i}": (40, rng.randint(0, 6)) for i in range(30)}
    host_counts |= {
        "huge": (900, 9),
        "mixed": (100, 40),
        "farm": (100, 95),
        "unlucky": (3, 2),
    }
    pages = [
        (host, page < failures)
        for host, (total, failures) in host_counts.items()
        for page in range(total)
    ]
    rows = [
        (
            n,
            generate_symbol_heavy_text(n) if failed else generate_text(n, 60),
            f"https://WWW.{host}/{n}",
        )
        for n, (host, failed) in enumerate(pages)
    ]
    evaluated_df = evaluate_documents(
        make_documents(cluster_like, rows), link_host(F.col("source"))
    )

    mean, strength = reference_prior(*np.array(list(host_counts.values())).T)
    rates = {
        host: (failures + mean * strength) / (total + strength)
        for host, (total, failures) in host_counts.items()
    }
    assert dict(
        collect_sorted_tuples(evaluated_df, "host", "host_rate")
    ) == pytest.approx(rates)
    verdicts = dict(collect_sorted_tuples(evaluated_df, "host", "host_verdict"))
    assert [verdicts[host] for host in ("huge", "mixed", "farm")] == [
        "trusted",
        "watched",
        "blocked",
    ]
    assert rates["unlucky"] < 0.5 and verdicts["unlucky"] == "watched"
    expected = [
        (n, rates[host] <= (0.1 if failed else 2 / 3))
        for n, (host, failed) in enumerate(pages)
    ]
    assert collect_sorted_tuples(evaluated_df, "doc_id", "kept") == sort_rows(expected)
    assert (
        "Broadcast" not in get_formatted_plan(evaluated_df)
        and "text" not in evaluated_df.columns
    )


def test_host_scores_include_rule_rates_and_apply_to_new_documents(spark):
    host_scores_df = score_hosts(
        apply_rules(
            make_documents(
                spark, [(n, generate_symbol_heavy_text(n), "farm") for n in range(20)]
            )
        )
    )
    assert [
        (row.rule_rates.symbols, row.rule_rates.short)
        for row in host_scores_df.collect()
    ] == [(1, 0)]
    new_docs = apply_rules(
        make_documents(
            spark,
            [
                (1, generate_text(1, 60), "farm"),
                (2, generate_symbol_heavy_text(2), "new"),
            ],
        )
    )
    assert collect_sorted_tuples(
        apply_host_verdicts(new_docs, host_scores_df), "doc_id", "kept"
    ) == [(1, False), (2, True)]


def test_handles_edge_case_rows(spark):
    half_repeated = " ".join(f"word{n}" for n in range(50)) + " more" * 50
    texts = [
        None,
        "",
        " \n",
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        f"{half_repeated} more",
        generate_text(2, 400_000),
        "ab" * 2_000_000,
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    rows += [
        (None, generate_symbol_heavy_text(3), None),
        (20, generate_text(4, 60), "a"),
        (20, generate_text(4, 60), "a"),
    ]
    conflicting_columns = dict.fromkeys(
        ["host", "kept", "n_words", "failed_rules", "documents"], F.lit("extra")
    )
    evaluated_df = evaluate_documents(
        make_documents(spark, rows).withColumns(conflicting_columns)
    )
    expected_counts = [
        (doc_id, *reference_counts(text or "")) for doc_id, text, _ in rows
    ]
    assert collect_sorted_tuples(evaluated_df, "doc_id", *TEXT_COUNTS) == sort_rows(
        expected_counts
    )
    assert collect_sorted_tuples(evaluated_df.where("kept"), "doc_id") == sort_rows(
        (n,) for n in (4, 5, 7, None, 20, 20)
    )
    assert collect_sorted_tuples(
        evaluated_df.where("doc_id is null"), "host_rate", "host_verdict"
    ) == [(None, None)]


def test_rate_equal_to_threshold_does_not_block_host(spark):
    docs = make_documents(
        spark, [(1, generate_text(1, 60), "a"), (2, generate_symbol_heavy_text(2), "a")]
    )
    evaluated_df = evaluate_documents(
        docs, tolerance=HostThresholds(watched=0.25, blocked=0.5)
    )
    assert collect_sorted_tuples(evaluated_df, "host_rate", "kept") == [
        (0.5, False),
        (0.5, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_keeps_high_quality_documents(
    spark, sample_dir, stated, sample
):
    verdicts_df = queries.rule_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df, stated("rule_verdicts"))
    kept_by_id = dict(
        collect_sorted_tuples(verdicts_df.where("not base_failed"), "doc_id", "kept")
    )
    high_quality_kept = [
        kept_by_id[row["doc_id"]]
        for row in sample("labels")
        if row["quality"] and row["doc_id"] in kept_by_id
    ]
    assert np.mean(high_quality_kept) > 0.97
