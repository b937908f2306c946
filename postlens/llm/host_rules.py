"""Host-level quality filtering: a host's failure rate determines how strictly its documents are filtered."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.beta_prior import fit_priors
from postlens.llm.steps import checkpoint_step
from postlens.llm.text_counts import TEXT_COUNTS, with_text_counts
from postlens.operators.joins import lookup_join

TRUSTED = "trusted"
WATCHED = "watched"
BLOCKED = "blocked"


@dataclass(frozen=True)
class Rule:
    """A quality check on a document's ``TEXT_COUNTS``. Failing a ``hard`` rule drops the document on any host."""

    name: str
    fails: Callable[[], Column]
    hard: bool = False


# The soft rule thresholds come from J. Rae et al., "Scaling language models" (2021), appendix A.
RULES = (
    Rule("short", lambda: F.col("n_words") < 50, hard=True),
    Rule(
        "repetitive",
        lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        hard=True,
    ),
    Rule("symbols", lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words")),
    Rule("repeated_lines", lambda: 100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
    Rule(
        "word_length",
        lambda: ~F.col("word_chars").between(
            3 * F.col("n_words"), 10 * F.col("n_words")
        ),
    ),
)


@dataclass(frozen=True)
class HostThresholds:
    """The smoothed failure rates above which a host is ``watched`` or ``blocked``."""

    watched: float = 0.1
    blocked: float = 2 / 3


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Sequence[Rule] = RULES,
    tolerance: HostThresholds = HostThresholds(),
) -> DataFrame:
    """Apply the rules to each document, score each host, and use both results to decide which documents to keep.

    ``host`` identifies a document's site, such as ``functions.urls.link_host(F.col("url"))``. A document that
    fails a hard rule is always rejected. Of the rest, a trusted host keeps all, a watched host keeps only
    those that pass every rule, and a blocked host keeps none.

    Returns one row per input row: ``doc_id``, the ``TEXT_COUNTS``, ``failed_rules``, ``base_failed`` (a
    hard rule failed), ``kept``, ``host``, ``host_rate`` and ``host_verdict``. Texts are read once, in full,
    and never shuffled. Host counts use partial aggregation, so no host is collected into a single task.

    A null text has no words, so it is too short. Documents with a null host are treated as unrelated:
    they are excluded from the rates, get a null rate and verdict, and are subject to hard rules only. A rate
    equal to a threshold does not exceed it. Duplicate rows are each counted, and ids may be null. Other
    columns are ignored, and empty input returns no rows.
    """
    rule_results = checkpoint_step(apply_rules(docs, host, rules))
    return apply_host_verdicts(
        rule_results, score_hosts(rule_results, rules, tolerance)
    )


def apply_rules(
    docs: DataFrame, host: Column | str = "source", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return ``doc_id``, ``host``, the ``TEXT_COUNTS``, ``failed_rules`` and ``base_failed`` for each document."""
    host_col = (
        (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")
    )
    counts = with_text_counts(
        docs.select(F.col("doc_id").cast("bigint"), host_col, "text")
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.fails(), rule.name) for rule in rules))
    )
    hard_rules = F.lit([rule.name for rule in rules if rule.hard]).cast("array<string>")
    return counts.withColumn("failed_rules", failed_rules).withColumn(
        "base_failed", F.arrays_overlap("failed_rules", hard_rules)
    )


def score_hosts(
    rule_results: DataFrame,
    rules: Sequence[Rule] = RULES,
    tolerance: HostThresholds = HostThresholds(),
) -> DataFrame:
    """Aggregate the output of ``apply_rules`` by ``host``. The result can be saved and applied to a later crawl.

    Each row has the number of ``documents``, the number ``failing`` any rule, the smoothed failure rate
    ``host_rate``, the ``host_verdict``, and ``rule_rates``, the smoothed per-rule rates that explain it. Each
    rate has its own beta prior, fitted across all hosts, so that a few bad pages do not block a small site.
    """
    failure_flags = {
        f"failing_{i}": F.array_contains("failed_rules", rule.name)
        for i, rule in enumerate(rules)
    }
    failure_flags["failing"] = F.size("failed_rules") > 0
    counts = (F.count_if(flag).alias(name) for name, flag in failure_flags.items())
    hosts = checkpoint_step(
        rule_results.where(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("documents"), *counts)
    )
    priors = fit_priors(hosts, "documents", list(failure_flags))
    *rule_rates, rate = (
        prior.shrink(F.col(name), F.col("documents")) for name, prior in priors.items()
    )
    verdict = (
        F.when(rate > tolerance.blocked, BLOCKED)
        .when(rate > tolerance.watched, WATCHED)
        .otherwise(TRUSTED)
    )
    return hosts.select(
        "host",
        "documents",
        "failing",
        rate.alias("host_rate"),
        verdict.alias("host_verdict"),
        F.struct(
            *(rule_rate.alias(rule.name) for rule, rule_rate in zip(rules, rule_rates))
        ).alias("rule_rates"),
    )


def apply_host_verdicts(rule_results: DataFrame, host_scores: DataFrame) -> DataFrame:
    """Join the output of ``score_hosts`` to that of ``apply_rules``. Unscored hosts are treated as trusted."""
    verdict = F.coalesce("host_verdict", F.lit(TRUSTED))
    is_allowed = (verdict == TRUSTED) | (
        (verdict == WATCHED) & (F.size("failed_rules") == 0)
    )
    return lookup_join(
        rule_results, host_scores.select("host", "host_rate", "host_verdict"), ["host"]
    ).select(
        "doc_id",
        *TEXT_COUNTS,
        "failed_rules",
        "base_failed",
        (~F.col("base_failed") & is_allowed).alias("kept"),
        "host",
        "host_rate",
        "host_verdict",
    )
