"""Derive the fetch status and history of requested URLs from the fetch log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import seconds_between
from postlens.operators.joins import lookup_join
from postlens.operators.logs import FETCH_ORDER, is_successful_response, has_page_body
from postlens.operators.ordering import number_rows
from postlens.scratch import materialize

STALE_AFTER = timedelta(days=30)


def fetch_outcome() -> Column:
    """Classify a fetch as parsed, no_answer, no_body or http_error."""
    return (
        F.when(has_page_body(), "parsed")
        .when(F.isnull("http_status"), "no_answer")
        .when(is_successful_response(), "no_body")
        .otherwise("http_error")
    )


def with_fetch_sequence(candidates: DataFrame, group_key: str) -> DataFrame:
    """Return each group's URLs as ``url``, with a 1-based ``seq`` in code-point order."""
    urls = candidates.select(group_key, F.col("fetched_url").alias("url"))
    return number_rows(urls, [group_key], ["url"], "seq").select(
        group_key, "url", F.col("seq").cast("int")
    )


def summarise_fetch_history(fetches: DataFrame) -> DataFrame:
    """Return ``attempts``, ``last_attempt`` and ``last_page`` (null if no page was fetched) per URL."""
    page_bytes = (
        F.when(has_page_body(), F.octet_length("html"))
        .cast("bigint")
        .alias("html_bytes")
    )
    attempts = fetches.select(
        "fetched_url", *FETCH_ORDER, "http_status", page_bytes
    ).distinct()
    return attempts.groupBy("fetched_url").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct(*FETCH_ORDER, "http_status")).alias("last_attempt"),
        F.max(
            F.when(F.isnotnull("html_bytes"), F.struct(*FETCH_ORDER, "html_bytes"))
        ).alias("last_page"),
    )


def with_page_status(candidates: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each candidate's ``status`` (fetched, failed or missing), attempt count and latest page metadata."""
    status = (
        F.when(F.isnotnull("last_page"), "fetched")
        .when(F.isnotnull("attempts"), "failed")
        .otherwise("missing")
    )
    return lookup_join(
        candidates, summarise_fetch_history(fetches), ["fetched_url"]
    ).select(
        *candidates.columns,
        status.alias("status"),
        F.zeroifnull("attempts").alias("attempts"),
        "last_page.fetch_id",
        "last_page.fetched_at",
        "last_page.html_bytes",
    )


def build_refetch_queue(
    requests: DataFrame, fetches: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return the requested URLs that were never fetched, always failed, or are stale as of the latest log entry."""
    history = materialize(summarise_fetch_history(fetches))
    latest_fetch_time = history.select(F.max("last_attempt.fetched_at")).scalar()
    age_seconds = seconds_between(F.col("last_page.fetched_at"), latest_fetch_time)
    reason = (
        F.when(F.isnull("attempts"), "never_fetched")
        .when(F.isnull("last_page"), "failed")
        .when(age_seconds > stale_after.total_seconds(), "stale")
    )
    request_counts = requests.groupBy("fetched_url").agg(
        F.count("*").alias("wanted_by")
    )
    queue = request_counts.join(history, "fetched_url", "left").select(
        F.col("fetched_url").alias("url"),
        reason.alias("reason"),
        "wanted_by",
        F.zeroifnull("attempts").alias("attempts"),
        F.col("last_attempt.http_status").alias("last_status"),
        F.col("last_page.fetched_at").alias("last_page_at"),
    )
    return queue.where(F.isnotnull("reason"))
