"""Determine which paid searches still need to be run."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import seconds_between
from postlens.operators.fetching import STALE_AFTER
from postlens.operators.logs import Log
from postlens.operators.search import with_hits
from postlens.scratch import materialize


def plan_searches(
    requested_queries: DataFrame,
    responses: DataFrame,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return the queries that need to be submitted, deduplicated across runs.

    ``requested_queries`` has ``query_text``, the requesting ``run`` and its ``top_n``. ``reason`` is the first
    match among never_asked, failed, unreadable and stale (relative to the latest logged request). An empty
    result does not trigger a retry. Only the latest successful response to each requested query is parsed.
    """
    run_count = F.count_distinct("run").alias("wanted_by")
    max_hits = F.max("top_n").alias("hits_wanted")
    unique_queries = materialize(
        requested_queries.groupBy("query_text").agg(run_count, max_hits)
    )
    with_latest_response = Log.of_answers(responses).look_up(
        unique_queries, lambda df: with_hits(df).drop("hits")
    )
    attempts = responses.groupBy("query_text").agg(
        F.count_distinct("response_id").alias("attempts")
    )
    age_seconds = seconds_between(
        F.col("requested_at"), responses.select(F.max("requested_at")).scalar()
    )
    reason = (
        F.when(F.isnull("attempts"), "never_asked")
        .when(F.isnull("response_id"), "failed")
        .when(~F.col("readable"), "unreadable")
        .when(age_seconds > stale_after.total_seconds(), "stale")
    )
    plan = with_latest_response.join(attempts, "query_text", "left").select(
        "query_text",
        reason.alias("reason"),
        "wanted_by",
        "hits_wanted",
        F.zeroifnull("attempts").alias("attempts"),
        F.col("requested_at").alias("answered_at"),
    )
    return plan.where(F.isnotnull("reason"))
