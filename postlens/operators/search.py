"""Parse and analyse the hits in stored search responses."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.binding import with_column_once
from postlens.functions.json_values import Json, parse_document
from postlens.functions.text import non_empty
from postlens.operators.logs import RESPONSE_ORDER, is_successful_response
from postlens.session import configure
from postlens.site import Site


def with_hits(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag (true for a single JSON object) and a ``hits`` array.

    Each hit has a ``rank``, a ``link`` and a ``formatted_url``. Items with neither URL are dropped
    after ranking, so ranks may have gaps.
    """
    configure(responses.sparkSession)
    document, fields = _response_parse_exprs()
    return (
        with_column_once(responses, "_answer", document)
        .withColumns(fields)
        .drop("body", "_answer")
    )


@cache
def _response_parse_exprs() -> tuple[Column, dict[str, Column]]:
    def parse_hit(item: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("rank"),
            non_empty(Json(item)["link"].string()).alias("link"),
            non_empty(Json(item)["formattedUrl"].string()).alias("formatted_url"),
        )

    response_json = Json.root(F.col("_answer"))
    items = F.transform(response_json["organic_results"].items(), parse_hit)
    hits = F.filter(
        items, lambda item: F.isnotnull(F.coalesce(item["link"], item["formatted_url"]))
    )
    return parse_document(F.col("body")), {
        "readable": response_json.is_object(),
        "hits": hits,
    }


def top_hits(top_n: Column) -> Column:
    """Return the ``hits`` that have a link and rank within ``top_n``, or an empty array if ``hits`` is null."""
    top_ranked = F.filter(
        "hits", lambda hit: (hit["rank"] <= top_n) & F.isnotnull(hit["link"])
    )
    return F.coalesce(top_ranked, F.array())


def extract_post_links(responses: DataFrame, site: Site) -> DataFrame:
    """Extract each successful response's distinct post URLs, at any rank, as ``links``. Supports streaming."""
    links = F.array_distinct(F.filter("hits.link", lambda link: site.is_post(link)))
    return with_hits(responses.where(is_successful_response())).select(
        "query_text", *RESPONSE_ORDER, links.alias("links")
    )


def explode_search_hits(responses: DataFrame) -> DataFrame:
    """Explode ``with_hits`` output to one row per hit; ``is_current`` flags each query's latest successful response."""
    successful = responses.where(is_successful_response())
    latest_id = F.max(F.struct(*RESPONSE_ORDER))["response_id"]
    current_ids = (
        successful.groupBy("query_text")
        .agg(latest_id.alias("current_id"))
        .drop("query_text")
    )
    return (
        successful.dropDuplicates(["response_id"])
        .join(current_ids, F.col("response_id") == F.col("current_id"), "left")
        .select(
            "response_id",
            "query_text",
            F.inline("hits"),
            F.isnotnull("current_id").alias("is_current"),
        )
        .select(
            "response_id", "rank", "query_text", "link", "formatted_url", "is_current"
        )
    )


def get_search_failures(responses: DataFrame) -> DataFrame:
    """Return the failed or unparseable responses in ``with_hits`` output, each with a ``reason``."""
    reason = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(~is_successful_response(), "http_error")
        .when(~F.col("readable"), "unreadable")
    )
    return (
        responses.select(
            "response_id",
            "query_text",
            "requested_at",
            "http_status",
            reason.alias("reason"),
        )
        .where(F.isnotnull("reason"))
        .distinct()
    )


def compute_rank_changes(responses: DataFrame) -> DataFrame:
    """Compare link ranks between each query's two latest successful responses that contain links."""
    responses_with_links = (
        with_hits(responses.where(is_successful_response()))
        .select(
            "query_text",
            *RESPONSE_ORDER,
            F.filter("hits", lambda hit: F.isnotnull(hit["link"])).alias("hits"),
        )
        .dropDuplicates(["response_id"])
        .where(F.size("hits") > 0)
    )
    # Spark also applies this limit before the shuffle, so a hot query shuffles at most two rows per task.
    latest_first = Window.partitionBy("query_text").orderBy(
        *map(F.desc, RESPONSE_ORDER)
    )
    latest_two = responses_with_links.withColumn(
        "age", F.row_number().over(latest_first)
    ).where(F.col("age") <= 2)
    with_counts = latest_two.withColumn(
        "answers", F.count("*").over(Window.partitionBy("query_text"))
    )
    response_pairs = with_counts.where(F.col("answers") == 2)

    def best_rank(recency_rank: int) -> Column:
        return F.min(F.when(F.col("age") == recency_rank, F.col("rank")))

    previous_rank = F.col("previous_rank")
    current_rank = F.col("current_rank")
    movement = (
        F.when(F.isnull(previous_rank), "entered")
        .when(F.isnull(current_rank), "left")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        response_pairs.select("query_text", "age", F.inline("hits"))
        .groupBy("query_text", "link")
        .agg(best_rank(2).alias("previous_rank"), best_rank(1).alias("current_rank"))
        .withColumn("movement", movement)
    )
