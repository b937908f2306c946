"""Engagement reports over the current posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.analytics.facts import build_post_facts
from postlens.functions.counts import COUNTS, engagement
from postlens.functions.dates import month_label, month_start, parse_utc_timestamp
from postlens.functions.text import match_key
from postlens.functions.urls import link_host
from postlens.operators.latest import current_posts


def author_leaderboard(records: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each month's top authors by engagement, with their median engagement and best post.

    Posts are pre-aggregated into a histogram of engagement values, so the exact median for a
    prolific author needs only that author's distinct values rather than every post.
    """
    posts = current_posts(records, "author", "date_published", *COUNTS).select(
        month_start(parse_utc_timestamp(F.col("date_published"))).alias("month_start"),
        match_key(F.col("author")).alias("author_key"),
        engagement().alias("value"),
        "url",
    )
    histogram = (
        posts.where(F.isnotnull("month_start") & F.isnotnull("author_key"))
        .groupBy("month_start", "author_key", "value")
        .agg(F.count("*").alias("frequency"), F.min("url").alias("url"))
    )
    author_stats = histogram.groupBy("month_start", "author_key").agg(
        F.sum("frequency").alias("posts"),
        F.try_sum(F.try_multiply("value", "frequency")).alias("engagement"),
        F.percentile("value", 0.5, F.col("frequency")).alias("median_engagement"),
        F.max_by("url", "value").alias("best_url"),
    )
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.desc("engagement"), "author_key")
    )
    ranked = author_stats.select(
        "month_start", rank.alias("place"), *author_stats.columns[1:]
    )
    return ranked.where(F.col("place") <= top_n)


def engagement_rollup(records: DataFrame) -> DataFrame:
    """Aggregate engagement by month, post type and author type, with subtotals labelled ``all``."""
    dimensions = ["publish_month", "post_type", "author_type"]
    facts = build_post_facts(records).withColumn(
        "publish_month",
        F.coalesce(month_label(F.col("published_utc")), F.lit("undated")),
    )
    # Pre-aggregate by author, because the cube expands each input row into eight.
    per_author = facts.groupBy(
        *dimensions, match_key(F.col("author")).alias("author_key")
    ).agg(
        F.count("*").alias("count"),
        F.try_sum("engagement").alias("total"),
        F.max("engagement").alias("best"),
    )
    cube = per_author.cube(*dimensions).agg(
        F.sum("count").alias("posts"),
        F.count_distinct("author_key").alias("authors"),
        F.try_sum("total").alias("engagement"),
        (F.try_sum("total") / F.sum("count")).alias("avg_engagement"),
        F.max("best").alias("max_engagement"),
    )
    return cube.fillna("all", dimensions)


def shared_link_hosts(records: DataFrame) -> DataFrame:
    """Return the post count, distinct link count, engagement and most shared link for each linked host."""
    links = (
        current_posts(records, "shared_url", *COUNTS)
        .groupBy("shared_url")
        .agg(F.count("*").alias("count"), F.try_sum(engagement()).alias("total"))
        .withColumn("host", link_host(F.col("shared_url")))
    )
    return (
        links.where(F.isnotnull("host"))
        .groupBy("host")
        .agg(
            F.sum("count").alias("posts"),
            F.count("*").alias("links"),
            F.try_sum("total").alias("engagement"),
            F.min_by("shared_url", F.struct(-F.col("count"), "shared_url")).alias(
                "top_link"
            ),
        )
    )


def author_name_variants(records: DataFrame) -> DataFrame:
    """Return the post count, number of spellings and most common spelling per normalized author name."""
    spellings = (
        current_posts(records, "author")
        .groupBy("author")
        .count()
        .withColumn("author_key", match_key(F.col("author")))
    )
    return (
        spellings.where(F.isnotnull("author_key"))
        .groupBy("author_key")
        .agg(
            F.sum("count").alias("posts"),
            F.count("*").alias("spellings"),
            F.min_by("author", F.struct(-F.col("count"), "author")).alias(
                "usual_spelling"
            ),
        )
    )
