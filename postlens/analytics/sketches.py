"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.analytics.facts import COMMENT_INPUTS, explode_comments, build_post_facts
from postlens.functions.dates import month_label
from postlens.functions.text import extract_hashtags, is_blank, match_key
from postlens.operators.companies import get_company_posts
from postlens.operators.latest import current_posts
from postlens.operators.ordering import number_rows
from postlens.scratch import materialize
from postlens.sources.versions import publish_table

# Sketches keep 2 ** 14 entries, for a standard error of about 0.8%.
_SKETCH_LG_K = 14
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

_REACH_METRICS = ("posts", "authors", "images")


def write_monthly_sketches(records: DataFrame, path: str) -> DataFrame:
    """Write HyperLogLog sketches of each month's distinct posts, authors and images, and read the table back."""
    observations = records.select(
        month_label(F.col("parsed_at")).alias("period"),
        F.col("url").alias("posts"),
        match_key(F.col("author")).alias("authors"),
        "images",
    ).withColumn("images", F.explode_outer("images"))
    # HLL sketches ignore empty strings, so add a prefix to count them like any other value.
    sketches = (
        F.hll_sketch_agg(F.concat(F.lit("="), name), _SKETCH_LG_K).alias(name)
        for name in _REACH_METRICS
    )
    return publish_table(observations.groupBy("period").agg(*sketches), path).read()


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month and across ``all`` months, using only the stored sketches."""
    periods = sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
    return periods.groupBy("period").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _REACH_METRICS
        )
    )


def engagement_percentiles(records: DataFrame) -> DataFrame:
    """Return approximate p50, p90 and p99 engagement by post type and author type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    values = F.percentile_approx(
        "engagement", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        build_post_facts(records)
        .groupBy("post_type", "author_type")
        .agg(
            F.count("*").alias("posts"),
            *(values[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def top_hashtags(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all hashtags with at least ``min_share`` of total uses, and possibly some up to 10% below it."""
    threshold = 0.9 * min_share
    tags = current_posts(records, "content").select(
        F.explode(extract_hashtags(F.col("content"))).alias("tag")
    )
    # Tracking this many items keeps the count error below 10% of the min_share cutoff.
    max_items_tracked = round(28 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("tag"),
        F.lit(round(2 / min_share)),
        F.lit(max_items_tracked),
    )
    return (
        tags.agg(top_k.alias("frequent"), F.count("*").alias("total_uses"))
        .select(F.inline("frequent").alias("tag", "posts"), "total_uses")
        .where(F.col("posts") >= threshold * F.col("total_uses"))
    )


def audience_overlap(
    records: DataFrame, companies: DataFrame, most_companies: int = 1_000
) -> DataFrame:
    """Estimate distinct commenter counts and the commenters' Jaccard similarity for each pair of companies.

    Commenters are first aggregated into one theta sketch per company, so the self-join only pairs
    sketches, producing one row per pair. Because the output grows quadratically, a ``ValueError``
    is raised if more than ``most_companies`` companies have commenters.
    """
    comments = explode_comments(
        get_company_posts(records, companies, *COMMENT_INPUTS), "company_id"
    )
    audiences = materialize(
        comments.where(~F.col("by_author") & ~is_blank(F.col("commenter")))
        .groupBy("company_id")
        .agg(
            F.theta_sketch_agg(match_key(F.col("commenter")), _SKETCH_LG_K).alias(
                "sketch"
            )
        )
    )
    if (count := audiences.count()) > most_companies:
        raise ValueError(
            f"Comparing all pairs of {count} companies needs most_companies of at least that"
        )
    indexed = number_rows(audiences, [], ["company_id"], "place").select(
        "place", "company_id", "sketch"
    )
    cardinality = F.theta_sketch_estimate
    jaccard = cardinality(F.theta_intersection("a", "b")) / cardinality(
        F.theta_union("a", "b", _SKETCH_LG_K + 2)
    )
    return (
        indexed.toDF("place", "company_b", "b")
        .where(F.col("place") > 1)
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("place") - 1)))
        .join(indexed.toDF("place", "company_a", "a"), "place")
        .select(
            "company_a",
            "company_b",
            cardinality("a").alias("audience_a"),
            cardinality("b").alias("audience_b"),
            F.least(jaccard, F.lit(1.0)).alias("overlap"),
        )
    )
