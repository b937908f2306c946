"""Graph analytics over URL aliases, reshares and comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.analytics.facts import COMMENT_INPUTS, explode_comments
from postlens.functions.counts import COUNTS, engagement
from postlens.functions.text import match_key
from postlens.operators.communities import find_communities
from postlens.operators.graphs import connected_components, find_roots, page_rank
from postlens.operators.joins import with_group_totals
from postlens.operators.latest import current_posts
from postlens.scratch import materialize
from postlens.site import DEFAULT_SITE, Site


def alias_groups(
    records: DataFrame, master: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Group URLs that resolve to the same post, returning each with its group's minimum URL and size."""
    edges = (
        records.select("fetched_url", "url")
        .union(master.select("fetched_url", "url"))
        .toDF("source", "target")
    )
    groups = connected_components(
        edges.where(site.is_post(F.col("source")) & site.is_post(F.col("target")))
    )
    return with_group_totals(
        materialize(groups.toDF("address", "group_url")),
        "group_url",
        group_size=F.count("*"),
    )


def find_reshare_roots(records: DataFrame) -> DataFrame:
    """Return each post's root post, depth and cascade totals, or nulls if its reshare chain has a cycle."""
    posts = materialize(
        current_posts(records, "shared_url", *COUNTS).select(
            "url", "shared_url", engagement().alias("engagement")
        )
    )
    # Posts with no shared URL join on their own URL to avoid skew from a null join key.
    known_urls = posts.select(F.col("url").alias("known"))
    shares = posts.join(
        known_urls, F.coalesce("shared_url", "url") == F.col("known"), "left"
    )
    parents = shares.select("url", F.when(F.isnotnull("known"), F.col("shared_url")))
    roots = find_roots(parents.toDF("node", "parent")).toDF("url", "root_url", "depth")
    cascades = with_group_totals(
        materialize(roots.join(posts.drop("shared_url"), "url")),
        "root_url",
        cascade_posts=F.count("*"),
        cascade_engagement=F.try_sum("engagement"),
    )
    return (
        posts.select("url")
        .join(cascades, "url", "left")
        .select(
            "url",
            "root_url",
            F.col("depth").cast("int"),
            "cascade_posts",
            "cascade_engagement",
        )
    )


def build_comment_edges(records: DataFrame) -> DataFrame:
    """Build commenter (``source``) to author (``target``) edges by match key, weighted by comment count."""
    comments = explode_comments(current_posts(records, *COMMENT_INPUTS), "author")
    edges = comments.select(
        match_key(F.col("commenter")).alias("source"),
        match_key(F.col("author")).alias("target"),
    )
    return (
        edges.where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def author_influence(
    records: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the comment graph, so comments from influential people carry more weight."""
    edges = materialize(build_comment_edges(records))
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    return (
        page_rank(edges, iterations, damping)
        .join(in_degrees, "node", "left")
        .select(
            F.col("node").alias("name_key"),
            "score",
            F.zeroifnull("received").alias("comments_received"),
        )
    )


def audience_communities(records: DataFrame) -> DataFrame:
    """Detect communities in the comment graph, labelling each with its minimum ``name_key``."""
    members = materialize(
        find_communities(build_comment_edges(records)).toDF("name_key", "label")
    )
    communities = with_group_totals(
        members, "label", community=F.min("name_key"), community_size=F.count("*")
    )
    return communities.drop("label")
