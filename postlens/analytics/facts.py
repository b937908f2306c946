"""Extract post type, author type, follower count and comments from a post record's stored JSON-LD."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import jsonld
from postlens.functions.binding import let, with_column_once
from postlens.functions.counts import COUNTS, engagement
from postlens.functions.dates import seconds_between, parse_utc_timestamp
from postlens.functions.json_values import Json
from postlens.functions.text import match_key, non_empty
from postlens.operators.latest import current_posts
from postlens.session import configure

COMMENT_INPUTS = ("author", "date_published", "raw_jsonld")


def build_post_facts(records: DataFrame, *columns: str) -> DataFrame:
    """Build one fact row per current post, appending the given ``columns`` from its record."""
    posts = _with_posting(
        current_posts(records, "record_id", *COMMENT_INPUTS, *COUNTS, *columns)
    )
    enriched = with_column_once(posts, "facts", _posting_facts())
    return enriched.select(
        "url",
        "record_id",
        "author",
        "facts.*",
        parse_utc_timestamp(F.col("date_published")).alias("published_utc"),
        engagement().alias("engagement"),
        F.try_divide(engagement() * 1000.0, "facts.followers").alias(
            "engagement_per_1000"
        ),
        *columns,
    )


def explode_comments(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per comment in each post's JSON-LD, with the given post ``columns`` first."""
    comment_array = Json.root(F.col("posting"))["comment"].items()
    parsed = _with_posting(posts).withColumn(
        "published_utc", parse_utc_timestamp(F.col("date_published"))
    )
    exploded = parsed.select("*", F.posexplode(comment_array).alias("index", "comment"))
    comments = exploded.where(Json(F.col("comment")).is_object())
    is_author = match_key(F.col("said.commenter")) == match_key(F.col("author"))
    return with_column_once(comments, "said", _comment_fields()).select(
        *columns,
        (F.col("index") + 1).alias("comment_pos"),
        "said.*",
        seconds_between(F.col("published_utc"), F.col("said.commented_utc")).alias(
            "delay_seconds"
        ),
        F.coalesce(is_author, F.lit(False)).alias("by_author"),
    )


def _with_posting(posts: DataFrame) -> DataFrame:
    configure(posts.sparkSession)
    return with_column_once(posts, "posting", _posting())


@cache
def _posting() -> Column:
    return jsonld.find_posting(F.col("raw_jsonld"))


@cache
def _posting_facts() -> Column:
    posting = Json.root(F.col("posting"))
    post_type = (
        F.when(F.isnull("posting"), "none")
        .when(jsonld.type_name(posting).contains("VideoObject"), "video")
        .otherwise("post")
    )

    def build_facts(byline: Column) -> Column:
        author = Json(F.coalesce(Json(byline)[0].value(), byline))
        jsonld_type = author["@type"].string()
        followers = author["interactionStatistic"]["userInteractionCount"].integer()
        author_type = (
            F.when(jsonld_type == "Organization", "organization")
            .when(jsonld_type == "Person", "person")
            .otherwise("unknown")
        )
        return F.struct(
            author_type.alias("author_type"),
            post_type.alias("post_type"),
            F.when(followers >= 0, followers).alias("followers"),
        )

    return let(jsonld.byline(posting), build_facts)


@cache
def _comment_fields() -> Column:
    comment = Json(F.col("comment"))
    names = (non_empty(comment[key]["name"].string()) for key in ("author", "creator"))
    return F.struct(
        F.coalesce(*names).alias("commenter"),
        comment["text"].string().alias("comment_text"),
        let(comment["datePublished"].string(), parse_utc_timestamp).alias(
            "commented_utc"
        ),
        comment["interactionStatistic"]["userInteractionCount"]
        .integer()
        .alias("comment_likes"),
    )
