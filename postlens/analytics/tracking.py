"""Reports on tracked companies and events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.counts import COUNTS, engagement
from postlens.functions.dates import month_start, parse_utc_timestamp
from postlens.functions.text import match_key
from postlens.operators.companies import get_company_posts
from postlens.operators.substring_join import (
    SMALL_LIST_MAX_TERMS,
    SearchSpec,
    join_terms,
)

MENTION_COLUMNS = ("title", "content", "description")


def match_keywords(
    posts: DataFrame, keywords: DataFrame, short_list: int = SMALL_LIST_MAX_TERMS
) -> DataFrame:
    """Return one row per post and keyword found in its title, content or description, adding ``keyword_id``."""
    search_text = F.concat_ws(
        "\n", *(match_key(F.col(name)) for name in MENTION_COLUMNS)
    )
    matched = join_terms(
        posts.withColumn("wording", search_text),
        keywords.select("keyword_id", match_key(F.col("keyword")).alias("key")),
        matches=lambda keyword: F.contains("wording", keyword["key"]),
        searches=[SearchSpec("key", F.col("wording"))],
        short_list=short_list,
    )
    return matched.select(*posts.columns, "term.keyword_id")


def share_of_voice(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's monthly post count, engagement, sector share and previous month's engagement."""
    monthly = (
        get_company_posts(records, companies, "date_published", *COUNTS)
        .groupBy(
            "company_id",
            month_start(parse_utc_timestamp(F.col("date_published"))).alias(
                "month_start"
            ),
        )
        .agg(F.count("*").alias("posts"), F.try_sum(engagement()).alias("engagement"))
        .where(F.isnotnull("month_start"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("company_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    sector_total = F.try_sum("engagement").over(
        Window.partitionBy("sector", "month_start")
    )
    return monthly.join(companies, "company_id").select(
        "company_id",
        "month_start",
        "sector",
        "posts",
        "engagement",
        F.try_divide("engagement", sector_total).alias("sector_share"),
        F.zeroifnull(F.max("engagement").over(prev_month_window)).alias(
            "previous_engagement"
        ),
    )


def event_engagement(
    records: DataFrame, companies: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Aggregate post count and engagement by event and company, and rank companies within each event."""
    mentions = match_keywords(
        get_company_posts(records, companies, *MENTION_COLUMNS, *COUNTS), keywords
    )
    totals = mentions.groupBy("keyword_id", "company_id").agg(
        F.count("*").alias("posts"), F.try_sum(engagement()).alias("engagement")
    )
    return totals.withColumns(
        {
            "avg_engagement": F.col("engagement") / F.col("posts"),
            "company_rank": F.rank().over(
                Window.partitionBy("keyword_id").orderBy(F.desc("engagement"))
            ),
        }
    )


def top_posts(records: DataFrame, companies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each company's top posts by engagement. Each task shuffles only its local top N per company."""
    posts = get_company_posts(records, companies, "title", *COUNTS).withColumn(
        "engagement", engagement()
    )
    rank = F.row_number().over(
        Window.partitionBy("company_id").orderBy(F.desc("engagement"), "url")
    )
    ranked = posts.select(
        "company_id", rank.alias("place"), "url", "title", "author", "engagement"
    )
    return ranked.where(F.col("place") <= top_n)
