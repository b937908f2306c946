"""Analytics queries over the collected post records."""

from pyspark.sql import DataFrame, SparkSession

from postlens.analytics import (
    engagement,
    facts,
    hashtags,
    history,
    models,
    networks,
    sketches,
    themes,
    tracking,
)
from postlens.functions.counts import COUNTS
from postlens.operators.companies import get_company_posts
from postlens.operators.latest import current_posts
from postlens.operators.reporting import kpis
from postlens.scratch import new_scratch_path
from postlens.sources.tables import read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_records")


def _read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_companies")


def _read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_keywords")


def post_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with one row per post: format, author type, audience and engagement rate."""
    return facts.build_post_facts(_read_records(spark, data_dir))


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per comment, with its response time and whether the post's author wrote it."""
    return facts.explode_comments(
        current_posts(_read_records(spark, data_dir), *facts.COMMENT_INPUTS), "url"
    )


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's content versions and when they were observed."""
    return history.content_history(_read_records(spark, data_dir))


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's engagement growth rate between snapshots."""
    return history.engagement_growth(_read_records(spark, data_dir))


def batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post totals and averages for each historical batch."""
    records = _read_records(spark, data_dir).select("record_id", "batch_id", *COUNTS)
    return kpis(records.distinct(), records.select("batch_id").distinct(), "batch_id")


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 authors by engagement for each month."""
    return engagement.author_leaderboard(_read_records(spark, data_dir))


def author_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants that resolve to each author."""
    return engagement.author_name_variants(_read_records(spark, data_dir))


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by month, format and author type, including all subtotals."""
    return engagement.engagement_rollup(_read_records(spark, data_dir))


def shared_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post engagement by the host of the shared link."""
    return engagement.shared_link_hosts(_read_records(spark, data_dir))


def match_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match posts to tracked companies and report the rule behind each match."""
    matches = get_company_posts(
        _read_records(spark, data_dir), _read_companies(spark, data_dir)
    )
    return matches.select("url", "company_id", "match_rule")


def company_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked company's monthly engagement and share of voice within its sector."""
    return tracking.share_of_voice(
        _read_records(spark, data_dir), _read_companies(spark, data_dir)
    )


def event_company_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by tracked event and company."""
    tracked_tables = _read_companies(spark, data_dir), _read_keywords(spark, data_dir)
    return tracking.event_engagement(_read_records(spark, data_dir), *tracked_tables)


def top_posts_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 posts by engagement for each tracked company."""
    return tracking.top_posts(
        _read_records(spark, data_dir), _read_companies(spark, data_dir)
    )


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly usage and engagement for each hashtag."""
    return hashtags.hashtag_trends(_read_records(spark, data_dir))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 hashtags most strongly associated with each tracked event."""
    return hashtags.related_hashtags(
        _read_records(spark, data_dir), _read_keywords(spark, data_dir)
    )


def url_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that resolve to the same post."""
    master = read_table(spark, data_dir, "post_master")
    return networks.alias_groups(_read_records(spark, data_dir), master)


def reshare_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root post of each reshare, with the totals for its cascade."""
    return networks.find_reshare_roots(_read_records(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each author's influence based on who comments on their posts."""
    return networks.author_influence(_read_records(spark, data_dir))


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the graph of authors and commenters."""
    return networks.audience_communities(_read_records(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of posts, authors and images, per month and overall."""
    monthly_sketches = sketches.write_monthly_sketches(
        _read_records(spark, data_dir), new_scratch_path(spark)
    )
    return sketches.estimate_reach(monthly_sketches)


def approx_engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement percentiles by format and author type."""
    return sketches.engagement_percentiles(_read_records(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtags that account for at least 1% of all hashtag occurrences."""
    return sketches.top_hashtags(_read_records(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the commenter overlap for each pair of tracked companies."""
    return sketches.audience_overlap(
        _read_records(spark, data_dir), _read_companies(spark, data_dir)
    )


def fit_engagement_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model engagement as a function of audience, video, company authorship, links and length."""
    return models.engagement_drivers(_read_records(spark, data_dir))


def predict_missing_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict likes for every post, mainly to impute counts missing from the page."""
    return models.predict_likes(_read_records(spark, data_dir), new_scratch_path(spark))


def classify_company_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each post's text resembles company-authored content."""
    return models.classify_voice(
        _read_records(spark, data_dir), new_scratch_path(spark)
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to post text and return each topic's top terms and engagement."""
    return themes.post_topics(_read_records(spark, data_dir), new_scratch_path(spark))


def find_unnamed_event_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that are likely about a tracked event but do not mention it by name."""
    return themes.implicit_event_posts(
        _read_records(spark, data_dir), _read_keywords(spark, data_dir)
    )
