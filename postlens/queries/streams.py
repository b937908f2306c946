"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from postlens.scratch import new_scratch_path
from postlens.sources.tables import read_table, stream_table
from postlens.streaming.fetches import FetchHealth, ParseFetches, RetrySessions
from postlens.streaming.records import CompanyKpis, EngagementAlerts, FolderWatch
from postlens.streaming.searches import NewCandidates, SearchToFetch


def stream_parse_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated fetches with their outcome and, if a page was returned, the parsed post."""
    fetches = stream_table(spark, data_dir, "page_fetches", spread=True)
    fields = (
        "url",
        "title",
        "author",
        "content",
        "likes",
        "comments",
        "date_published",
    )
    return (
        ParseFetches(spark, new_scratch_path(spark))
        .catch_up(fetches)
        .select("fetch_id", "fetched_url", "outcome", *fields)
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed fetches per hour."""
    return FetchHealth(spark, new_scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "page_fetches")
    )


def stream_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fetch attempts by URL and report whether each session ended with a fetched page."""
    return RetrySessions(spark, new_scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "page_fetches")
    )


def stream_folder_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each post from the saved files."""
    records = FolderWatch(spark, new_scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "saved_files", spread=True)
    )
    return records.select(
        "record_key",
        "source_file",
        "url",
        "title",
        "author",
        "likes",
        "comments",
        "files_seen",
    )


def stream_company_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked company's totals and averages from the latest snapshot of its posts."""
    job = CompanyKpis(
        spark, new_scratch_path(spark), read_table(spark, data_dir, "tracked_companies")
    )
    return job.catch_up(stream_table(spark, data_dir, "post_records"))


def stream_engagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each post first reached 100, 1,000 and 10,000 engagements."""
    return EngagementAlerts(spark, new_scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "post_records")
    )


def stream_new_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discovered post URL with the search that first found it."""
    return NewCandidates(spark, new_scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "search_responses", spread=True)
    )


def stream_search_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each post found by a search to the page fetched for it within one hour."""
    responses = stream_table(spark, data_dir, "search_responses", spread=True)
    return SearchToFetch(spark, new_scratch_path(spark)).catch_up(
        responses, stream_table(spark, data_dir, "page_fetches")
    )
