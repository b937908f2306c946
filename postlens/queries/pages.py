"""Queries that parse fetched and manually saved pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import jsonld
from postlens.functions.json_values import Json
from postlens.operators import extraction, page_profiles
from postlens.operators.extraction import ExtractionMode, parse_pages
from postlens.operators.logs import parse_distinct_pages
from postlens.plans.folder_ingest import saved_page_records
from postlens.schemas import POST_SCHEMA, conform_to_schema
from postlens.scratch import new_scratch_path
from postlens.sources.folders import page_files
from postlens.sources.tables import read_table
from postlens.sources.versions import publish_table

_RECORD_SCHEMA = {
    name: POST_SCHEMA[name]
    for name in POST_SCHEMA
    if name not in ("source_file", "fetched_url", "reposts")
}
_PARSED_PAGE_SCHEMA = {"fetch_id": "bigint", "fetched_url": "string", **_RECORD_SCHEMA}


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches", spread=True)


def _extract_from_pages(
    spark: SparkSession, data_dir: str, extractor: Callable, *columns: str | Column
) -> DataFrame:
    return parse_distinct_pages(_read_fetches(spark, data_dir), extractor, *columns)


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse one post record per fetched page, write the records to a table and read it back."""
    records = _extract_from_pages(
        spark, data_dir, parse_pages, "fetched_url", *_RECORD_SCHEMA
    )
    return publish_table(
        conform_to_schema(records, _PARSED_PAGE_SCHEMA), new_scratch_path(spark)
    ).read()


def parse_posts_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page in reduced extraction mode, including repost counts."""
    fields = (
        "url",
        "title",
        "content",
        "date_published",
        "likes",
        "comments",
        "reposts",
    )
    return _extract_from_pages(
        spark,
        data_dir,
        lambda pages: parse_pages(pages.drop("fetched_url"), ExtractionMode.REDUCED),
        *fields,
    )


def extract_jsonld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all JSON-LD values from each page, including objects recovered from malformed blocks."""

    def to_jsonld_struct(value: Column, index: Column) -> Column:
        json_type = Json.root(value["document"]).kind()
        return F.struct(index + 1, json_type, value["recovered"], value["text"])

    pages = _extract_from_pages(
        spark,
        data_dir,
        extraction.with_jsonld,
        F.transform("jsonld", to_jsonld_struct).alias("values"),
    )
    return pages.select(
        "fetch_id", F.inline("values").alias("pos", "kind", "recovered", "json_text")
    )


def recover_jsonld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with malformed JSON-LD blocks and the number of values recovered from them."""
    return page_profiles.find_malformed_jsonld(_read_fetches(spark, data_dir))


def select_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the JSON-LD object that describes each page's post, with its text, date and shared link."""
    title, description = (
        F.col(f"posting_{name}").alias(name) for name in ("title", "description")
    )
    fields = (
        "posting_pos",
        "posting_type",
        "content",
        title,
        description,
        "raw_date",
        "shared_url",
    )
    return _extract_from_pages(spark, data_dir, extraction.with_posting, *fields)


def extract_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's author from its byline using both standard and lenient parsing."""
    posting = Json.root(F.col("posting"))
    fields = (
        jsonld.byline_key(posting).alias("byline_key"),
        jsonld.author(posting).alias("author"),
        jsonld.author(posting, lenient=True).alias("folder_author"),
    )
    return _extract_from_pages(spark, data_dir, extraction.with_posting, *fields)


def extract_shared_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL and preview image of each post's shared content."""
    return _extract_from_pages(
        spark, data_dir, extraction.with_posting, "shared_url", "shared_image"
    )


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's interaction counters as integers, regardless of their source format."""
    pages = _extract_from_pages(spark, data_dir, extraction.with_counters, "counters")
    return pages.select("fetch_id", F.inline("counters"))


def extract_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each post's interaction counters to one like count and one comment count."""
    counts = (F.col(f"counted_{name}").alias(name) for name in ("likes", "comments"))
    return _extract_from_pages(
        spark,
        data_dir,
        extraction.with_counters,
        F.size("counters").alias("counters"),
        *counts,
    )


def counts_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract like and comment counts with the source of each, falling back to the visible text."""
    return _extract_from_pages(
        spark,
        data_dir,
        extraction.with_counts,
        "likes",
        "likes_source",
        "comments",
        "comments_source",
    )


def extract_meta_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's Open Graph tags, description, canonical URL and title."""
    fields = (
        "og_title",
        "og_description",
        "og_url",
        "og_image",
        "meta_description",
        "canonical_url",
        "page_title",
    )
    return _extract_from_pages(spark, data_dir, extraction.with_meta_tags, *fields)


def apply_meta_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page's URL, title and description, and report the source of each field."""
    return page_profiles.get_field_sources(_read_fetches(spark, data_dir))


def collect_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each post's distinct image URLs, excluding icons."""
    return _extract_from_pages(spark, data_dir, parse_pages, "images")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each page."""
    return _extract_from_pages(spark, data_dir, extraction.with_page_text, "page_text")


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's daily extraction coverage across the fetched pages."""
    return page_profiles.compute_daily_coverage(_read_fetches(spark, data_dir))


def jsonld_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the site's JSON-LD fields and value types, including when each was first seen."""
    return page_profiles.profile_jsonld_fields(_read_fetches(spark, data_dir))


def scan_html_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved HTML files as text."""
    return page_files(read_table(spark, data_dir, "saved_files")).drop("modified_at")


def parse_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse one post record per manually saved page using lenient extraction."""
    files = read_table(spark, data_dir, "saved_files", spread=True)
    return saved_page_records(files).select("source_file", *_RECORD_SCHEMA)
