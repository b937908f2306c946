"""Queries that write a store or an export and read the result back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.counts import COUNTS
from postlens.functions.urls import record_key
from postlens.operators.latest import current_posts
from postlens.operators.logs import has_page_body
from postlens.operators.page_profiles import compare_extractions
from postlens.operators.provenance import source_key, with_sources
from postlens.operators.reporting import to_report_rows
from postlens.plans import upkeep
from postlens.plans.parallel import run_concurrently
from postlens.schemas import REPORT_SCHEMA
from postlens.scratch import new_scratch_path
from postlens.sources.sheets import load_csv, write_master_csv, write_csv
from postlens.sources.stores import CombinedJson, PageArchive, RecordStore
from postlens.sources.tables import read_table


def _build_archive(spark: SparkSession, data_dir: str) -> PageArchive:
    archive = PageArchive(spark, new_scratch_path(spark))
    archive.add(read_table(spark, data_dir, "page_fetches").where(has_page_body()))
    return archive


def _build_record_store(spark: SparkSession, data_dir: str) -> RecordStore:
    store = RecordStore(spark, new_scratch_path(spark))
    store.add(read_table(spark, data_dir, "post_records"))
    return store


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest pages and return each with the byte length and checksum of its HTML."""
    return (
        _build_archive(spark, data_dir)
        .read()
        .select(
            "record_key",
            "fetch_id",
            "fetched_url",
            "source_file",
            F.octet_length("html").cast("bigint").alias("html_bytes"),
            F.sha2("html", 256).alias("html_sha256"),
        )
    )


def reparse_archive_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the archived pages with lenient extraction and return the differences."""
    return compare_extractions(_build_archive(spark, data_dir).read(), "record_key")


def derive_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive record keys from the fetched URLs and count the distinct URLs per key."""
    fetched_urls = (
        read_table(spark, data_dir, "page_fetches").select("fetched_url").distinct()
    )
    return fetched_urls.groupBy(
        record_key(F.col("fetched_url")).alias("record_key")
    ).agg(F.count("*").alias("addresses"), F.min("fetched_url").alias("first_address"))


def write_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per key to the JSON store and read it back."""
    fields = (
        "url",
        "title",
        "author",
        "content",
        "likes",
        "comments",
        "date_published",
        "images",
    )
    stored_records = _build_record_store(spark, data_dir).read()
    return stored_records.select(
        "record_key", "record_id", *fields, F.size("raw_jsonld").alias("jsonld_values")
    )


def lookup_master_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each master row to its archived page and stored record on the record key."""
    archive, store = run_concurrently(
        spark,
        lambda: _build_archive(spark, data_dir),
        lambda: _build_record_store(spark, data_dir),
    )
    keys = read_table(spark, data_dir, "post_master").select(
        "row_no", source_key().alias("record_key")
    )
    return with_sources(keys, archive, store).select(
        *keys.columns,
        *(f"page.{name}" for name in ("fetch_id", "html_sha256")),
        *(f"record.{name}" for name in ("record_id", "title", "likes")),
        F.array_size("record.raw_jsonld").alias("jsonld_values"),
    )


def write_combined_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch's records to JSON in processing order and read them back."""
    export = CombinedJson(spark, new_scratch_path(spark))
    export.add(read_table(spark, data_dir, "post_records"))
    fields = (
        "record_id",
        "url",
        "title",
        "content",
        *COUNTS,
        "date_published",
        "images",
    )
    return export.read().select(
        "batch_id", "seq", *fields, F.size("raw_jsonld").alias("jsonld_values")
    )


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the engagement report for all known posts to CSV and read it back."""
    path = new_scratch_path(spark)
    posts = current_posts(
        read_table(spark, data_dir, "post_records"),
        "title",
        "author",
        "date_published",
        *COUNTS,
    )
    write_csv(to_report_rows(posts), path)
    return load_csv(spark, path, REPORT_SCHEMA)


def master_sheet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table to CSV and read it back."""
    path = new_scratch_path(spark)
    write_master_csv(read_table(spark, data_dir, "post_master"), path)
    return load_csv(spark, path)


def load_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from the JSON files of past runs, quarantining invalid files and records."""
    files = read_table(spark, data_dir, "record_files", spread=True)
    return upkeep.load_record_files(files, new_scratch_path(spark))
