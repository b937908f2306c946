"""Queries that merge into, validate or clean the master table.

In a merged result, ``row_no`` is set only on rows from the input table. It is null on inserted rows
so that they can be identified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import dates
from postlens.operators import merging
from postlens.plans import repair, upkeep
from postlens.plans.campaigns import Campaigns, build_master_patches
from postlens.plans.folder_ingest import FolderOutputs, ingest_files
from postlens.plans.keyword_ingest import KeywordOutputs, ingest_keywords
from postlens.plans.rebuild import RebuildOutputs, rebuild_master
from postlens.plans.record_merge import (
    read_increment_log,
    merge_by_month,
    merge_records,
    merge_concurrently,
)
from postlens.plans.refresh import read_summaries, refresh_master
from postlens.schemas import MASTER_SCHEMA
from postlens.scratch import new_scratch_path
from postlens.sources.stores import MasterStore
from postlens.sources.tables import read_table, stream_table
from postlens.sources.versions import IdempotencyKey
from postlens.streaming.records import MasterUpsert


def _create_scratch_master(spark: SparkSession, data_dir: str) -> MasterStore:
    return MasterStore(
        spark, new_scratch_path(spark), read_table(spark, data_dir, "post_master")
    )


def _original_row_no(master: MasterStore) -> Column:
    return F.when(
        F.col("row_no") <= master.initial.select(F.max("row_no")).scalar(),
        F.col("row_no"),
    )


def _read_merged_master(master: MasterStore) -> DataFrame:
    return master.read().withColumn("row_no", _original_row_no(master))


def project_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record onto the master columns that its writer populates."""
    master_rows = merging.as_master_rows(
        read_table(spark, data_dir, "post_records"), "record_id", "writer"
    )
    return master_rows.select(
        "record_id", "writer", *list(MASTER_SCHEMA)[1:]
    ).dropDuplicates(["record_id"])


def latest_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts repeated within a batch, keeping the last values and the first position."""
    return merging.deduplicate_within_batches(
        read_table(spark, data_dir, "post_records"),
        "title",
        "author",
        "likes",
        "comments",
    )


def upsert_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records from all three writers and return the master table."""
    master = _create_scratch_master(spark, data_dir)
    merge_records(
        read_table(spark, data_dir, "post_records"), master, new_scratch_path(spark)
    )
    return _read_merged_master(master)


def concurrent_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge folder, keyword and campaign records into one master concurrently and report each outcome."""
    records = read_table(spark, data_dir, "post_records")
    return merge_concurrently(
        records,
        _create_scratch_master(spark, data_dir),
        ["folder", "keyword", "campaign"],
    )


def rebuild_master_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master table from the JSON files of past runs, joining each row to its full source record."""
    master = MasterStore(spark, new_scratch_path(spark))
    outputs = RebuildOutputs(spark, new_scratch_path(spark))
    rebuild_master(
        read_table(spark, data_dir, "record_files", spread=True), outputs, master
    )
    fields = ("title", "author", "content", "date_published", "likes", "comments")
    master_with_sources = master.read().join(outputs.sources.read(), "row_no")
    return master_with_sources.select(
        "file_name", "pos", "url", "records", *fields, "record_json"
    )


def stream_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records as a stream and return the master table."""
    master = _create_scratch_master(spark, data_dir)
    MasterUpsert(spark, new_scratch_path(spark), master).catch_up(
        stream_table(spark, data_dir, "post_records")
    )
    return _read_merged_master(master)


def monthly_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records into the master table in monthly increments and return the increment log."""
    master = _create_scratch_master(spark, data_dir)
    merge_by_month(read_table(spark, data_dir, "post_records"), master)
    return read_increment_log(master)


def master_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master values that merging the records would populate, update or clear."""
    patches = merging.aggregate_patches(read_table(spark, data_dir, "post_records"))
    return merging.build_change_log(
        _create_scratch_master(spark, data_dir).read(), patches
    )


def campaign_master_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the posts retained by each campaign and return the master table."""
    master = _create_scratch_master(spark, data_dir)
    master.merge(build_master_patches(Campaigns.read(spark, data_dir).records()))
    return _read_merged_master(master).select(*MASTER_SCHEMA)


def keyword_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full keyword job, including its archive and record stores, and return the master table."""
    master = _create_scratch_master(spark, data_dir)
    runs, responses = (
        read_table(spark, data_dir, name)
        for name in ("keyword_runs", "search_responses")
    )
    fetches = read_table(spark, data_dir, "page_fetches", spread=True)
    ingest_keywords(
        runs, responses, fetches, KeywordOutputs(spark, new_scratch_path(spark)), master
    )
    return _read_merged_master(master).select(*MASTER_SCHEMA)


def folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full folder job, including its record stores, and return the master table."""
    master = _create_scratch_master(spark, data_dir)
    files = read_table(spark, data_dir, "saved_files", spread=True)
    ingest_files(
        files,
        FolderOutputs(spark, new_scratch_path(spark)),
        master,
        IdempotencyKey("folder"),
    )
    return _read_merged_master(master).select(*MASTER_SCHEMA)


def shared_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the folder, keyword and campaign jobs sequentially and return the master table."""
    master = _create_scratch_master(spark, data_dir)
    refresh_master(spark, data_dir, new_scratch_path(spark), master, "refresh")
    return _read_merged_master(master).select(*MASTER_SCHEMA)


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discovery, processing and merge metrics for sequential folder, keyword and campaign runs."""
    output_path = new_scratch_path(spark)
    refresh_master(
        spark,
        data_dir,
        output_path,
        _create_scratch_master(spark, data_dir),
        "refresh",
        summarise=True,
    )
    return read_summaries(spark, output_path)


def repair_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all records, repair the master table and read the restored values back from it."""
    master = _create_scratch_master(spark, data_dir)
    records = read_table(spark, data_dir, "post_records")
    master.merge(merging.aggregate_patches(records))
    repairs = repair.repair_master(master, records, new_scratch_path(spark))
    column_values = F.array(
        *(F.col(name).cast("string") for name in repair.REPAIRED_COLUMNS)
    )
    values_by_column = F.map_from_arrays(
        F.lit(list(repair.REPAIRED_COLUMNS)), column_values
    )
    return (
        repairs.drop("url")
        .join(master.read(), "row_no")
        .select(
            "url",
            "column_name",
            _original_row_no(master).alias("row_no"),
            values_by_column[F.col("column_name")].alias("restored_value"),
            "record_id",
        )
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each master row's publication date to an ISO string, a local date and a UTC timestamp."""
    raw_date = F.col("date_published")
    return read_table(spark, data_dir, "post_master").select(
        "row_no",
        dates.normalize_iso_datetime(raw_date).alias("iso_text"),
        dates.parse_local_date(raw_date).alias("local_date"),
        dates.parse_utc_timestamp(raw_date).alias("published_utc"),
    )


def master_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data quality issues for each master row."""
    return upkeep.audit_master(
        read_table(spark, data_dir, "post_master"), new_scratch_path(spark)
    )


def compact_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the master table by merging rows for the same post under different URLs."""
    return upkeep.compact_master(
        read_table(spark, data_dir, "post_master"), new_scratch_path(spark)
    )
