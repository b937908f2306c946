"""Ingest a folder of manually saved pages into the record store and the master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.extraction import ExtractionMode, parse_pages
from postlens.operators.merging import aggregate_patches
from postlens.operators.run_summary import summarise_runs
from postlens.plans.parallel import run_concurrently
from postlens.schemas import POST_SCHEMA, to_ddl
from postlens.scratch import materialize
from postlens.sources.folders import page_files, read_page_folder
from postlens.sources.formats import JSON_LINES
from postlens.sources.stores import MasterStore, RecordStore
from postlens.sources.versions import IdempotencyKey, VersionedTable, publish_table

_PROCESSING_ORDER = ("source_file",)


class FolderOutputs:
    """A folder job's outputs: the cumulative record store and a combined export of the latest run's records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.records = RecordStore(spark, f"{folder}/records")
        self.combined = VersionedTable(
            spark, f"{folder}/combined", to_ddl(POST_SCHEMA), JSON_LINES
        )


def saved_page_records(files: DataFrame) -> DataFrame:
    """Parse each page file into one record in lenient mode. Also accepts a streaming DataFrame."""
    records = parse_pages(page_files(files), ExtractionMode.LENIENT).drop(
        "html", "size_bytes"
    )
    return records.withColumns(
        {"writer": F.lit("folder"), "fetched_url": F.lit(None).cast("string")}
    )


def ingest_files(
    files: DataFrame,
    outputs: FolderOutputs,
    master: MasterStore,
    idempotency_key: IdempotencyKey,
    summarise: bool = False,
) -> None:
    """Parse a DataFrame of files, store the records and merge them into the master in file name order.

    A page without a URL inserts a row on every run, so retries must be distinguished from new runs: a retry
    reuses the ``idempotency_key`` and is a no-op if that key is already committed. If there are no page files,
    only the optional ``summaries`` table is written. The run always has ID 0 in that table.
    """
    if master.includes(idempotency_key):
        return
    records = materialize(saved_page_records(files))
    if summarise:
        run = files.sparkSession.range(1, numPartitions=1).toDF("run_id")
        attempts = records.withColumns({"run_id": F.lit(0), "outcome": F.lit("kept")})
        summaries = summarise_runs("folder", run, ["run_id"], attempts, master)
        publish_table(summaries, f"{outputs.folder}/summaries")
    if records.isEmpty():
        return
    draft, *_ = run_concurrently(
        files.sparkSession,
        lambda: master.draft(
            aggregate_patches(records, _PROCESSING_ORDER), idempotency_key
        ),
        lambda: outputs.records.add(records, _PROCESSING_ORDER),
        lambda: outputs.combined.replace(
            records.select(*POST_SCHEMA).orderBy(*_PROCESSING_ORDER)
        ),
    )
    master.publish(draft)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    outputs: FolderOutputs,
    master: MasterStore,
    idempotency_key: IdempotencyKey,
) -> None:
    """Read the page files in ``folder`` and ingest them with ``ingest_files``."""
    ingest_files(read_page_folder(spark, folder), outputs, master, idempotency_key)
