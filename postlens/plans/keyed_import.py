"""Import page and record files that are named by their record key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.binding import with_column_once
from postlens.functions.json_text import trim_json
from postlens.functions.json_values import Json, parse_document
from postlens.functions.text import decode_utf8
from postlens.functions.urls import ARCHIVE_FILE
from postlens.operators.latest import get_latest_per_key
from postlens.plans.folder_ingest import saved_page_records
from postlens.plans.parallel import run_concurrently
from postlens.schemas import conform_to_schema
from postlens.scratch import materialize
from postlens.session import configure
from postlens.sources.folders import PAGE_SUFFIX, RECORD_SUFFIX, Folder
from postlens.sources.formats import COMPRESSED_PARQUET
from postlens.sources.record_files import record_fields
from postlens.sources.stores import PageArchive, RecordStore


def import_keyed_files(
    page_dir: str, record_dir: str, archive: PageArchive, store: RecordStore
) -> DataFrame:
    """Upsert every ``KEY.html`` into the archive and every ``KEY.json`` into the record store.

    Each record's raw JSON is stored alongside its extracted fields. A page is parsed, like any saved page,
    only if its key has no record file containing a JSON object. If file names differ only in the case of their
    extension, the last in sort order is used. Source files are not modified, and importing them again
    writes only what has changed.

    Returns one row per ``record_key`` with its ``origin`` (page, record or both), ``html_bytes`` and stored record.
    """
    spark = configure(archive.versions.spark)
    page_files = Folder(spark, page_dir)
    record_files = Folder(spark, record_dir)
    page_listing, file_records = run_concurrently(
        spark,
        lambda: materialize(_deduplicate_by_key(page_files.listing(PAGE_SUFFIX))),
        lambda: _materialize_dense(
            _read_records(
                record_files.read(
                    _deduplicate_by_key(record_files.listing(RECORD_SUFFIX))
                )
            )
        ),
    )
    is_record = F.isnotnull("record_json")
    # Use the file listing to decide which pages need parsing before reading their contents.
    flagged_listing = page_listing.join(
        file_records.select("record_key", is_record.alias("has_record")),
        "record_key",
        "left",
    )
    pages = _materialize_dense(page_files.read(flagged_listing))
    page_records = saved_page_records(
        pages.where(~F.col("has_record").eqNullSafe(True))
    ).select("*", _key_from_file_name("source_file"))
    archive_rows = pages.select(
        "record_key",
        F.col("modified_at").alias("fetched_at"),
        F.format_string(ARCHIVE_FILE, "record_key").alias("source_file"),
        decode_utf8(F.col("file_bytes")).alias("html"),
    )
    run_concurrently(
        spark,
        lambda: archive.put_changed(archive_rows),
        lambda: store.put_changed(
            file_records.where(is_record).unionByName(
                _materialize_dense(conform_to_schema(page_records, store.schema))
            )
        ),
    )

    origin = (
        F.when(F.isnull("is_filed"), "page")
        .when(F.isnull("size"), "record")
        .otherwise("both")
    )
    keys = page_listing.join(
        file_records.select("record_key", F.lit(True).alias("is_filed")),
        "record_key",
        "full",
    )
    key_metadata = keys.select(
        "record_key", origin.alias("origin"), F.col("size").alias("html_bytes")
    )
    return key_metadata.join(store.read(), "record_key", "left")


def _materialize_dense(df: DataFrame) -> DataFrame:
    return materialize(df, file_format=COMPRESSED_PARQUET)


def _key_from_file_name(file_name_col: str) -> Column:
    return F.regexp_replace(file_name_col, r"\.[^.]*\z", "").alias("record_key")


def _deduplicate_by_key(listing: DataFrame) -> DataFrame:
    return get_latest_per_key(
        listing.select("*", _key_from_file_name("file_path")),
        ["record_key"],
        ["file_path"],
    )


def _read_records(files: DataFrame) -> DataFrame:
    """Return one row per file. Only the key is populated unless the file contains a JSON object."""
    json_text = F.col("record_json")
    root = Json.root(F.col("document"))
    decoded = with_column_once(
        files, "record_json", trim_json(decode_utf8(F.col("file_bytes")))
    )
    object_columns = {
        "record": F.when(root.is_object(), root.value()),
        "record_json": F.when(root.is_object(), json_text),
    }
    parsed = with_column_once(
        decoded, "document", parse_document(json_text)
    ).withColumns(object_columns)
    return parsed.select(
        "record_key",
        *(field.alias(name) for name, field in record_fields().items()),
        "record_json"
    )
