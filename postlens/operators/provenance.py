"""Trace rows back to their archived page and full stored record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import non_empty
from postlens.functions.urls import ARCHIVE_FILE, record_key
from postlens.operators.joins import lookup_join
from postlens.sources.stores import PageArchive, RecordStore


def source_key() -> Column:
    """Derive a master row's record key from its archive file name, falling back to a URL and then to null."""
    prefix, suffix = ARCHIVE_FILE.split("%s")
    file = F.col("source_file")
    key_from_file = F.substr(
        file, F.lit(len(prefix) + 1), F.length(file) - len(prefix + suffix)
    )
    url = F.coalesce(non_empty(F.col("fetched_url")), non_empty(F.col("url")))
    return F.when(
        file.startswith(prefix) & file.endswith(suffix), key_from_file
    ).otherwise(record_key(url))


def with_sources(
    df: DataFrame, archive: PageArchive, record_store: RecordStore
) -> DataFrame:
    """Look up each row's ``record_key`` and add the stored ``page`` and ``record`` as structs.

    Each struct is null if there is no match. The page's HTML is replaced by ``html_sha256`` to avoid shuffling it.
    """
    pages = archive.read_for(
        df,
        lambda rows: rows.withColumn("html_sha256", F.sha2("html", 256)).drop("html"),
    )
    for name, source_df in {"page": pages, "record": record_store.read_for(df)}.items():
        df = lookup_join(
            df,
            source_df.select("record_key", F.struct("*").alias(name)),
            ["record_key"],
        )
    return df
