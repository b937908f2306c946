"""Exact deduplication: group by a 128-bit hash, then verify with a byte-for-byte comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.binding import with_column_once
from postlens.llm.documents import (
    WHITESPACE,
    select_representatives,
    keep_representatives,
    keyed_texts,
    row_id,
)
from postlens.llm.steps import checkpoint_step
from postlens.operators.joins import lookup_join, prefilter, with_group_totals


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]", " ")


def hash_128(content: Column) -> Column:
    """Compute a fast 128-bit hash. It need not be collision-resistant, as texts are never merged on hash alone."""
    return F.unhex(F.md5(content))


def find_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_whitespace,
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Group the documents whose normalised texts are equal byte for byte.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``key``.

    Only hashes are shuffled for a text that occurs once. Texts that share a hash are read again and
    compared, and each task shuffles only one copy of each text, regardless of group size.

    A null text is treated as empty, and long texts are compared in full. Exactly one row per group is kept,
    even if rows or ids are duplicated. Null ids sort last. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = keyed_texts(docs).withColumn("doc_id", F.col("key.doc_id"))

    def hash_contents(df: DataFrame) -> DataFrame:
        contents = with_column_once(
            df, "content", normalise(F.col("text")).cast("binary")
        )
        return contents.select(
            "key", "content", content_hash(F.col("content")).alias("hash")
        )

    digest = F.sha2("content", 256).alias("text_sha256")
    fingerprints = checkpoint_step(
        hash_contents(texts).select("key", "hash", digest, row_id())
    )

    def fetch_contents(hashes: DataFrame) -> DataFrame:
        matching_ids = lookup_join(
            fingerprints.select("hash", "key.doc_id"), hashes, ["hash"], "left_semi"
        )
        return hash_contents(prefilter(texts, matching_ids, "doc_id"))

    collisions = checkpoint_step(
        _find_duplicate_hashes(
            fetch_contents(_find_duplicate_hashes(fingerprints)).drop("key").distinct()
        )
    )
    if collisions.isEmpty():
        members = fingerprints.withColumn("group", F.col("hash"))
    else:
        variants = with_group_totals(
            fetch_contents(collisions).distinct(), "content", variant=F.min("key")
        )
        disambiguated = fingerprints.join(
            checkpoint_step(variants.drop("content")), ["key", "hash"], "left"
        )
        members = disambiguated.withColumn("group", F.struct("hash", "variant"))
    return select_representatives(members).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256", "key"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their columns."""
    return keep_representatives(docs, find_duplicates(docs))


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().where(F.col("count") > 1).select("hash")
