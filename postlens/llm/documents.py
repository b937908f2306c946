"""Shared helpers for document operators: building row keys and applying decisions to rows.

A documents table has an integer ``doc_id`` and a ``text``. Ids may be null or duplicated, so the
operators compute decisions on narrow rows identified by a ``key``, and these helpers join the decisions
back to the documents. Extra input columns never collide with an operator's internal columns.

Most documents in a corpus pass a filter, so they are passed through without a shuffle. Only rows that
match a Bloom filter of the dropped keys go through an exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.steps import checkpoint_step
from postlens.operators.joins import lookup_join, split_by_requests, with_group_totals
from postlens.operators.latest import get_latest_per_key

WHITESPACE = r"\x20\x09-\x0D"
KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, digest: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a key from the id and a hash of the text and ``extra_cols``. Keys sort by id, nulls last."""
    # Cast to the exact type the key has once stored. A type mismatch would add a shuffle when joining to stored keys.
    return (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty(), *extra_cols))
        .cast(KEY_TYPE)
        .alias("key")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the ``key`` and non-null ``text`` of every row."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def row_id() -> Column:
    """Return a ``row`` id that distinguishes duplicate rows. It is stable only once the rows are materialised."""
    return F.monotonically_increasing_id().alias("row")


def select_representatives(members: DataFrame) -> DataFrame:
    """Mark the one row with the smallest id in each ``group`` of (``key``, ``row``) members.

    Adds ``keep_id``, ``group_size`` and ``kept``. No group is collected into a single task.
    """
    sort_key = F.struct("key", "row")
    with_totals = with_group_totals(
        members, "group", first=F.min(sort_key), group_size=F.count("*")
    )
    decision_cols = {
        "keep_id": F.col("first.key.doc_id"),
        "kept": F.col("first.row") == F.col("row"),
    }
    return with_totals.withColumns(decision_cols).drop("first", "group", "row")


def keep_representatives(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` marked ``kept``, breaking ties on the other columns."""
    duplicates_by_key = decisions.where(F.col("group_size") > 1).groupBy("key")
    keep_flags = duplicates_by_key.agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    affected_keys = checkpoint_step(
        keep_flags.where(~F.col("all_stay")).drop("all_stay")
    )
    candidates, passthrough = split_by_requests(_keyed_rows(docs), affected_keys, "key")
    deduplicated = get_latest_per_key(
        candidates.withColumn("rest", F.to_json(F.col("row").dropFields("text"))),
        ["key"],
        ["rest"],
    )
    retained = deduplicated.join(
        affected_keys.where(~F.col("one_stays")), "key", "left_anti"
    )
    return passthrough.select("row.*").union(retained.select("row.*"))


def drop_rows(docs: DataFrame, rejected: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop the rows of ``docs`` whose ``document_key(*extra_cols)`` matches a ``key`` in ``rejected``."""
    keys = checkpoint_step(rejected.select("key").distinct())
    candidates, passthrough = split_by_requests(
        _keyed_rows(docs, *extra_cols), keys, "key"
    )
    return passthrough.select("row.*").union(
        candidates.join(keys, "key", "left_anti").select("row.*")
    )


def repeat_rows(docs: DataFrame, decisions: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each row of ``docs`` ``copies`` times, joining to ``decisions`` on ``document_key(*extra_cols)``."""
    copy_counts = (
        decisions.where(F.col("copies") > 0).select("key", "copies").distinct()
    )
    joined = lookup_join(_keyed_rows(docs, *extra_cols), copy_counts, ["key"], "inner")
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(document_key(*extra_cols), F.struct("*").alias("row"))
