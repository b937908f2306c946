"""Upsert post records into the master table, which holds one row per post URL.

The result is equivalent to upserting the records one at a time. Each record updates the first master row
with its URL, overwriting the columns its writer supplies (even with nulls), or inserts a row if none
matches. To do this in bulk, the records for each URL are first aggregated into a single patch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.counts import COUNTS
from postlens.functions.json_values import to_json_array
from postlens.operators.latest import RECORD_ORDER
from postlens.operators.ordering import number_rows
from postlens.schemas import MASTER_SCHEMA, Schema
from postlens.scratch import materialize

WRITERS = ("keyword", "folder", "campaign")

# Master columns that are written together: group name -> (its columns, the writers that supply it).
COLUMN_GROUPS = {
    "post": (
        (
            "url",
            "title",
            "author",
            "content",
            "likes",
            "comments",
            "date_published",
            "images",
        ),
        WRITERS,
    ),
    "page": (("shared_url", "description", "source_file"), ("keyword", "folder")),
    "saved": (("raw_jsonld_present",), ("folder",)),
    "fetch": (("reposts", "fetched_url"), ("campaign",)),
}

# The stored master also tracks the id, if any, of the last record written to each row.
STORED_MASTER: Schema = {
    "row_no": "bigint",
    "last_record_id": "bigint",
    **MASTER_SCHEMA,
}
# On disk, each column group also has a version stamp: the log position, if any, of the record that wrote it.
# A row may be flagged as ``shadowed`` by an earlier row with the same URL; merges never update such rows.
STAMPED_MASTER: Schema = {
    **STORED_MASTER,
    **{
        f"{group}_stamp": "struct<parsed_at: timestamp_ntz, record_id: bigint>"
        for group in COLUMN_GROUPS
    },
    "shadowed": "boolean",
}


def has_known_writer() -> Column:
    """Return whether a record comes from a job that is allowed to write to the master."""
    return F.coalesce(F.col("writer").isin(*WRITERS), F.lit(False))


def as_master_rows(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the master columns, with nulls for those the ``writer`` does not supply."""
    writer = F.col("writer")
    derived_cols = {
        "images": to_json_array(F.col("images")),
        "raw_jsonld_present": F.size("raw_jsonld") > 0,
        **{name: F.coalesce(name, F.when(writer == "campaign", 0)) for name in COUNTS},
    }
    master_cols = (
        F.when(writer.isin(*writers), derived_cols.get(name, F.col(name))).alias(name)
        for names, writers in COLUMN_GROUPS.values()
        for name in names
    )
    return records.where(has_known_writer()).select(*passthrough_cols, *master_cols)


def aggregate_patches(
    records: DataFrame,
    order_cols: Sequence[str] = RECORD_ORDER,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build one patch per URL and ``per`` value, with each column group's latest values by ``order_cols``.

    A record without a URL gets its own patch. Duplicate records do not affect the result. This is a
    plain aggregation, so it also supports streaming DataFrames.
    """
    stamp = (
        F.col("turn")
        if tuple(order_cols) == RECORD_ORDER
        else F.lit(None).cast(STAMPED_MASTER["post_stamp"])
    )
    if "record_id" not in records.columns:
        records = records.withColumn("record_id", F.lit(None).cast("bigint"))
    rows = as_master_rows(
        records.withColumn("turn", F.struct(*order_cols)),
        *per,
        "turn",
        "writer",
        "record_id",
    )

    def latest_group_values(group: str) -> Column:
        names, writers = COLUMN_GROUPS[group]
        values = F.struct(*names, stamp.alias(f"{group}_stamp"))
        return F.max_by(
            values, F.when(F.col("writer").isin(*writers), F.col("turn"))
        ).alias(group)

    return rows.groupBy(
        *per, F.coalesce(merge_key("record_id"), F.to_json("turn")).alias("identity")
    ).agg(
        F.min("turn").alias("first_turn"),
        F.max_by("record_id", "turn").alias("record_id"),
        *map(latest_group_values, COLUMN_GROUPS),
    )


def merge_key(record_id_col: str | None = None) -> Column:
    """Build the merge key from the URL, falling back to ``record_id_col`` (if given) when the URL is null."""
    url_key = F.concat(F.lit("url "), F.col("url"))
    if record_id_col is None:
        return url_key
    return F.coalesce(
        url_key, F.concat(F.lit("record "), F.col(record_id_col).cast("string"))
    )


def get_first_row_per_key(master: DataFrame, unordered: bool = False) -> DataFrame:
    """Return the lowest ``row_no`` per merge key (``identity``), which is the row a patch updates."""
    key = merge_key("last_record_id" if unordered else None).alias("identity")
    return master.groupBy(key).agg(F.min("row_no").alias("row_no"))


def with_shadowed_flag(master: DataFrame) -> DataFrame:
    """Recompute ``shadowed``, which is true when an earlier row in ``master`` has the same URL."""
    row_bounds = master.groupBy("url").agg(
        F.min("row_no").alias("first"), F.max("row_no").alias("last")
    )
    duplicate_urls = materialize(
        row_bounds.where(F.col("first") < F.col("last")).drop("last")
    )
    flagged = master.join(duplicate_urls, "url", "left").withColumn(
        "shadowed", F.col("row_no") > F.col("first")
    )
    return flagged.drop("first")


def apply_patches(
    master: DataFrame, patches: DataFrame, last_row_no: Column, unordered: bool = False
) -> DataFrame:
    """Upsert patches into the stamped master, marking updated and added rows in ``effect``.

    New rows are numbered after ``last_row_no``, in order of their first record. Both joins are
    one-to-one, so a hot URL cannot skew them.

    Set ``unordered`` if records may arrive late or be replayed. Patches then preserve values written by
    newer records, and a record without a URL is matched by record id. Otherwise patches always
    overwrite, and a record without a URL always inserts a new row.
    """
    existing_keys = get_first_row_per_key(master, unordered)
    new_keys = patches.select("identity", "first_turn").join(
        existing_keys, "identity", "left_anti"
    )
    numbered_keys = number_rows(new_keys, [], ["first_turn"], "place")
    targets = existing_keys.withColumn("effect", F.lit("updated")).union(
        numbered_keys.select("identity", last_row_no + F.col("place"), F.lit("added"))
    )
    joined = master.join(patches.join(targets, "identity"), "row_no", "full")
    return joined.withColumns(_patched_values(unordered)).select(
        *STAMPED_MASTER, "effect"
    )


def build_change_log(master: DataFrame, patches: DataFrame) -> DataFrame:
    """Return one row per stored value that the patches would fill, erase or change, without applying them."""
    new_values = _patched_values()
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("old_value"),
            new_values[name].cast("string").alias("new_value"),
        )
        for name in MASTER_SCHEMA
        if name in new_values
    )
    change_kind = (
        F.when(F.isnull("old_value"), "filled")
        .when(F.isnull("new_value"), "erased")
        .otherwise("changed")
    )
    return (
        master.join(patches.join(get_first_row_per_key(master), "identity"), "row_no")
        .select("row_no", F.inline(F.array(*comparisons)))
        .where(~F.equal_null("old_value", "new_value"))
        .select(
            "row_no",
            "column_name",
            change_kind.alias("change_kind"),
            "old_value",
            "new_value",
        )
    )


def deduplicate_within_batches(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by batch and URL, keeping the latest record's ``columns`` and the first record's position."""
    unique_records = records.select(
        "batch_id", "url", *RECORD_ORDER, *columns
    ).dropDuplicates(["record_id"])
    return (
        number_rows(unique_records, ["batch_id"], RECORD_ORDER, "pos")
        .groupBy("batch_id", "url", F.when(F.isnull("url"), F.col("record_id")))
        .agg(
            F.min("pos").alias("first_pos"),
            F.count("*").alias("records"),
            F.max_by(F.struct("record_id", *columns), "pos").alias("last"),
        )
        .select(
            "last.record_id",
            "batch_id",
            "url",
            "first_pos",
            "records",
            *(f"last.{name}" for name in columns),
        )
    )


def _patched_values(unordered: bool = False) -> dict[str, Column]:
    def should_update(group: str) -> Column:
        is_stale = F.col(f"{group}.{group}_stamp") < F.col(f"{group}_stamp")
        return (
            F.isnotnull(group) & ~is_stale.eqNullSafe(True)
            if unordered
            else F.isnotnull(group)
        )

    values = {
        name: F.when(should_update(group), F.col(f"{group}.{name}")).otherwise(
            F.col(name)
        )
        for group, (names, _) in COLUMN_GROUPS.items()
        for name in (*names, f"{group}_stamp")
    }
    last_record_id = F.when(should_update("post"), F.col("record_id")).otherwise(
        F.col("last_record_id")
    )
    return {**values, "last_record_id": last_record_id}
