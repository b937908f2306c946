"""Restore master values that were overwritten by later, less complete records of a post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.latest import RECORD_ORDER
from postlens.operators.merging import as_master_rows
from postlens.schemas import MASTER_SCHEMA, conform_to_schema
from postlens.scratch import materialize
from postlens.site import DEFAULT_SITE, Site
from postlens.sources.stores import MasterStore
from postlens.sources.tables import empty_table
from postlens.sources.versions import VersionedTable

REPAIRED_COLUMNS = (
    "title",
    "author",
    "content",
    "description",
    "date_published",
    "likes",
    "comments",
)


def repair_master(
    master: MasterStore, records: DataFrame, log_path: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Backfill null, empty or zero values in the first master row for each post URL.

    Each value comes from the latest record that has one, falling back to the same row of the master's initial
    table. Restored values are appended to the log at ``log_path`` before the master is updated, and returned as
    ``url``, ``column_name``, ``row_no``, ``restored_value`` and the source ``record_id``, if any. Nothing is
    written if there is nothing to restore.
    """
    initial = (
        empty_table(records.sparkSession, MASTER_SCHEMA)
        if master.initial is None
        else master.initial
    )
    repairs = materialize(
        _find_repair_candidates(
            master.read(), records, conform_to_schema(initial, MASTER_SCHEMA), site
        )
    )
    if repairs.isEmpty():
        return repairs
    VersionedTable(records.sparkSession, log_path, repairs.schema).append(repairs)
    repairs_by_row = repairs.groupBy("row_no").agg(
        F.map_from_entries(
            F.collect_list(F.struct("column_name", "restored_value"))
        ).alias("fixes")
    )
    # Recheck that each value is still missing, since a concurrent merge may have filled it.
    updates = {
        name: F.coalesce(
            F.when(F.isnull(_null_if_empty_or_zero(name)), F.col("fixes")[name]).cast(
                MASTER_SCHEMA[name]
            ),
            name,
        )
        for name in REPAIRED_COLUMNS
    }
    master.rewrite(
        lambda df: df.join(repairs_by_row, "row_no", "left").withColumns(updates)
    )
    return repairs


def _null_if_empty_or_zero(name: str) -> Column:
    return F.nullif(
        F.col(name), F.lit(0 if MASTER_SCHEMA[name] == "bigint" else "")
    ).cast("string")


def _find_repair_candidates(
    master: DataFrame, records: DataFrame, initial: DataFrame, site: Site
) -> DataFrame:
    def get_latest_non_empty(name: str) -> Column:
        value_with_source = F.struct(
            _null_if_empty_or_zero(name).alias("value"), "record_id"
        )
        return F.max_by(
            value_with_source,
            F.when(F.isnotnull(_null_if_empty_or_zero(name)), F.struct(*RECORD_ORDER)),
        )

    is_post = site.is_post(F.col("url"))
    missing_columns = F.array(
        *(
            F.when(F.isnull(_null_if_empty_or_zero(name)), name)
            for name in REPAIRED_COLUMNS
        )
    ).alias("gaps")
    targets = (
        master.where(is_post)
        .groupBy("url")
        .agg(F.min(F.struct("row_no", missing_columns)).alias("first"))
    )
    records_by_url = as_master_rows(records.where(is_post), *RECORD_ORDER).groupBy(
        "url"
    )
    candidate = F.col("readings")[F.col("place")]
    return (
        targets.select("url", "first.*")
        .join(
            records_by_url.agg(
                F.array(*map(get_latest_non_empty, REPAIRED_COLUMNS)).alias("readings")
            ),
            "url",
            "left",
        )
        .join(
            initial.select(
                "row_no",
                F.array(*map(_null_if_empty_or_zero, REPAIRED_COLUMNS)).alias(
                    "originals"
                ),
            ),
            "row_no",
            "left",
        )
        .select("*", F.posexplode("gaps").alias("place", "column_name"))
        .select(
            "url",
            "column_name",
            "row_no",
            F.coalesce(candidate["value"], F.col("originals")[F.col("place")]).alias(
                "restored_value"
            ),
            candidate["record_id"].alias("record_id"),
        )
        .dropna(subset=["column_name", "restored_value"])
    )
