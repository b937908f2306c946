"""Merge logged post records into the master in a single batch, per writer or in monthly increments."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import month_start
from postlens.operators.merging import aggregate_patches, has_known_writer
from postlens.plans.parallel import run_concurrently
from postlens.schemas import Schema, conform_to_schema
from postlens.scratch import materialize, scratch_scope
from postlens.sources.stores import MasterStore
from postlens.sources.tables import empty_table
from postlens.sources.versions import IdempotencyKey, Version, publish_table

_JOB_STATS_SCHEMA: Schema = {
    "writer": "string",
    "records": "bigint",
    "rows_added": "bigint",
    "rows_updated": "bigint",
    "rows_contested": "bigint",
    "master_rows": "bigint",
    "total_likes": "bigint",
    "with_description": "bigint",
}
_INCREMENT_SCHEMA: Schema = {
    "month_start": "date",
    "records": "bigint",
    "rows_added": "bigint",
    "rows_updated": "bigint",
    "master_rows": "bigint",
    "total_likes": "bigint",
}


def merge_records(
    records: DataFrame, master: MasterStore, quarantine_path: str
) -> None:
    """Merge records in parse order, and write those from unknown writers to a quarantine table."""
    quarantined = records.where(~has_known_writer()).dropDuplicates(["record_id"])
    draft, _ = run_concurrently(
        records.sparkSession,
        lambda: master.draft(aggregate_patches(records)),
        lambda: publish_table(quarantined, quarantine_path),
    )
    master.publish(draft)


def merge_concurrently(
    records: DataFrame, master: MasterStore, writers: Sequence[str]
) -> DataFrame:
    """Merge each writer's records in a separate job. Jobs start concurrently and commit in the given order.

    Returns one row per ``writer`` with its ``records``, ``rows_added``, ``rows_updated`` and ``rows_contested``
    (updated rows also written by a job that committed earlier). ``master_rows``, ``total_likes`` and
    ``with_description`` are computed from the master version that the job published.
    """
    spark = records.sparkSession
    writer = F.col("writer")
    jobs = (
        partial(
            master.draft, aggregate_patches(records.where(writer == name)), writer=name
        )
        for name in writers
    )
    versions = [master.publish(draft) for draft in run_concurrently(spark, *jobs)]

    def compute_version_stats(version: Version) -> DataFrame:
        stats = master.read(version).agg(
            F.count("*").alias("master_rows"),
            F.when(F.count("likes") == 0, 0)
            .otherwise(F.try_sum("likes"))
            .alias("total_likes"),
            F.count("description").alias("with_description"),
        )
        return stats.withColumns(
            {name: F.lit(value) for name, value in version.notes.items()}
        )

    merged_records = records.where(writer.isin(*writers))
    record_counts = merged_records.groupBy("writer").agg(
        F.count_distinct("record_id").alias("records")
    )
    writers_by_url = (
        merged_records.where(F.isnotnull("url"))
        .groupBy("url")
        .agg(F.collect_set("writer").alias("writers"))
    )
    later_writers = F.slice(
        F.array_intersect(F.lit(list(writers)), "writers"), 2, len(writers)
    )
    conflict_counts = (
        writers_by_url.select(F.explode(later_writers).alias("writer"))
        .groupBy("writer")
        .count()
    )
    job_stats = reduce(DataFrame.union, map(compute_version_stats, versions)).join(
        record_counts, "writer", "left"
    )
    joined = job_stats.join(
        conflict_counts.toDF("writer", "rows_contested"), "writer", "left"
    )
    return conform_to_schema(
        joined.fillna(0, ["records", "rows_contested"]), _JOB_STATS_SCHEMA
    )


def merge_by_month(
    records: DataFrame, master: MasterStore, backlog_name: str = "backlog"
) -> None:
    """Merge a backlog in increments of one calendar month, oldest first, publishing after each.

    The master tracks committed increments by backlog name, month and a fingerprint of their record IDs.
    They are skipped on restart or when the same records are redelivered, while a month whose record IDs
    have changed is merged again. Late-arriving records set only values that no newer record has
    written, and previously merged records have no effect. The backlog is aggregated only once.
    """
    monthly_records = records.where(has_known_writer()).withColumn(
        "month_start", month_start(F.col("parsed_at"))
    )
    ids_by_month = (
        monthly_records.select("month_start", "record_id")
        .distinct()
        .groupBy("month_start")
    )
    # Safe to collect: one row per calendar month, regardless of input size.
    month_stats = sorted(
        ids_by_month.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64("record_id")))
        ).collect()
    )
    record_counts = {month: count for month, count, _ in month_stats}
    idempotency_keys = {
        month: IdempotencyKey(f"{backlog_name}/{month}/{count}/{digest}")
        for month, count, digest in month_stats
    }
    pending_months = [
        month for month, key in idempotency_keys.items() if not master.includes(key)
    ]
    if not pending_months:
        return
    patches = materialize(
        aggregate_patches(
            monthly_records.where(F.col("month_start").isin(pending_months)),
            per=["month_start"],
        ),
        "month_start",
    )
    for month in pending_months:
        with scratch_scope(records.sparkSession):
            increment = patches.where(F.col("month_start") == month)
            master.merge(
                increment,
                idempotency_keys[month],
                unordered=True,
                month_start=str(month),
                records=record_counts[month],
            )


def read_increment_log(master: MasterStore) -> DataFrame:
    """Return one row per published increment, with its merge counts and that version's row count and total likes."""
    log = empty_table(master.versions.spark, _INCREMENT_SCHEMA)
    for version in master.versions.history():
        if "month_start" in version.notes:
            stats = master.read(version).agg(
                F.count("*").alias("master_rows"),
                F.try_sum(F.zeroifnull("likes")).alias("total_likes"),
            )
            log_entry = stats.withColumns(
                {name: F.lit(value) for name, value in version.notes.items()}
            )
            log = log.union(conform_to_schema(log_entry, _INCREMENT_SCHEMA))
    return log
