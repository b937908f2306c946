"""Spark execution helpers for the operators: checkpointing and evenly partitioned grouped maps."""

from collections.abc import Callable
from contextvars import copy_context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from postlens.scratch import materialize, scratch_scope
from postlens.session import SKEW_JOIN_SETTINGS, temporary_default_settings

_STEP_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_MAX_TOP_K_PARTITIONS = 2048


def checkpoint_step(rows: DataFrame) -> DataFrame:
    """Materialize a step's result to shared storage, clean up its shuffle files and read it back.

    The step does not need to be recomputed if an executor is lost afterwards.
    """
    with temporary_default_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


def checkpoint_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(checkpoint_step, compute())


def get_top_k(rows: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``.

    Each task computes a local top-k and a single task merges them. The partition count is capped so
    that the merge task's input does not grow with the table.
    """
    return rows.coalesce(_MAX_TOP_K_PARTITIONS).orderBy(*order_by).limit(count)


def get_partition_count(total_size: int | None, partition_size: int) -> int:
    """Return ``total_size`` divided by ``partition_size``, rounded up, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def map_parts(
    rows: DataFrame,
    part: str,
    parts: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by the int column ``part``, with values 0 to ``parts`` - 1, and apply ``func`` to each group.

    Groups are assigned to tasks round-robin. Hash partitioning would leave some tasks idle, and adaptive
    query execution would coalesce groups that are small in bytes but expensive to process.
    """
    spark = rows.sparkSession
    max_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = rows.repartitionById(min(parts, max_tasks), part)
    return partitioned.groupBy(part).applyInArrow(lambda group: func(group), schema)
