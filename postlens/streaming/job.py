"""Base classes and helpers for streaming jobs.

Input may be duplicated or arbitrarily late, and late rows must not be dropped, so there are no watermarks:
state is kept indefinitely, on disk in RocksDB, and published rows are updated when late input changes them.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlens.scratch import materialize, scratch_scope
from postlens.session import configure, is_local, apply_default_settings

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SALT_BUCKETS = 32


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Drop the rows of a stream whose key has been seen before.

    Streaming deduplication has no partial aggregation before the shuffle, so all duplicates of a hot key
    would go to one task. To limit this skew, rows are deduplicated within salt buckets first.
    """
    salted = stream.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
    return salted.dropDuplicates([key, "_lane"]).dropDuplicates([key]).drop("_lane")


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoint in one folder.

    A job restarted on the same folder resumes from the checkpoint. Spark may then replay the last
    micro-batch, so ``publish`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of rows that each micro-batch inserts or updates."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    @abstractmethod
    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Return the stream writer that sends the changes to the sink."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        apply_default_settings(self.spark, STATE_SETTINGS)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(self.changes(*streams)).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _limit_local_state_partitions(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class TableUpdateJob(StreamJob):
    """A streaming job that updates its output tables through ``foreachBatch``."""

    @abstractmethod
    def publish(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the changes from one micro-batch to the output tables."""

    def condense(self, changes: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows that ``publish`` needs."""
        return changes

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch first so the stateful operators run exactly once, to completion.
            with scratch_scope(self.spark):
                self.publish(
                    materialize(self.condense(batch_df), session=self.spark), batch_id
                )

        return changes.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _limit_local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to the default parallelism in local mode, unless configured.

    A stream opens a state store per shuffle partition, and the default 200 would overload one machine.
    """
    conf_key = "spark.sql.shuffle.partitions"
    should_override = is_local(spark) and spark.conf.get(conf_key, None) is None
    if should_override:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(conf_key)
