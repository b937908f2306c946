"""Exact map-side filtering of a large log by an id set of any size."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from postlens.operators.ordering import OrderedGroups
from postlens.scratch import materialize

# Maximum size of a single broadcast: enough for 8 million ids at 1% selectivity.
FILTER_BYTES = 32 * 1024 * 1024

_OFFSET_BITS = 12
_BYTES_PER_BLOCK, _BYTES_PER_ID = 80, 2
# Beyond this many full scans of the log, a single shuffle is cheaper.
_MAX_SCANS = 4
# Skew tolerance: a shuffle is only worthwhile once a task exceeds an even share by 25% plus this many rows.
_UNEVEN_SHARE, _SPARE_ENTRIES = 1.25, 2_000
_ENTRIES_PER_TASK = 10_000


@dataclass(frozen=True)
class IdFilter:
    """A set of ``count`` integers, packed as 16-bit offsets within blocks of 4,096 consecutive ids.

    Its ``size`` in bytes depends on the ids it contains, and it has no false positives. A set larger
    than ``most_bytes`` is applied one id range at a time.
    """

    blocks: DataFrame
    key: str
    count: int
    size: int
    most_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: str, most_bytes: int | None = None) -> "IdFilter":
        """Build a filter from the non-null values of column ``key``. Eagerly evaluates ``df`` once."""
        offsets = F.collect_set(_offset(key)).alias("_offsets")
        packed = (
            df.where(F.isnotnull(key)).groupBy(_block(key).alias("_block")).agg(offsets)
        )
        stats = Observation()
        metrics = F.count("*").alias("blocks"), F.zeroifnull(
            F.sum(F.size("_offsets"))
        ).alias("ids")
        blocks = materialize(packed.observe(stats, *metrics))
        size = stats.get["blocks"] * _BYTES_PER_BLOCK + stats.get["ids"] * _BYTES_PER_ID
        return cls(blocks, key, stats.get["ids"], size, most_bytes or FILTER_BYTES)

    def without(self, df: DataFrame) -> "IdFilter":
        """Return a new filter that excludes the ids in ``df``."""
        remaining_ids = self._ids().join(
            df.select(self.key).distinct(), self.key, "left_anti"
        )
        return self.of(remaining_ids, self.key, self.most_bytes)

    def portions(self, log: DataFrame) -> list[DataFrame]:
        """Return the matching rows of ``log`` as batches to evaluate sequentially; no batches if the set is empty.

        Each batch scans one id range, skipping files outside it, and broadcasts only the part of the set in
        that range. If the log's files are so poorly clustered by id that the scans would overlap too much,
        this falls back to a single sort-merge join.
        """
        is_match = (_block(self.key) == F.col("_block")) & F.array_contains(
            "_offsets", _offset(self.key)
        )
        if not self.count:
            return []
        if self.size <= self.most_bytes:
            return [log.join(F.broadcast(self.blocks), is_match, "left_semi")]
        if self._scans_of(log) > _MAX_SCANS:
            return [log.join(self.blocks.hint("merge"), is_match, "left_semi")]
        return [
            log.where(
                F.col(self.key).between(
                    first << _OFFSET_BITS, ((last + 1) << _OFFSET_BITS) - 1
                )
            ).join(
                F.broadcast(self.blocks.where(F.col("_block").between(first, last))),
                is_match,
                "left_semi",
            )
            for first, last in self._ranges
        ]

    def pick(
        self,
        log: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``transform`` to each batch from ``portions`` and union the results.

        Multiple batches are materialized one at a time so that their broadcasts do not accumulate.
        """
        results = list(map(transform, self.portions(log) or [log.limit(0)]))
        return (
            results[0]
            if len(results) == 1
            else reduce(DataFrame.union, map(materialize, results))
        )

    def spread(self, batch: DataFrame) -> DataFrame:
        """Repartition a batch from ``portions`` for expensive processing if it is too skewed to use all cores.

        Logs are stored in arrival order, so entries from the same period are contiguous. Repartitioning by
        id range preserves that order. A balanced batch is returned unchanged.
        """
        if self.count <= _SPARE_ENTRIES:
            return batch
        cores = batch.sparkSession.sparkContext.defaultParallelism
        stats = batch.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("entries"),
            F.min(self.key).alias("low"),
            F.max(self.key).alias("high"),
        )
        max_rows, total, low, high = stats.agg(
            F.max("entries"), F.sum("entries"), F.min("low"), F.max("high")
        ).first()
        if not total or max_rows <= _UNEVEN_SHARE * total / cores + _SPARE_ENTRIES:
            return batch
        # Derive partition bounds from the id set. Range partitioning would rescan the log to sample them.
        num_partitions = cores * -(-total // (cores * _ENTRIES_PER_TASK))
        id_col = F.col(self.key)
        quantiles = [i / num_partitions for i in range(1, num_partitions)]
        (bounds,) = (
            self._ids()
            .where(id_col.between(low, high))
            .agg(F.percentile_approx(id_col, quantiles))
            .first()
        )
        return batch.repartitionById(
            num_partitions,
            F.size(F.filter(F.lit(bounds), lambda bound: bound < id_col)),
        )

    def _ids(self) -> DataFrame:
        unpacked = self.blocks.select("_block", F.explode("_offsets").alias("_offset"))
        return unpacked.select(
            (F.shiftleft("_block", _OFFSET_BITS) + F.col("_offset")).alias(self.key)
        )

    @cached_property
    def _ranges(self) -> list[tuple[int, int]]:
        """The first and last block of each range. A range may exceed ``most_bytes`` by less than one block."""
        block_bytes = _BYTES_PER_BLOCK + _BYTES_PER_ID * F.size("_offsets")
        block_sizes = self.blocks.select("_block", block_bytes.alias("weight"))
        cumulative = (
            OrderedGroups.of(block_sizes, [], ["_block"])
            .running_totals(so_far=F.col("weight"))
            .rows()
        )
        ranges = cumulative.groupBy(F.ceil(F.col("so_far") / self.most_bytes)).agg(
            F.min("_block"), F.max("_block")
        )
        return sorted((first, last) for _, first, last in ranges.collect())

    def _scans_of(self, log: DataFrame) -> float:
        """Estimate the cost of reading all ranges, in full log scans, from each partition's min and max id."""
        starts = F.lit([first for first, _ in self._ranges])
        splits = log.select(
            F.spark_partition_id().alias("split"), _block(self.key).alias("block")
        ).groupBy("split")
        spans = splits.agg(F.min("block").alias("low"), F.max("block").alias("high"))
        bounds_crossed = F.size(
            F.filter(
                starts, lambda start: (start > F.col("low")) & (start <= F.col("high"))
            )
        )
        return spans.agg(
            F.zeroifnull(F.sum(1 + bounds_crossed)) / (F.count("*") + len(self._ranges))
        ).first()[0]


def _block(key: str) -> Column:
    return F.shiftright(F.col(key).cast("bigint"), _OFFSET_BITS)


def _offset(key: str) -> Column:
    return F.col(key).bitwiseAND(2**_OFFSET_BITS - 1).cast("smallint")
