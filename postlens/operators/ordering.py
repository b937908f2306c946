"""Skew-resistant row numbers, running totals and lag/lead lookups within groups.

A plain window sorts each group in a single task, which does not scale to a viral post or a huge batch.
Instead, rows are range-partitioned by (keys, order) into slices of roughly equal size, so a large
group spans many slices. Windows run per group and slice, and the results are combined with the
carry-over from the group's other slices, taken from a summary with at most one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from postlens.scratch import materialize

_SLICE = "_slice"
_GLOBAL_GROUP = "_only_group"

SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, with chainable methods that add window columns."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` into slices. Boundaries are sampled, so materialize to keep them stable."""
        partitioned = df.repartitionByRange(*keys, *order_cols).withColumn(
            _SLICE, F.spark_partition_id()
        )
        if not keys:
            partitioned = partitioned.withColumn(_GLOBAL_GROUP, F.lit(0))
            keys = [_GLOBAL_GROUP]
        observation = Observation()
        sliced = materialize(
            partitioned.observe(
                observation, F.zeroifnull(F.max(_SLICE)).alias("last_slice")
            )
        )
        return cls(sliced, keys, order_cols, observation.get["last_slice"] + 1)

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far, dropping internal columns."""
        return self.sliced.drop(_SLICE, _GLOBAL_GROUP)

    def numbered(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.running_totals(**{name: F.lit(1)})

    def running_totals(self, **amounts: Column) -> "OrderedGroups":
        """Add a per-group cumulative sum of each amount, including the current row. Nulls count as 0."""
        sums = {name: F.try_sum(amount) for name, amount in amounts.items()}
        joined = self._with_carry(sums, F.try_sum, F.asc)
        cumulative_window = self._within_slice(F.asc).rowsBetween(
            Window.unboundedPreceding, 0
        )
        totals = {
            name: F.try_add(
                F.try_sum(F.zeroifnull(amount)).over(cumulative_window),
                F.zeroifnull(name),
            )
            for name, amount in amounts.items()
        }
        return replace(self, sliced=joined.withColumns(totals))

    def previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the nearest non-null ``value`` from the group's preceding rows."""
        return self._nearest(name, value, F.asc, F.max_by)

    def following(self, name: str, value: Column) -> "OrderedGroups":
        """Add the nearest non-null ``value`` from the group's following rows."""
        return self._nearest(name, value, F.desc, F.min_by)

    def _nearest(
        self, name: str, value: Column, direction: SortDirection, boundary_agg: Callable
    ) -> "OrderedGroups":
        def last_non_null(column: Column | str) -> Column:
            return F.last(column, ignorenulls=True)

        boundary_value = boundary_agg(
            value, F.when(F.isnotnull(value), F.struct(*self.order))
        )
        joined = self._with_carry({name: boundary_value}, last_non_null, direction)
        window = self._within_slice(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return replace(
            self,
            sliced=joined.withColumn(
                name, F.coalesce(last_non_null(value).over(window), name)
            ),
        )

    def _within_slice(self, direction: SortDirection) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(direction, self.order)
        )

    def _with_carry(
        self, slice_aggs: dict[str, Column], combine: Callable, direction: SortDirection
    ) -> DataFrame:
        """Join each row to the combined aggregates of its group's preceding slices, ordered by ``direction``."""
        if self.slices == 1:
            return self.sliced.withColumns(
                dict.fromkeys(slice_aggs, F.lit(None))
            ).coalesce(1)
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = (
            self.sliced.groupBy(*self.keys, _SLICE)
            .agg(*(agg_expr.alias(name) for name, agg_expr in slice_aggs.items()))
            .withColumns(
                {name: combine(name).over(preceding_slices) for name in slice_aggs}
            )
            .where(F.isnotnull(F.coalesce(*slice_aggs)))
        )
        # Safe to broadcast: only one group can span each slice boundary, so there is at most one row per slice.
        joined = self.sliced.join(F.broadcast(carry_over), [*self.keys, _SLICE], "left")
        # Hash partitioning would put several slices in some partitions and leave others empty.
        return joined.repartitionById(self.slices, _SLICE)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add the column ``name`` with a 1-based row number per key, ordered by ``order_cols``."""
    return OrderedGroups.of(df, keys, order_cols).numbered(name).rows()


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    join_key: str,
    probe_time_col: str,
    event_order_cols: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Add the ``event_order_cols`` (time, id) of the nearest event with the same key to each probe row.

    Matches the last event at or before ``probe_time_col`` or, if ``forward``, the first at or after it.
    Unmatched rows get nulls. Both inputs are unioned into a single timeline to avoid a pairwise join.
    """
    event_time_col, event_id_col = event_order_cols

    def build_sort_keys(
        time_col: str, priority: int, tiebreak: Column
    ) -> dict[str, Column]:
        return {
            "_time": F.col(time_col),
            "_turn": F.lit(priority),
            "_tiebreak": tiebreak,
        }

    probe_rows = probes.withColumns(
        build_sort_keys(
            probe_time_col, -1 if forward else 1, F.xxhash64(*probes.columns)
        )
    )
    # Deduplicate events to avoid skew: rows with equal sort keys cannot be split across slices.
    distinct_events = events.select(join_key, *event_order_cols).distinct()
    event_rows = distinct_events.withColumns(
        {
            **build_sort_keys(event_time_col, 0, F.col(event_id_col)),
            "_event": F.struct(*event_order_cols),
        }
    )
    timeline = probe_rows.unionByName(
        event_rows.drop(*event_order_cols), allowMissingColumns=True
    )
    groups = OrderedGroups.of(timeline, [join_key], ["_time", "_turn", "_tiebreak"])
    find_nearest = groups.following if forward else groups.previous
    return (
        find_nearest("_match", F.col("_event"))
        .rows()
        .where(F.col("_turn") != 0)
        .select(*probes.columns, "_match.*")
    )
