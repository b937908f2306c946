"""PCA whitening of embeddings without materializing the covariance matrix.

Input DataFrames must have an ``embedding`` column. A row is excluded if its vector is null or empty,
contains a null or non-finite value, or does not have the most common length (ties go to the longer).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.steps import map_parts, get_partition_count, checkpoint_step
from postlens.llm.subspace import compute_leading_eigenpairs

# Maximum number of partial results merged at each node of the tree aggregation.
FAN_IN = 32
# Variances below this fraction of the largest are treated as rounding noise.
_VARIANCE_EPSILON = 1e-11
_ENTRIES_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted to ``count`` vectors with per-dimension ``sums``.

    ``components`` holds the unit principal components as columns, with corresponding ``variances``.
    ``total_variance`` is the trace of the population covariance. Two metrics validate the fit: the
    ``residual`` of the components after ``passes`` passes, and ``identity_error``, the maximum absolute
    difference between the whitened covariance and the identity matrix, measured in a separate pass.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    residual: float
    passes: int
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    embeddings: DataFrame,
    components: int = 16,
    tolerance: float = 1e-13,
    max_passes: int = 1000,
    fan_in: int = FAN_IN,
) -> Whitening | None:
    """Fit the leading ``components`` of all distinct vectors using Chebyshev-filtered subspace iteration.

    Vectors are deduplicated so that frequent duplicates do not bias the components. Each pass multiplies
    the centred vectors by a thin matrix on the executors and collects only sums of that matrix's size.
    Centring before multiplying avoids losing precision when the vectors share a large offset.

    Zero-variance directions cannot be whitened and are dropped, so fewer components may be returned.
    Returns None if there are none, e.g. for empty input or a single distinct vector. Each component's
    largest-magnitude entry is positive. For tied variances any orthonormal basis is valid, and the choice
    is deterministic across runs.
    """
    vectors = checkpoint_step(
        embeddings.where(_is_valid_embedding())
        .select(_vector().alias("embedding"))
        .distinct()
    )
    size_counts = vectors.groupBy(F.size("embedding").alias("size")).count()
    count, dimension = size_counts.agg(F.max(F.struct("count", "size"))).first()[0] or (
        0,
        0,
    )
    if count < 2:
        return None
    blocks = _VectorBlocks(
        vectors.where(F.size("embedding") == dimension), dimension, fan_in
    )
    sums = blocks.total(lambda rows: rows.sum(axis=0))
    centre = partial(_centre_rows, count=count, sums=sums)

    def multiply_by_covariance(matrix: np.ndarray) -> np.ndarray:
        def compute_partial_product(rows: np.ndarray) -> np.ndarray:
            centred = centre(rows)
            return centred.T @ (centred @ matrix)

        return blocks.total(compute_partial_product).reshape(matrix.shape) / count

    eigenpairs = compute_leading_eigenpairs(
        multiply_by_covariance, dimension, components, tolerance, max_passes
    )
    rank = int(np.sum(eigenpairs.values > _VARIANCE_EPSILON * eigenpairs.values[0]))
    if not rank:
        return None
    variances, axes = eigenpairs.values[:rank], eigenpairs.vectors[:, :rank]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(rank)])

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        centred = centre(rows)
        whitened = centred @ axes / np.sqrt(variances)
        return np.concatenate(
            [
                [np.sum(centred**2)],
                whitened.sum(axis=0),
                (whitened.T @ whitened).ravel(),
            ]
        )

    (trace,), means, second_moments = np.split(
        blocks.total(compute_moments) / count, [1, 1 + rank]
    )
    error = np.abs(
        second_moments.reshape(rank, rank) - np.outer(means, means) - np.eye(rank)
    ).max()
    return Whitening(
        count,
        sums,
        axes,
        variances,
        float(trace),
        eigenpairs.residual,
        eigenpairs.passes,
        float(error),
    )


def whiten(
    embeddings: DataFrame, model: Whitening | None, name: str = "whitened"
) -> DataFrame:
    """Add a ``name`` column with each valid embedding projected onto the components and scaled to unit variance.

    Duplicate rows and rows with null ids are whitened like any other, and no shuffle is needed. Other columns
    are preserved, but an existing ``name`` column is overwritten. Returns no rows if ``model`` is None.
    """
    if model is None:
        return embeddings.withColumn(name, F.lit(None).cast("array<double>")).limit(0)
    scaled_axes = model.components / np.sqrt(model.variances)
    dimension, rank = scaled_axes.shape

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        whitened = (
            _centre_rows(_to_matrix(vectors, dimension), model.count, model.sums)
            @ scaled_axes
        )
        return pa.ListArray.from_arrays(
            np.arange(0, whitened.size + 1, rank), whitened.ravel()
        )

    return embeddings.where(
        _is_valid_embedding() & (F.size("embedding") == dimension)
    ).withColumn(name, project(_vector()))


class _VectorBlocks:
    """Equal-length vectors checkpointed as dense matrices, so that each pass is dominated by arithmetic."""

    def __init__(self, vectors: DataFrame, dimension: int, fan_in: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _to_matrix(batch["embedding"], dimension)
                yield _serialize_arrays(
                    *np.array_split(
                        rows,
                        min(
                            get_partition_count(rows.size, _ENTRIES_PER_BLOCK),
                            len(rows) or 1,
                        ),
                    )
                )

        self.blocks = checkpoint_step(vectors.mapInArrow(pack, "numbers binary"))
        self.dimension, self.fan_in = dimension, fan_in
        self.tasks = (
            self.blocks.select(F.spark_partition_id().alias("task"))
            .agg(F.max("task"))
            .first()[0]
            + 1
        )

    def total(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``func`` over all blocks, merging per-task sums by tree aggregation."""
        dimension, num_tasks = self.dimension, self.tasks

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (
                func(rows.reshape(-1, dimension))
                for batch in batches
                for rows in _deserialize_arrays(batch)
            )
            for first in partials:
                yield _serialize_arrays(sum(partials, first))

        sums = self.blocks.mapInArrow(sum_partition, "numbers binary")
        while num_tasks > self.fan_in:
            num_tasks = get_partition_count(num_tasks, self.fan_in)
            grouped = sums.withColumn("group", F.spark_partition_id() % num_tasks)
            sums = map_parts(
                grouped, "group", num_tasks, _merge_partial_sums, "numbers binary"
            )
        return sum(np.frombuffer(row.numbers) for row in sums.collect())


def _merge_partial_sums(sums: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        [_serialize_arrays(sum(_deserialize_arrays(sums.sort_by("numbers"))))]
    )


def _serialize_arrays(*arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"numbers": pa.array([array.tobytes() for array in arrays], pa.binary())}
    )


def _deserialize_arrays(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (np.frombuffer(blob.as_buffer()) for blob in batch["numbers"])


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _centre_rows(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Subtract the mean without rounding it first, so integer values are centred to full precision."""
    return (rows * count - sums) / count


def _vector() -> Column:
    return F.col("embedding").cast("array<double>")


def _is_valid_embedding() -> Column:
    return (F.size("embedding") > 0) & F.forall(
        _vector(), lambda x: F.abs(x) < float("inf")
    )
