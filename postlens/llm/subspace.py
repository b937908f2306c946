"""Matrix-free solver for the leading eigenpairs of a covariance, using only its products with thin matrices.

Follows Y. Zhou, Y. Saad et al., "Self-consistent-field calculations using Chebyshev-filtered subspace
iteration" (2006). Each product is a full pass over the data, so the solver is designed to minimize them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MatrixProductFn = Callable[[np.ndarray], np.ndarray]

_GUARD_VECTORS = 8
# Maximum amplification of one target vector relative to another before the weaker is lost to rounding error.
_MAX_AMPLIFICATION = 1e8
# If a target eigenvalue's multiplicity extends past the block, end the damped interval this fraction below it.
_INTERVAL_MARGIN = 0.05
_FIRST_DEGREE, _HIGHEST_DEGREE = 3, 81


@dataclass(frozen=True)
class Eigenpairs:
    """Descending eigenvalues, their unit eigenvectors as columns, and the number of ``passes`` used.

    ``residual`` measures convergence: the maximum norm of V v - e v, relative to the largest eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


def compute_leading_eigenpairs(
    matmul: MatrixProductFn,
    dimension: int,
    count: int,
    tolerance: float,
    max_passes: int,
    seed: int = 0,
) -> Eigenpairs:
    """Filter, orthonormalise and rotate a block of vectors until the first ``count`` converge to ``tolerance``.

    Converged vectors are locked and excluded from further products. Raises ``ArithmeticError`` after
    ``max_passes`` products rather than returning an unconverged result.
    """
    passes = 0

    def multiply(block: np.ndarray) -> np.ndarray:
        nonlocal passes
        if passes == max_passes:
            raise ArithmeticError(
                f"The components are not within {tolerance} after {max_passes} passes"
            )
        passes += 1
        return matmul(block)

    count, block_size = min(count, dimension), min(
        2 * count + _GUARD_VECTORS, dimension
    )
    initial_basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimension, block_size))
    ).Q
    initial_state = basis, image = initial_basis, multiply(initial_basis)
    lower_bound, max_degree = (
        _estimate_spectrum_lower_bound(multiply, basis, image),
        _FIRST_DEGREE,
    )
    while True:
        values, basis, image = rayleigh_ritz(basis, image)
        if lower_bound > 0 and values[-1] < lower_bound:
            # Restart: the lower bound was too high, so the filter also amplified the bottom of the spectrum.
            lower_bound, (basis, image) = 0.0, initial_state
            continue
        residuals = np.linalg.norm(image - basis * values, axis=0) / (values[0] or 1.0)
        num_locked = int(np.append(residuals[:count] > tolerance, True).argmax())
        if num_locked == count:
            return Eigenpairs(
                values[:count], basis[:, :count], float(residuals[:count].max()), passes
            )

        is_clustered = (
            values[count - 1] - values[-1]
            < _INTERVAL_MARGIN * residuals[-1] * values[0]
        )
        interval_width = (values[-1] - lower_bound) * (
            1 - _INTERVAL_MARGIN * is_clustered
        )
        interval = DampedInterval(
            lower_bound, lower_bound + max(interval_width, tolerance * values[0])
        )
        degree = min(
            interval.degree_for(
                values[num_locked:count], residuals[num_locked:count] / tolerance
            ),
            max_degree,
        )
        locked_basis = basis[:, :num_locked]
        filtered = interval.filter(
            multiply, basis[:, num_locked:], image[:, num_locked:], locked_basis, degree
        )
        new_basis = np.linalg.qr(np.hstack([locked_basis, filtered])).Q[:, num_locked:]
        basis, image = np.hstack([locked_basis, new_basis]), np.hstack(
            [image[:, :num_locked], multiply(new_basis)]
        )
        max_degree = min(3 * max_degree, _HIGHEST_DEGREE)


def rayleigh_ritz(
    basis: np.ndarray, image: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values of an orthonormal ``basis``, the Ritz vectors and their image."""
    projected = basis.T @ image
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], image @ rotation[:, ::-1]


@dataclass(frozen=True)
class DampedInterval:
    """Eigenvalue range to suppress. A Chebyshev polynomial is bounded by 1 on it and grows fastest above it."""

    low: float
    high: float

    def degree_for(self, values: np.ndarray, reduction_factors: np.ndarray) -> int:
        """Estimate the degree that reduces residuals at descending ``values`` by these factors, capped for stability."""
        rates = np.arccosh(
            np.maximum(
                (2 * values - self.low - self.high) / (self.high - self.low), 1 + 1e-9
            )
        )
        required = (np.log(2 * np.maximum(reduction_factors, 1)) / rates).max()
        spread = rates[0] - rates[-1]
        return max(
            1,
            math.ceil(
                min(
                    required,
                    math.log(_MAX_AMPLIFICATION) / spread if spread else required,
                )
            ),
        )

    def filter(
        self,
        multiply: MatrixProductFn,
        block: np.ndarray,
        image: np.ndarray,
        locked_basis: np.ndarray,
        degree: int,
    ) -> np.ndarray:
        """Apply the Chebyshev filter to ``block`` using the three-term recurrence, up to per-column scaling.

        ``image`` is the precomputed first product. Directions in ``locked_basis`` are projected out.
        """

        def shift_and_deflate(vectors: np.ndarray, products: np.ndarray) -> np.ndarray:
            shifted = (2 * products - (self.low + self.high) * vectors) / (
                self.high - self.low
            )
            return shifted - locked_basis @ (locked_basis.T @ shifted)

        previous = block
        current = shift_and_deflate(block, image)
        for _ in range(degree - 1):
            scale = np.maximum(np.linalg.norm(current, axis=0), 1)
            previous, current = (
                current / scale,
                (2 * shift_and_deflate(current, multiply(current)) - previous) / scale,
            )
        return current


def _estimate_spectrum_lower_bound(
    multiply: MatrixProductFn, basis: np.ndarray, image: np.ndarray
) -> float:
    """Estimate a lower bound on the smallest eigenvalue with one block Lanczos step.

    Zero is always a valid bound, but on a flat spectrum a tight bound saves two thirds of the passes.
    """
    next_block = np.linalg.qr(np.hstack([basis, image])).Q[:, basis.shape[1] :]
    if not next_block.size:
        return 0.0
    values, vectors, products = rayleigh_ritz(
        np.hstack([basis, next_block]), np.hstack([image, multiply(next_block)])
    )
    residual_norm = np.linalg.norm(products[:, -1] - values[-1] * vectors[:, -1])
    return max(float(0.999 * values[-1] - residual_norm), 0.0)
