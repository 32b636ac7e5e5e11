"""Incremental eigendecomposition of a scatter matrix by rank-one updates, without forming the matrix.

Each update applies deflation, solves the secular equation of Bunch, Nielsen and Sorensen (1978) with Li's
"middle way" method (1993), and computes eigenvectors following Gu and Eisenstat (1994) to keep them orthogonal.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
# A root converges in about five iterations. Even pure bisection would reach machine precision within this limit.
_MAX_ITERATIONS = 256


def _deflate(values: np.ndarray, vectors: np.ndarray, weights: np.ndarray) -> list[int]:
    """Return the indices of the eigenpairs affected by an update, modifying all three arrays in place.

    Inputs must be scaled to at most 1. An eigenpair with negligible weight is deflated. Two with nearly equal
    eigenvalues are combined by a Givens rotation that zeroes one weight. The remaining eigenvalues are therefore
    strictly increasing, and each is a true pole of the secular equation.
    """
    tolerance, active = 8 * _EPSILON, []
    for index in np.flatnonzero(
        np.abs(weights) * np.linalg.norm(weights) > tolerance
    ).tolist():
        if active:
            pair = [active[-1], index]
            norm = np.hypot(*weights[pair])
            sine, cosine = weights[pair] / norm
            low, high = values[pair]
            if abs((high - low) * cosine * sine) <= tolerance:
                vectors[:, pair] = vectors[:, pair] @ [[cosine, sine], [-sine, cosine]]
                values[pair] = (
                    low + (high - low) * sine**2,
                    high - (high - low) * sine**2,
                )
                weights[pair] = 0, norm
                active.pop()
        active.append(index)
    return active


def _solve_secular(poles: np.ndarray, squared_weights: np.ndarray) -> np.ndarray:
    """Solve 1 + sum(squared_weights / (poles - x)) = 0 and return the matrix of `poles[j] - root[i]`.

    There is one root above each pole. Each is computed as an offset from the nearer of its two poles, to avoid
    catastrophic cancellation in these differences.
    """
    indices = np.arange(len(poles))
    gaps = np.append(np.diff(poles), 2 * squared_weights.sum())
    nearer_to_upper = (
        1 + (squared_weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1)
        < 0
    )
    nearer_to_upper[-1] = False
    shifted = poles - poles[indices + nearer_to_upper, None]
    lower_pole = shifted[indices, indices]
    low = np.where(nearer_to_upper, -gaps / 2, 0)
    high = np.where(nearer_to_upper, 0, gaps / 2)
    offsets = low + high
    is_below = np.tri(len(poles), dtype=bool)
    for _ in range(_MAX_ITERATIONS):
        distances = shifted - offsets[:, None]
        terms = squared_weights / distances
        residual = 1 + terms.sum(axis=1)
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        unconverged = np.abs(residual) > 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        unconverged &= high - low > 2 * _EPSILON * np.abs(offsets)
        if not unconverged.any():
            return distances
        # Approximate with one pole on each side, matching the value and slopes, and solve the resulting quadratic.
        slopes = terms / distances
        slope_below = slopes.sum(axis=1, where=is_below)
        slope_above = slopes.sum(axis=1, where=~is_below)
        delta_below = lower_pole - offsets
        delta_above = lower_pole + gaps - offsets
        a = residual - delta_below * slope_below - delta_above * slope_above
        b = (delta_below + delta_above) * residual - delta_below * delta_above * (
            slope_below + slope_above
        )
        c = delta_below * delta_above * residual
        sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = offsets + np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        offsets = np.where(
            unconverged,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
            offsets,
        )
    raise ArithmeticError("The secular equation did not converge")


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and eigenvectors (columns) after adding `outer(direction, direction)`."""
    scale = max(values[-1], direction @ direction)
    if scale == 0:
        return values, vectors
    values, vectors, weights = (
        values / scale,
        vectors.copy(),
        direction @ vectors / np.sqrt(scale),
    )
    if active := _deflate(values, vectors, weights):
        poles = values[active]
        distances = _solve_secular(poles, weights[active] ** 2)
        # Recover the weights for which the computed roots are exact.
        spacing = poles - poles[:, None]
        np.fill_diagonal(spacing, -1)
        corrected_weights = np.copysign(
            np.sqrt((distances / spacing).prod(axis=0)), weights[active]
        )
        rotation = corrected_weights / distances
        vectors[:, active] = (
            vectors[:, active]
            @ (rotation / np.linalg.norm(rotation, axis=1, keepdims=True)).T
        )
        values[active] = poles - distances.diagonal()
    order = np.argsort(values, kind="stable")
    return values[order] * scale, vectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """The `count` and `mean` of a set of points, and the eigenpairs of their scatter matrix in ascending order."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> "Spectrum":
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def with_points(self, points: np.ndarray) -> "Spectrum":
        """Add a batch of points, using one centred update per point, capped at the number of dimensions.

        The rows of the QR factor R are an orthogonal transform of the centred points, so their outer products have the
        same sum. A single-point batch reduces to the standard update by its deviation from the running mean.
        """
        mean = points.mean(axis=0)
        return self._joined(len(points), mean, np.linalg.qr(points - mean, mode="r"))

    def with_spectrum(self, other: "Spectrum") -> "Spectrum":
        """Merge with another spectrum, using one rank-one update for each of its eigenpairs."""
        return self._joined(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _joined(
        self, count: int, mean: np.ndarray, directions: np.ndarray
    ) -> "Spectrum":
        """Add the within-group scatter of the new points, then the between-group scatter of the two means."""
        total = self.count + count
        mean_delta = mean - self.mean
        eigenpairs = (self.values, self.vectors)
        for direction in (
            *directions,
            mean_delta * np.sqrt(self.count * count / total),
        ):
            eigenpairs = rank_one_update(*eigenpairs, direction)
        return Spectrum(total, self.mean + mean_delta * (count / total), *eigenpairs)
