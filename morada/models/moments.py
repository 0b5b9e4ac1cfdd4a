"""Means and centred cross-products: the sufficient statistics for a linear fit on narrow features.

Moments are mergeable, so every fold, penalty and feature subset can be solved exactly without rescanning the data.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from morada.models.vectors import to_matrix, split_batch, split_table

_COLLINEAR_BELOW, _ROUNDING = 1e-11, 1e-15


class Line(NamedTuple):
    """The intercept and narrow feature weights of a fitted linear model."""

    intercept: float
    weights: list[float]


class Moments(NamedTuple):
    """Row count, means, scatter matrix and column ranges of a dataset. The target is the last column."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Compute the moments of a matrix with one observation per row."""
        centred = values - (mean := values.mean(axis=0))
        return cls(
            len(values),
            mean,
            centred.T @ centred,
            values.min(axis=0),
            values.max(axis=0),
        )

    def pooled(self, other: Self) -> Self:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.rows + other.rows
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.rows * other.rows / count)
        )
        bounds = np.minimum(self.lowest, other.lowest), np.maximum(
            self.highest, other.highest
        )
        return Moments(
            count, self.mean + delta * (other.rows / count), scatter, *bounds
        )

    def products(self) -> np.ndarray:
        """Return the Gram matrix of a constant 1, the centred features and the centred target."""
        gram_matrix = np.pad(self.scatter, (1, 0))
        gram_matrix[0, 0] = self.rows
        return gram_matrix

    def inverse(
        self,
        gram_matrix: np.ndarray,
        alpha: float,
        num_standardized: int,
        feature_mask: Sequence[bool] | bool,
    ) -> np.ndarray:
        """Return the pseudo-inverse of `gram_matrix` plus the ridge penalty, with zeros for the target.

        The intercept is not penalised. The first `num_standardized` features are penalised as if standardised on
        these same rows. Constant features and those excluded by `feature_mask` are also zeroed, giving them weight 0.
        """
        feature_indices = np.flatnonzero(
            (self.lowest < self.highest)[:-1] & np.asarray(feature_mask)
        )
        sum_squares = np.diag(self.scatter)[feature_indices]
        penalties = np.append(
            0,
            alpha
            * np.where(feature_indices < num_standardized, sum_squares / self.rows, 1),
        )
        active = np.ix_(*[np.append(0, feature_indices + 1)] * 2)
        norms = np.sqrt(np.append(self.rows, sum_squares))
        eigenvalues, eigenvectors = np.linalg.eigh(
            (gram_matrix[active] + np.diag(penalties)) / np.outer(norms, norms)
        )
        above_cutoff = eigenvalues > (_ROUNDING if alpha else _COLLINEAR_BELOW)
        inverse = np.zeros_like(gram_matrix)
        scaled_eigenvectors = eigenvectors[:, above_cutoff] / norms[:, None]
        inverse[active] = (
            scaled_eigenvectors / eigenvalues[above_cutoff] @ scaled_eigenvectors.T
        )
        return inverse

    def line(self, solution: np.ndarray) -> Line:
        """Build a model from `solution`, whose leading entries are the weights of the constant and centred features."""
        return Line(
            float(self.mean[-1] + solution[0] - self.mean[:-1] @ solution[1:-1]),
            solution[1:-1].tolist(),
        )

    def solve(self) -> Line:
        """Fit an ordinary least squares model."""
        gram_matrix = self.products()
        return self.line(self.inverse(gram_matrix, 0.0, 0, True) @ gram_matrix[-1])

    def r2(self, model: Line) -> float | None:
        """Return the R-squared of a model fitted on these rows, or None if the target is constant."""
        residual_weights = np.append(model.weights, -1.0)
        has_variance = self.lowest[-1] < self.highest[-1]
        return (
            float(
                1
                - residual_weights
                @ self.scatter
                @ residual_weights
                / self.scatter[-1, -1]
            )
            if has_variance
            else None
        )


def gather_moments(
    rows: DataFrame,
    keys: Sequence[str],
    target: str = "preco",
    inputs: str = "features",
) -> dict[tuple, Moments]:
    """Compute the moments of a feature array and the target in one pass, for a small number of groups.

    Each task emits one partial aggregate per group. These are merged on the executors, so the driver collects
    only one row per group.
    """

    def compute_moments(group_batch: pa.RecordBatch) -> Iterator[Moments]:
        yield Moments.of(to_matrix(group_batch["vector"]))

    def unpack_moments(group_batch: pa.RecordBatch) -> Iterator[Moments]:
        for count, values in zip(
            group_batch["rows"].to_pylist(),
            to_matrix(group_batch["packed"]),
            strict=True,
        ):
            mean, minimums, maximums, *scatter = values.reshape(
                -1, math.isqrt(len(values)) - 1
            )
            yield Moments(count, mean, np.array(scatter), minimums, maximums)

    def aggregate_partition(
        extract_moments: Callable, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals, key_columns = {}, {}
        for key, group_batch in (
            group for batch in batches for group in split_batch(batch, keys)
        ):
            totals[key] = [
                reduce(
                    Moments.pooled,
                    [*totals.get(key, ()), *extract_moments(group_batch)],
                )
            ]
            key_columns[key] = {name: group_batch[name].take([0]) for name in keys}
        for key, [(count, mean, scatter, minimums, maximums)] in totals.items():
            packed = np.vstack([mean, minimums, maximums, scatter]).ravel()
            yield pa.record_batch(
                key_columns[key] | {"rows": [count], "packed": [packed]}
            )

    schema = rows.selectExpr(
        *keys, "0L AS rows", "array(0D) AS packed"
    ).schema.toNullable()
    vectors_df = rows.selectExpr(*keys, f"array_append({inputs}, {target}) AS vector")
    partial_moments_df = vectors_df.mapInArrow(
        partial(aggregate_partition, compute_moments), schema
    ).repartition(lit(0), *keys)
    moments_table = partial_moments_df.mapInArrow(
        partial(aggregate_partition, unpack_moments), schema
    ).toArrow()
    return {
        key: next(unpack_moments(group_table))
        for key, group_table in sorted(split_table(moments_table, keys))
    }
