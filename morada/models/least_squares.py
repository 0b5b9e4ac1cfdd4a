"""Least squares and ridge regression with high-cardinality categories, batched over folds and penalties.

Only narrow features use a dense matrix. Each wide category is a DataFrame row with its listing count, narrow
feature sums and weight, so nothing that scales with the number of categories is collected or broadcast.

The categories of one input are mutually exclusive, so with a single wide input their block of the normal equations
is diagonal. Eliminating that block (the Schur complement) solves the whole system exactly in one step. With
several wide inputs, that step is the preconditioner for conjugate gradients, which then only has to correct
for categories that co-occur in a listing (Concus, Golub and O'Leary, 1976).
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.models.base import summarise_markets
from morada.models.moments import Line, Moments, gather_moments
from morada.models.vectors import to_matrix, dot_product, split_batch, split_table
from morada.operators.joins import attach
from morada.session import run_concurrently, create_small_df
from morada.sources.tables import stage

TOLERANCE = 1e-10
MAX_ITERATIONS = 2000

_UNKNOWN = ["line", "position"]


class Problem(NamedTuple):
    """A regression to fit on a market's rows, excluding the `held_out` fold, with L2 penalty `alpha`.

    The first `standardized` features are penalised as if standardised on those same training rows. `using` is a
    mask that selects narrow features, and `using_wide` enables or disables all wide inputs.
    """

    market: str
    alpha: float = 0.0
    held_out: int | None = None
    standardized: int = 0
    using: Sequence[bool] | bool = True
    using_wide: bool = True


class WideWeights(NamedTuple):
    """A table with the `weight` per model index (`line`) and wide `position`, and the maximum number of wide inputs."""

    table: DataFrame
    inputs: int


class Solution(NamedTuple):
    """One fitted model per problem, plus the wide weights if any model has them."""

    lines: list[Line]
    wide: WideWeights | None = None


@dataclass(frozen=True)
class SufficientStatistics:
    """The aggregates needed to solve any `Problem` on a dataset.

    `moments` is keyed by market and fold. `wide_inputs` is the number of wide inputs in each market that has any.
    `categories` holds the `sums` of a constant 1, the narrow features and the target per wide `position` and
    fold. `meetings` holds the co-occurrence count of each pair of wide categories (`position`, `other`).
    """

    moments: Mapping[tuple[str, int], Moments]
    wide_inputs: Mapping[str, int]
    categories: DataFrame | None = None
    meetings: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, target: str = "preco", fold: str = "0") -> Self:
        """Aggregate a group of markets. Requires `COMPACT_VECTOR_COLUMNS`, or `features` if no input is wide."""
        narrow, wide = (
            ("narrow", "wide") if "wide" in rows.columns else ("features", "array()")
        )
        rows = rows.select(
            "transacao",
            *to_named_columns(
                fold=f"bigint({fold})", narrow=narrow, wide=wide, target=target
            ),
        )
        compute_moments = partial(
            gather_moments, rows, ["transacao", "fold"], "target", "narrow"
        )
        count_wide_inputs = partial(
            summarise_markets, rows.where("size(wide) > 0"), inputs="max(size(wide))"
        )
        moments, wide_counts = run_concurrently(
            rows.sparkSession, [compute_moments, count_wide_inputs]
        )
        if not wide_counts:
            return cls(moments, {})

        group_keys = ["transacao", "fold", "position"]
        exploded_df = with_columns(
            rows,
            position="explode(array_compact(wide))",
            vector="array(1D) || narrow || array(target)",
        )
        categories_df = stage(
            exploded_df.groupBy(*group_keys).agg(
                *to_named_columns(
                    sums=_sum_array_expr("get(vector, {0})", moments.values())
                )
            )
        )
        if max(num_inputs for _, num_inputs in wide_counts) == 1:
            return cls(moments, dict(wide_counts), categories_df)
        cooccurrences_df = (
            with_columns(exploded_df, other="explode(wide)")
            .where("other != position")
            .groupBy(*group_keys, "other")
            .count()
        )
        return cls(moments, dict(wide_counts), categories_df, stage(cooccurrences_df))

    @property
    def folds(self) -> dict[str, list[int]]:
        """The non-empty folds of each market."""
        return {
            market: [
                fold for fold_market, fold in self.moments if fold_market == market
            ]
            for market, _ in self.moments
        }

    def solve(
        self, problems: Sequence[Problem], held_out_only: bool = False
    ) -> Solution:
        """Solve all problems in one batch. Constant features and categories with no training rows get weight 0.

        `held_out_only` does not change the fit, but keeps only the wide weights needed to score each held-out fold.
        """
        moments = [self._moments_of(problem) for problem in problems]
        wide_problems = {
            model_id: problem
            for model_id, problem in enumerate(problems)
            if problem.using_wide and problem.market in self.wide_inputs
        }
        unknowns_df = self._unknowns(wide_problems, moments) if wide_problems else None
        schur_corrections = (
            _sum_outer_products(unknowns_df, "coupling") if wide_problems else {}
        )

        inverses, narrow_weights = {}, {}
        for model_id, (problem, train_moments) in enumerate(
            zip(problems, moments, strict=True)
        ):
            products = train_moments.products()
            if model_id in schur_corrections:
                products -= schur_corrections[model_id].reshape(products.shape)
            inverses[model_id] = train_moments.inverse(
                products, problem.alpha, problem.standardized, problem.using
            )
            narrow_weights[model_id] = inverses[model_id] @ products[-1]
        if not schur_corrections:
            return Solution(
                [
                    train_moments.line(narrow_weights[model_id])
                    for model_id, train_moments in enumerate(moments)
                ]
            )

        residual_expr = (
            f"element_at(coupling, -1) - {dot_product('coupling', 'vector')}"
        )
        unknowns_df = _update_state(
            unknowns_df, vector=narrow_weights, weight=f"({residual_expr}) / diagonal"
        )
        if self.meetings is not None:
            cooccurrences = _join_problems(
                self.meetings, self._described(wide_problems, moments)
            ).where("NOT is_held_out")
            cooccurrences = cooccurrences.groupBy(*_UNKNOWN, "other")
            thresholds = {
                model_id: TOLERANCE**2 * moments[model_id].scatter[-1, -1]
                for model_id in schur_corrections
            }
            unknowns_df = _solve_iteratively(
                unknowns_df,
                stage(cooccurrences.agg(*to_named_columns(count="sum(count)"))),
                inverses,
                narrow_weights,
                thresholds,
            )
        weights_df = unknowns_df.where("in_held_out") if held_out_only else unknowns_df
        wide_weights = WideWeights(
            stage(weights_df.select(*_UNKNOWN, "weight")),
            max(self.wide_inputs.values()),
        )
        return Solution(
            [
                train_moments.line(narrow_weights[model_id])
                for model_id, train_moments in enumerate(moments)
            ],
            wide_weights,
        )

    def _moments_of(self, problem: Problem) -> Moments:
        train_folds = (
            fold for fold in self.folds[problem.market] if fold != problem.held_out
        )
        return reduce(
            Moments.pooled, (self.moments[problem.market, fold] for fold in train_folds)
        )

    def _described(
        self, problems: Mapping[int, Problem], moments: Sequence[Moments]
    ) -> DataFrame:
        rows = (
            {
                "line": model_id,
                "transacao": market,
                "alpha": alpha,
                "held_out": held_out,
            }
            | {
                "inputs": self.wide_inputs[market],
                "centre": [0.0, *moments[model_id].mean],
            }
            for model_id, (market, alpha, held_out, *_) in problems.items()
        )
        schema = "line int, transacao string, alpha double, held_out bigint, inputs int, centre array<double>"
        return create_small_df(self.categories.sparkSession, rows, schema)

    def _unknowns(
        self, problems: Mapping[int, Problem], moments: Sequence[Moments]
    ) -> DataFrame:
        """Return one row per model and category, with its `coupling` to the centred features and preconditioner `diagonal`.

        The diagonal counts the category's listings once per wide input, so it dominates the co-occurrence counts and
        exceeds the true diagonal by `surplus`. `in_held_out` marks categories that also occur in the held-out fold.
        """
        # Couplings do not depend on the penalty, so compute and store them only for the first model on each training set.
        first_model_ids, models = {}, []
        for model_id, (market, alpha, held_out, *_) in problems.items():
            first_model_id = first_model_ids.setdefault((market, held_out), model_id)
            models.append(
                {
                    "line": model_id,
                    "first_line": first_model_id,
                    "alpha": alpha,
                    "inputs": self.wide_inputs[market],
                }
            )
        problems_df = self._described(
            {model_id: problems[model_id] for model_id in first_model_ids.values()},
            moments,
        )
        fold_stats_df = _join_problems(
            self.categories.repartition("position"), problems_df
        )
        fold_stats_df = with_columns(
            fold_stats_df, first_line="line", sums="if(is_held_out, NULL, sums)"
        )
        coupling_expr = _sum_array_expr(
            "get(sums, {0}) - sums[0] * get(centre, {0})", moments
        )
        aggregations = to_named_columns(
            coupling=coupling_expr,
            in_held_out="bool_or(is_held_out)",
            is_unseen="bool_and(is_held_out)",
        )
        couplings_df = stage(
            fold_stats_df.groupBy("first_line", "position")
            .agg(*aggregations)
            .where("NOT is_unseen")
            .drop("is_unseen")
        )

        models = create_small_df(
            couplings_df.sparkSession,
            models,
            "line int, first_line int, alpha double, inputs int",
        )
        preconditioner_columns = to_named_columns(
            diagonal="inputs * coupling[0] + alpha",
            surplus="(inputs - 1) * coupling[0]",
        )
        return couplings_df.join(broadcast(models), "first_line").select(
            *_UNKNOWN, "coupling", "in_held_out", *preconditioner_columns
        )


def _solve_iteratively(
    unknowns_df: DataFrame,
    cooccurrences_df: DataFrame,
    inverses: Mapping,
    narrow: dict,
    thresholds: Mapping[int, float],
) -> DataFrame:
    """Run preconditioned conjugate gradients until each model's squared residual norm is within its threshold.

    Returns the refined wide weights and updates the `narrow` weights in place. The system matrix is the preconditioner
    minus an excess matrix. The preconditioner times the search direction (`image`) follows from the residuals, so only
    the product with the excess matrix has to be computed, and the narrow features' residual stays 0.
    """
    state_df = _with_excess(stage(unknowns_df), cooccurrences_df, "weight")
    state_df = stage(
        with_columns(state_df, residual="excess", direction="0D", image="0D")
    )
    narrow_directions, prev_sq_norms = dict.fromkeys(thresholds, 0.0), dict.fromkeys(
        thresholds, np.inf
    )
    for _ in range(MAX_ITERATIONS):
        residual_products = _sum_outer_products(
            state_df, "array_append(coupling, residual)", slice(-1, None)
        )
        corrections = {
            model_id: inverses[model_id] @ sums[:-1]
            for model_id, sums in residual_products.items()
        }
        sq_norms = {
            model_id: sums[-1] + sums[:-1] @ corrections[model_id]
            for model_id, sums in residual_products.items()
        }
        sq_norms = {
            model_id: sq_norm
            for model_id, sq_norm in sq_norms.items()
            if sq_norm > thresholds[model_id] > 0
        }
        if not sq_norms:
            return state_df

        betas = {
            model_id: sq_norms.get(model_id, 0) / prev_sq_norms[model_id]
            for model_id in thresholds
        }
        preconditioned_residual = (
            f"(residual + {dot_product('coupling', 'vector')}) / diagonal"
        )
        direction_updates = {
            "direction": f"{preconditioned_residual} + factor * direction",
            "image": "residual + factor * image",
        }
        state_df = stage(
            _with_excess(
                stage(_update_state(state_df, corrections, betas, **direction_updates)),
                cooccurrences_df,
                "direction",
            )
        )
        curvatures = dict(
            state_df.groupBy("line")
            .agg(expr("sum(direction * (image - excess))"))
            .collect()
        )

        step_sizes = {
            model_id: (
                sq_norms[model_id] / curvatures[model_id]
                if model_id in sq_norms
                else 0.0
            )
            for model_id in thresholds
        }
        step_updates = {
            "weight": "weight + factor * direction",
            "residual": "residual - factor * (image - excess)",
        }
        state_df, prev_sq_norms = (
            _update_state(state_df, corrections, step_sizes, **step_updates),
            prev_sq_norms | sq_norms,
        )
        for model_id in sq_norms:
            narrow_directions[model_id] = (
                betas[model_id] * narrow_directions[model_id] - corrections[model_id]
            )
            narrow[model_id] = (
                narrow[model_id] + step_sizes[model_id] * narrow_directions[model_id]
            )
    raise ArithmeticError(
        f"the fit did not converge in {MAX_ITERATIONS} iterations; a larger alpha would help"
    )


def _with_excess(
    state_df: DataFrame, cooccurrences_df: DataFrame, column: str
) -> DataFrame:
    """Add `excess`, the matrix-vector product of (preconditioner - system matrix) and `column`."""
    joined_df = attach(
        cooccurrences_df,
        state_df.selectExpr("line", "position AS other", column),
        ["line", "other"],
        ["position"],
    )
    off_diagonal_df = joined_df.groupBy(*_UNKNOWN).agg(
        *to_named_columns(met=f"sum(count * {column})")
    )
    return with_columns(
        state_df.join(off_diagonal_df, _UNKNOWN, "left"),
        excess=f"surplus * {column} - coalesce(met, 0)",
    ).drop("met")


def _update_state(
    state_df: DataFrame,
    vector: Mapping,
    factor: Mapping | None = None,
    **expressions: str,
) -> DataFrame:
    """Set columns from SQL expressions, which may reference each model's `vector` and `factor`."""
    rows = (
        {"line": model_id, "vector": values, "factor": (factor or {}).get(model_id)}
        for model_id, values in vector.items()
    )
    params_df = create_small_df(
        state_df.sparkSession, rows, "line int, vector array<double>, factor double"
    )
    return with_columns(
        state_df.join(broadcast(params_df), "line"), **expressions
    ).drop("vector", "factor")


def _join_problems(fold_stats_df: DataFrame, problems_df: DataFrame) -> DataFrame:
    return with_columns(
        fold_stats_df.join(broadcast(problems_df), "transacao"),
        is_held_out="fold <=> held_out",
    )


def _sum_array_expr(entry: str, moments: Iterable[Moments]) -> str:
    """Build an array expression summing `entry` for the constant, each narrow feature and the target. Length varies by market."""
    max_length = 1 + max(len(group_moments.mean) for group_moments in moments)
    return f"array_compact(array({comma_separated(f'sum({entry.format(i)})' for i in range(max_length))}))"


def _sum_outer_products(
    state_df: DataFrame, terms: str, right_slice: slice = slice(None)
) -> dict[int, np.ndarray]:
    """Sum each model's per-category outer products, divided by `diagonal` and flattened in row-major order.

    Each outer product is between the short array `terms` and its `right_slice`.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (model_id,), model_batch in (
            group for batch in batches for group in split_batch(batch, ["line"])
        ):
            matrix = to_matrix(model_batch["terms"])
            diagonal = model_batch["diagonal"].to_numpy()
            products = (matrix.T @ (matrix[:, right_slice] / diagonal[:, None])).ravel()
            cell_indices = np.arange(len(products))
            yield pa.record_batch(
                {
                    "line": np.full_like(cell_indices, model_id),
                    "cell": cell_indices,
                    "product": products,
                }
            )

    terms_df = state_df.selectExpr("line", f"{terms} AS terms", "diagonal")
    by_cell = terms_df.mapInArrow(
        compute_partial_sums, "line bigint, cell bigint, product double"
    ).groupBy("line", "cell")
    sums_table = (
        by_cell.agg(*to_named_columns(product="sum(product)")).toArrow().sort_by("cell")
    )
    return {
        model_id: model_table["product"].to_numpy()
        for (model_id,), model_table in split_table(sums_table, ["line"])
    }
