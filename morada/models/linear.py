"""Linear price models: least squares and ridge regression on price or log price."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.models.base import MARKETS_PER_GROUP
from morada.models.least_squares import (
    Problem,
    Solution,
    SufficientStatistics,
    WideWeights,
)
from morada.models.moments import Line
from morada.models.vectors import dot_product
from morada.operators.joins import attach
from morada.session import collect_at_most, create_small_df
from morada.sources.tables import stage, table_path, write_table

_STORED = "line int, transacao string, intercept double, weights array<double>, wide_inputs int, log_price boolean"
_WIDE_TABLE = "wide_weights"


def predict_linear(
    rows: DataFrame,
    solution: Solution,
    model_metadata: Sequence[Mapping],
    schema: str,
    join_keys: Sequence[str],
    log_price: bool = False,
) -> DataFrame:
    """Return a `prediction` for each row from every model whose metadata matches it on `join_keys`.

    `schema` describes `model_metadata`. Rows must have either `COMPACT_VECTOR_COLUMNS` or `features`.
    """
    key_values = [[metadata[name] for name in join_keys] for metadata in model_metadata]
    # Models with the same join key apply to the same rows. `_set` identifies the group and `_turn` the index within it.
    indices_in_group = [key_values[:i].count(key) for i, key in enumerate(key_values)]
    model_records = (
        {
            **metadata,
            "_line": i,
            "_set": key_values.index(key_values[i]),
            "_turn": indices_in_group[i],
            "_fit": intercept,
            "_weights": weights,
        }
        for i, (metadata, (intercept, weights)) in enumerate(
            zip(model_metadata, solution.lines, strict=True)
        )
    )
    internal_schema = (
        "_line int, _set int, _turn int, _fit double, _weights array<double>"
    )
    models_df = create_small_df(
        rows.sparkSession, model_records, f"{schema}, {internal_schema}"
    )
    if solution.wide and any(indices_in_group) and "wide" in rows.columns:
        scored_df = _predict_by_row(
            rows, models_df, solution.wide, join_keys, max(indices_in_group) + 1
        )
    else:
        scored_df = _predict_by_model(rows, models_df, solution.wide, join_keys)
    predictions_df = with_columns(
        scored_df, prediction="exp(_fit)" if log_price else "_fit"
    )
    return predictions_df.drop("_line", "_set", "_turn", "_fit", "_weights")


def _predict_by_model(
    rows: DataFrame,
    lines: DataFrame,
    stored: WideWeights | None,
    join_keys: Sequence[str],
) -> DataFrame:
    """Compute `_fit` for each row and model. Narrow features are applied first so they need not be shuffled."""
    narrow, wide = "narrow", "wide"
    if wide not in rows.columns:
        narrow = "slice(features, 1, size(_weights))"
        wide = "array_compact(transform(features, (value, i) -> if(i >= size(_weights) AND value != 0, i, NULL)))"
    scored_df = with_columns(
        rows.join(broadcast(lines), list(join_keys)),
        _fit=f"_fit + {dot_product(narrow, '_weights')}",
    )
    for i in range(stored.inputs if stored else 0):
        weights_df = stored.table.toDF("_line", "_position", "_weight")
        scored_df = with_columns(scored_df, _position=f"get({wide}, {i})")
        scored_df = attach(
            scored_df, weights_df, ["_line", "_position"], ["_fit"], "left"
        )
        scored_df = with_columns(scored_df, _fit="_fit + coalesce(_weight, 0)").drop(
            "_position", "_weight"
        )
    return scored_df


def _predict_by_row(
    rows: DataFrame,
    lines: DataFrame,
    stored: WideWeights,
    join_keys: Sequence[str],
    turns: int,
) -> DataFrame:
    """Like `_predict_by_model`, for rows matching several models. Joins all wide weights before fanning out per model."""
    model_weights_df = stored.table.toDF("_line", "_position", "_weight").join(
        broadcast(lines), "_line"
    )
    pivot_exprs = {
        f"_weight_{index}": f"max(if(_turn = {index}, _weight, NULL))"
        for index in range(turns)
    }
    pivoted_weights_df = stage(
        model_weights_df.groupBy("_set", "_position").agg(
            *to_named_columns(**pivot_exprs)
        )
    )
    rows = rows.join(
        broadcast(lines.where("_turn = 0").select(*join_keys, "_set")), list(join_keys)
    )
    terms = ["_fit", dot_product("narrow", "_weights")]
    for i in range(stored.inputs):
        rows = attach(
            with_columns(rows, _position=f"get(wide, {i})"),
            pivoted_weights_df,
            ["_position", "_set"],
            ["narrow"],
            "left",
        )
        rows = with_columns(
            rows, **{f"_wide_{i}": f"array({comma_separated(pivot_exprs)})"}
        ).drop("_position", *pivot_exprs)
        terms.append(f"coalesce(_wide_{i}[_turn], 0)")
    scored_df = with_columns(
        rows.join(broadcast(lines.drop(*join_keys)), "_set"), _fit=" + ".join(terms)
    )
    return scored_df.drop(*(f"_wide_{i}" for i in range(stored.inputs)))


@dataclass(frozen=True)
class LinearModels:
    """One fitted linear model per market, with wide weights indexed by the order of `markets`."""

    TABLE: ClassVar[str] = "lines"
    markets: Mapping[str, Line]
    wide: WideWeights | None = None
    log_price: bool = False

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the unclipped `prediction`, in reais."""
        solution = Solution(list(self.markets.values()), self.wide)
        model_metadata = [{"transacao": m} for m in self.markets]
        return predict_linear(
            rows,
            solution,
            model_metadata,
            "transacao string",
            ["transacao"],
            self.log_price,
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the `weight` at each `position` of each market's vectors. The intercept has position -1."""
        models_df = self._lines(spark)
        narrow_df = models_df.selectExpr(
            "transacao", "posexplode(array_prepend(weights, intercept))"
        )
        narrow_df = narrow_df.selectExpr(
            "transacao", "pos - 1 AS position", "col AS weight"
        )
        if not self.wide:
            return narrow_df
        return narrow_df.union(
            self.wide.table.join(broadcast(models_df), "line").select(
                *narrow_df.columns
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one row per market, plus the `wide_weights` table if there are wide weights."""
        write_table(self._lines(spark).coalesce(1), folder, self.TABLE)
        if self.wide:
            write_table(self.wide.table, folder, _WIDE_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load models written by `save`."""
        models_df = spark.read.schema(_STORED).parquet(table_path(folder, cls.TABLE))
        rows = sorted(collect_at_most(models_df, MARKETS_PER_GROUP, "markets"))
        num_wide_inputs = max((row.wide_inputs for row in rows), default=0)
        wide_weights = (
            WideWeights(
                spark.read.parquet(table_path(folder, _WIDE_TABLE)), num_wide_inputs
            )
            if num_wide_inputs
            else None
        )
        models_by_market = {
            row.transacao: Line(row.intercept, row.weights) for row in rows
        }
        return cls(models_by_market, wide_weights, any(row.log_price for row in rows))

    def _lines(self, spark: SparkSession) -> DataFrame:
        shared_fields = {
            "wide_inputs": self.wide.inputs if self.wide else 0,
            "log_price": self.log_price,
        }
        indexed_models = enumerate(self.markets.items())
        rows = (
            {"line": model_id, "transacao": market, **model._asdict(), **shared_fields}
            for model_id, (market, model) in indexed_models
        )
        return create_small_df(spark, rows, _STORED)


@dataclass(frozen=True)
class Linear:
    """Least squares with an intercept; ridge regression if `alpha` is above 0.

    With `log_price`, the target is the log of the price, so feature effects are multiplicative.
    """

    alpha: float = 0.0
    log_price: bool = False

    def __post_init__(self) -> None:
        if not self.alpha >= 0:
            raise ValueError(f"alpha must not be negative, but is {self.alpha}")

    def fit(self, rows: DataFrame) -> LinearModels:
        """Fit one model per market in a single batch."""
        stats = self.sum_up(rows)
        return self.refit(stats, dict.fromkeys(stats.folds, self.alpha))

    def sum_up(self, rows: DataFrame, fold: str = "0") -> SufficientStatistics:
        """Compute sufficient statistics per market and `fold`, reusable across any number of fits."""
        return SufficientStatistics.of(
            rows, "ln(preco)" if self.log_price else "preco", fold
        )

    def refit(
        self, sums: SufficientStatistics, alphas: Mapping[str, float]
    ) -> LinearModels:
        """Fit each market in `alphas` on all its folds, using that market's penalty."""
        models, wide_weights = sums.solve(
            [Problem(market, alpha) for market, alpha in alphas.items()]
        )
        return LinearModels(
            dict(zip(alphas, models, strict=True)), wide_weights, self.log_price
        )

    def out_of_fold(
        self,
        rows: DataFrame,
        sums: SufficientStatistics,
        alphas: Sequence[float],
        standardized: int,
    ) -> DataFrame:
        """Return one out-of-fold prediction per `alpha` for each row aggregated in `sums`.

        Given the number of `standardized` features, this is equivalent to also refitting the preprocessor per split.
        """
        splits = [
            (market, fold)
            for market, folds in sums.folds.items()
            if len(folds) > 1
            for fold in folds
        ]
        problems = [
            Problem(market, alpha, fold, standardized)
            for market, fold in splits
            for alpha in alphas
        ]
        model_metadata = [
            {
                "transacao": problem.market,
                "fold": problem.held_out,
                "alpha": problem.alpha,
            }
            for problem in problems
        ]
        schema = "transacao string, fold bigint, alpha double"
        solution = sums.solve(problems, held_out_only=True)
        return predict_linear(
            rows,
            solution,
            model_metadata,
            schema,
            ["transacao", "fold"],
            self.log_price,
        )
