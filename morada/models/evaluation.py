"""Evaluate predictions and compare models."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame

from morada.functions import metrics
from morada.functions.numbers import finite_or_default, is_finite, is_positive
from morada.functions.parsing import UNIDENTIFIED
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
)
from morada.models.base import Learner, Regressor
from morada.operators.joins import join_summary
from morada.operators.quantiles import exact_quantiles, median
from morada.session import run_concurrently, materialize

_IS_USABLE = f"({is_finite('y_true')} AND {is_finite('y_pred')})"


def score(
    predictions: DataFrame, group_cols: Sequence[str], count_col: str = "scored_rows"
) -> DataFrame:
    """Compute each group's row count and the MAE, RMSE, R-squared and MAPE of `prediction` against `preco`."""
    return predictions.groupBy(*group_cols).agg(
        *to_named_columns(
            **{count_col: "count(*)"},
            **metrics.regression_metrics("preco", "prediction"),
        )
    )


def mark_best(
    scores: DataFrame,
    group_cols: Sequence[str],
    error_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add `is_best`, flagging the lowest non-null error in each group. Ties go to the lowest `tiebreakers`."""
    rank_expr = f"row_number() OVER (PARTITION BY {comma_separated(group_cols)} ORDER BY {error_col} NULLS LAST, {comma_separated(tiebreakers)})"
    return with_columns(scores, is_best=f"{error_col} IS NOT NULL AND {rank_expr} = 1")


def add_mean_and_sd(
    scores: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each group's `<column>_mean` and `<column>_sd` to a table of scores."""
    window = f"OVER (PARTITION BY {comma_separated(group_cols)})"
    agg_funcs = {"mean": "avg", "sd": "stddev_pop"}
    return with_columns(
        scores,
        **{
            f"{c}_{suffix}": f"{func}({c}) {window}"
            for c in columns
            for suffix, func in agg_funcs.items()
        },
    )


def fit_all[K](rows: DataFrame, learners: Mapping[K, Learner]) -> dict[K, Regressor]:
    """Fit several learners concurrently."""
    regressors = run_concurrently(
        rows.sparkSession, (partial(learner.fit, rows) for learner in learners.values())
    )
    return dict(zip(learners, regressors, strict=True))


def predict_with_each(
    rows: DataFrame, regressors: Mapping[str, Regressor]
) -> DataFrame:
    """Return one prediction per input row and regressor, with the regressor's name in `model`."""
    predictions = (
        with_columns(regressor.predict(rows), model=literal(name))
        for name, regressor in regressors.items()
    )
    return reduce(
        DataFrame.unionByName,
        predictions,
        with_columns(rows.where("false"), prediction="0D", model="''"),
    )


def score_across_seeds(
    train_df: DataFrame,
    test_df: DataFrame,
    learners: Mapping[str, Learner],
    seeds: Sequence[int],
) -> DataFrame:
    """Refit each learner per seed and return its test scores, with the MAE mean and standard deviation across seeds."""
    regressors = fit_all(
        train_df,
        {
            (name, seed): replace(learners[name], seed=seed)
            for name in learners
            for seed in seeds
        },
    )
    predictions = (
        with_columns(
            predict_with_each(
                test_df, {name: regressors[name, seed] for name in learners}
            ),
            seed=literal(seed),
        )
        for seed in seeds
    )
    scores = score(
        reduce(DataFrame.unionByName, predictions),
        ["transacao", "model", "seed"],
        "test_rows",
    )
    return add_mean_and_sd(scores, ["transacao", "model"], ["mae"])


def score_logged(prediction_log: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and R-squared per market and model, over logged rows with finite `y_true` and `y_pred`."""
    deduplicated_df = with_columns(
        _deduplicate_predictions(prediction_log),
        guess=f"CASE WHEN {_IS_USABLE} THEN y_pred END",
    )
    metric_exprs = {
        name: expr
        for name, expr in metrics.regression_metrics("y_true", "guess").items()
        if name != "mape"
    }
    return deduplicated_df.groupBy("transacao", "model").agg(
        *to_named_columns(
            n="count(guess)", skipped="count(*) - count(guess)", **metric_exprs
        )
    )


def build_leaderboard(prediction_log: DataFrame) -> DataFrame:
    """Rank each market's models by R-squared on the listings they all priced, so none benefits from skipping any."""
    models_df = materialize(prediction_log.select("transacao", "model").distinct())
    model_counts = models_df.groupBy("transacao").agg(
        *to_named_columns(entrants="count(*)")
    )
    valid_df = _deduplicate_predictions(prediction_log.where(_IS_USABLE))
    counted_df = with_columns(
        valid_df, guesses="count(*) OVER (PARTITION BY transacao, listing_id)"
    )
    common_df = join_summary(
        counted_df, model_counts, ["transacao"], ["listing_id"]
    ).where("guesses = entrants")
    scores = common_df.groupBy("transacao", "model").agg(
        *to_named_columns(
            listings="count(*)",
            r2=metrics.r2("y_true", "y_pred"),
            mape=metrics.mape("y_true", "y_pred"),
        )
    )
    leaderboard = models_df.join(scores, ["transacao", "model"], "left").fillna(
        {"listings": 0}
    )
    return with_columns(
        leaderboard,
        place="bigint(row_number() OVER (PARTITION BY transacao ORDER BY r2 DESC NULLS LAST, model))",
    )


def errors_by_segment(prediction_log: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute bias and error metrics of logged predictions by market, model, property type and bedroom count."""
    segments_df = listings.selectExpr(
        "listing_id",
        f"coalesce(tipo, '{UNIDENTIFIED}') AS tipo",
        "coalesce(if(quartos >= 4, '4+', string(quartos)), 'unknown') AS bedrooms",
    )
    segment_cols = ["transacao", "model", "tipo", "bedrooms"]
    valid_df = _deduplicate_predictions(
        prediction_log.where(f"{is_positive('y_true')} AND {is_finite('y_pred')}")
    )
    errors_df = valid_df.join(segments_df, "listing_id").selectExpr(
        *segment_cols,
        "y_pred - y_true AS error",
        "100 * (abs(y_pred - y_true) / y_true) AS ape",
    )
    aggregates = {
        "n": "count(*)",
        "bias": "avg(error)",
        "mae": "avg(abs(error))",
        "mape": "avg(ape)",
    }
    return exact_quantiles(
        materialize(errors_df),
        segment_cols,
        {"median_ape": median("ape")},
        **aggregates,
    )


def compute_correlations(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation per market for each pair of columns, over the rows where both are finite."""
    values_df = listings.selectExpr(
        "transacao", *(f"{finite_or_default(f'double({c})')} AS {c}" for c in columns)
    )
    stack_args = comma_separated(
        f"'{a}', '{b}', nvl2({b}, {a}, NULL), nvl2({a}, {b}, NULL)"
        for a, b in combinations(columns, 2)
    )
    num_pairs = len(columns) * (len(columns) - 1) // 2
    pairs_df = values_df.selectExpr(
        "transacao", f"stack({num_pairs}, {stack_args}) AS (column_a, column_b, a, b)"
    )
    # Scaling by the largest magnitude leaves the correlation unchanged and prevents overflow or underflow when squaring.
    pair_keys = ["transacao", "column_a", "column_b"]
    scale_factors = pairs_df.groupBy(*pair_keys).agg(
        *to_named_columns(
            **{f"{x}_size": f"pow(2, ceil(log2(max(abs({x})))) - 1)" for x in "ab"}
        )
    )
    joined_df = join_summary(pairs_df, scale_factors, pair_keys, ["a", "b"])
    scaled_df = with_columns(
        joined_df, **{x: f"coalesce(try_divide({x}, {x}_size), {x})" for x in "ab"}
    )
    pearson_expr = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    is_defined = f"{metrics.has_multiple_values('a')} AND {metrics.has_multiple_values('b')} AND {is_finite(pearson_expr)}"
    return scaled_df.groupBy(*pair_keys).agg(
        *to_named_columns(
            n="count(a)",
            correlation=f"CASE WHEN {is_defined} THEN greatest(-1D, least(1D, {pearson_expr})) END",
        )
    )


def _deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    return prediction_log.select(
        "listing_id", "model", "transacao", "y_true", "y_pred"
    ).distinct()
