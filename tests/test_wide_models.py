"""Tests for high-cardinality models, scorers and pipelines, checked against dense linear algebra in NumPy."""

import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from morada.functions.addresses import strip_house_number
from morada.models import features, least_squares, linear
from morada.models.dataset import Dataset, assign_split
from morada.models.features import InputColumns, Preprocessor
from morada.models.linear import Linear
from morada.models.pipeline import InputPreparer, RidgeRegressor, RidgeSearch
from morada.models.price_model import PriceModel, label_coefficients, save_models
from morada.models.trees import Boosting, Forest
from morada.operators import joins
from morada.session import materialize
from morada.sources.tables import stage
from tests.support import evaluate, make_df, physical_plan, collect_tuples
from tests.test_linear_models import build_design_matrix


def ridge(
    train: pd.DataFrame, alpha: float, inputs: InputColumns, target: str = "preco"
) -> pd.Series:
    x = build_design_matrix(train, train, inputs)
    penalty = alpha * np.diag(x.columns != "intercept")
    return pd.Series(
        np.linalg.solve(
            x.values.T @ x.values + penalty, x.values.T @ train[target].values
        ),
        x.columns,
    )


def make_synthetic_listings(
    spark, num_rows: int, num_streets: int, num_agents: int = 1
):
    """Generate listings priced by area, property type, street and agent. A third of the rows share one street."""
    df = spark.range(0, num_rows, 1, 4).selectExpr(
        "'venda' AS transacao",
        "string(id) AS url",
        "pmod(xxhash64(id, 1), 200) AS area",
        "string(id % 4) AS tipo",
        f"string(if(id % 3 = 0, 0, id div 3 % {num_streets})) AS street",
        f"nullif(string(pmod(xxhash64(id, 2), {num_agents})), '7') AS agent",
    )
    price_expr = "1e6 + 50 * area + 900 * int(tipo) + hash(street) % 3000 + hash(agent) % 1000 + hash(url) % 500 AS preco"
    return assign_split(df.selectExpr("*", price_expr), folds=3)


def test_encodes_and_fits_fifty_thousand_categories_as_sparse_rows(spark, monkeypatch):
    for module in (features, joins):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 1000)
    listings = make_synthetic_listings(spark, 150_000, 50_000)
    preprocessor = Preprocessor.fit(
        listings, InputColumns(("area",), (), ("street", "tipo"))
    )
    df = materialize(preprocessor.assemble(listings).drop("features"))
    assert collect_tuples(preprocessor.table, "sizes") == [([50_000, 4],)]
    assert collect_tuples(
        df.selectExpr("size(narrow)", "size(wide)", "width").distinct()
    ) == [(5, 1, 50_005)]
    expected_indices = [
        (name, [5 + n]) for n, name in enumerate(sorted(map(str, range(50_000))))
    ]
    assert collect_tuples(df.select("street", "wide").distinct()) == expected_indices

    errors = (
        Linear()
        .fit(df)
        .predict(df)
        .selectExpr("street", "area", "prediction - preco AS error")
        .toPandas()
    )
    assert (
        errors.groupby("street").error.mean().abs().max() < 1e-5
        and abs(errors.error.cov(errors.area)) < 1e-5
    )


def test_conjugate_gradient_fits_two_high_cardinality_features(spark):
    listings = make_synthetic_listings(spark, 9000, 100, 80)
    inputs = InputColumns(("area",), (), ("street", "tipo", "agent"))
    dataset = Dataset.of(listings, inputs)
    weights = label_coefficients(
        dataset.preparation, Linear(10.0).fit(dataset.train).weights(spark)
    )
    expected = ridge(listings.where("split = 'train'").toPandas(), 10.0, inputs)
    assert dict(collect_tuples(weights, "term", "weight")) == pytest.approx(
        expected.to_dict(), abs=1e-3
    )


@pytest.mark.parametrize("broadcast_rows", [10, joins.MAX_BROADCAST_ROWS])
def test_additional_alphas_add_no_staged_aggregates_or_joins(
    spark, monkeypatch, broadcast_rows
):
    listings = make_synthetic_listings(spark, 900, 200).selectExpr(
        "* EXCEPT (street)", "nullif(street, '5') AS street"
    )
    inputs = InputColumns(("area",), (), ("street",))
    alphas = (0.1, 1.0, 10.0, 100.0)
    staged_dfs = []
    join_calls = []
    train = Dataset.of(listings, inputs).train
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(
        least_squares,
        "stage",
        lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1],
    )
    monkeypatch.setattr(
        linear, "attach", lambda *args: join_calls.append(args) or joins.attach(*args)
    )
    predictions_df = Linear().out_of_fold(
        train, Linear().sum_up(train, "fold"), alphas, 1
    )

    rows, expected = listings.where("split = 'train'").toPandas(), {}
    for fold, held_out in rows.groupby("fold"):
        fold_train = rows[rows.fold != fold]
        for alpha in alphas:
            prices = build_design_matrix(held_out, fold_train, inputs) @ ridge(
                fold_train, alpha, inputs
            )
            expected |= {
                (url, alpha): price
                for url, price in zip(held_out.url, prices, strict=True)
            }
    actual = collect_tuples(predictions_df, "url", "alpha", "prediction")
    assert actual == [
        (*key, pytest.approx(expected[key], rel=1e-9)) for key in sorted(expected)
    ]
    [(facts, weights, *_)] = join_calls
    assert (
        facts.count() == len(rows)
        and weights.count() <= rows.groupby(["fold", "street"]).ngroups
    )
    assert (
        max(df.count() for df in staged_dfs if "coupling" in df.columns)
        <= 3 * rows.street.nunique()
    )


def test_standardize_broadcasts_small_tables_despite_high_cardinality(
    spark, monkeypatch
):
    for module in (features, joins):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 100)
    listings = materialize(make_synthetic_listings(spark, 30_000, 200))
    preprocessor = Preprocessor.fit(
        listings, InputColumns(("area",), (), ("tipo", "street"))
    )
    plan = physical_plan(preprocessor.standardize(listings))
    assert (
        "BroadcastHashJoin" in plan
        and "_salt" not in plan
        and "hashpartitioning" not in plan
    )


def test_strip_house_number_removes_only_first_match(spark):
    expected_streets = {
        "rua 7, 12 - a, 3 - b": "rua 7 - a, 3 - b",
        "rua, 12a - b, 4 - c": "rua, 12a - b - c",
        "rua, 1": "rua, 1",
        "": None,
    }
    assert evaluate(spark, strip_house_number("x"), [*expected_streets, None]) == [
        *expected_streets.values(),
        None,
    ]


def test_pipeline_stages_are_compatible_with_spark_ml(spark):
    listings = materialize(make_synthetic_listings(spark, 2000, 70).drop("fold"))
    preparer = InputPreparer(
        numericCols=["area"], flagCols=[], categoricalCols=["street", "tipo"]
    )
    regressor = RidgeRegressor()
    evaluator = RegressionEvaluator(labelCol="preco")
    prepared_df = materialize(preparer.fit(listings).transform(listings))
    grid = ParamGridBuilder().addGrid(regressor.alpha, [1e6, 0.0]).build()
    tuner = TrainValidationSplit(
        estimator=regressor, estimatorParamMaps=grid, evaluator=evaluator
    )
    ridge_search = RidgeSearch(alphas=[1e6, 0.0], numFolds=2, scorer="r2")
    tuner_predictions, search_predictions, expected = (
        dict(
            collect_tuples(
                estimator.fit(prepared_df).transform(prepared_df), "url", "prediction"
            )
        )
        for estimator in (
            tuner,
            ridge_search,
            LinearRegression(labelCol="preco", regParam=1e-6),
        )
    )
    assert tuner_predictions == pytest.approx(
        expected, abs=0.01
    ) and search_predictions == pytest.approx(expected, abs=0.01)


def test_interrupted_save_preserves_previous_model(spark, out, monkeypatch):
    listings = make_synthetic_listings(spark, 50, 1)
    old, new = (
        Dataset.of(listings, inputs)
        for inputs in (InputColumns(("area",)), InputColumns(("area",), (), ("tipo",)))
    )

    def load_saved_inputs() -> InputColumns:
        return PriceModel.load(spark, f"{out}/models/linear").preparation.inputs

    save_models(out, old, {"linear": Linear().fit(old.train)})
    new_model = Linear().fit(new.train)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(type(new_model), "save", lambda *_: 1 / 0)
        save_models(out, new, {"linear": new_model})
    assert load_saved_inputs() == old.preparation.inputs
    save_models(out, new, {"linear": new_model})
    assert load_saved_inputs() == new.preparation.inputs


@pytest.mark.parametrize(
    "learner",
    [Forest(min_leaf_rows=1), Boosting(trees=5, row_share=0.2, min_leaf_rows=1)],
)
def test_trees_subsample_tiny_dataset_and_predict_within_target_range(spark, learner):
    listings = [("venda", str(n), [float(n)], 1000.0 + n) for n in range(3)]
    df = make_df(
        spark,
        "transacao string, url string, features array<double>, preco double",
        listings,
    )
    model = learner.fit(df)
    assert all(
        1000 <= price <= 1002
        for (price,) in collect_tuples(model.predict(df), "prediction")
    )
    assert min(tree.numNodes for tree in model.markets["venda"].model.trees) == 1
