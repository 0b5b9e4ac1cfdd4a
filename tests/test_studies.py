"""Tests for trained models, evaluated by their error on held-out listings."""

from pathlib import Path

import numpy as np
import pytest
from morada.models.dataset import assign_split
from morada.models.evaluation import score
from morada.models.explanation import compute_shapley_values
from morada.models.linear import Linear
from morada.models.price_model import PriceModel
from morada.models.trees import Boosting, Forest
from morada.plans import listings, studies
from morada.plans.preparation_sql import MODELLING_ROWS
from morada.plans.stages import build_structure_dataset
from tests.support import assert_same_rows, run_sql, collect_tuples


def mean_baseline_mae(rows) -> dict[str, float]:
    return {
        market: (
            group.preco[group.split == "test"]
            - group.preco[group.split == "train"].mean()
        )
        .abs()
        .mean()
        for market, group in rows.groupby("transacao")
    }


@pytest.fixture(scope="module")
def rows(data_dir):
    return run_sql(data_dir, MODELLING_ROWS).to_pandas()


@pytest.fixture(scope="module")
def dataset(spark, tiny_dir):
    return build_structure_dataset(spark, tiny_dir)


@pytest.mark.parametrize("learner", [Forest(trees=3), Boosting(trees=3)])
def test_trees_do_not_depend_on_partitioning(dataset, learner):
    first, second = (
        learner.fit(train).predict(dataset.test)
        for train in (dataset.train, dataset.train.repartition(5))
    )
    assert collect_tuples(first, "listing_id", "prediction") == collect_tuples(
        second, "listing_id", "prediction"
    )


@pytest.mark.parametrize(
    ("family", "size"), [(Boosting, 2), (Boosting, 4), (Forest, 4)]
)
def test_truncated_ensemble_matches_model_of_same_size(dataset, family, size):
    train_df, validation_df = (
        df.where("transacao = 'venda'") for df in (dataset.fitting, dataset.validation)
    )
    expected = collect_tuples(
        family(trees=size).fit(train_df).predict(validation_df), "url", "prediction"
    )
    actual_df = (
        family()
        .predict_by_size(train_df, validation_df, [2, 4])
        .where(f"trees = {size}")
    )
    assert dict(collect_tuples(actual_df, "url", "prediction")) == pytest.approx(
        dict(expected)
    )


def test_different_seeds_give_distinct_models_that_beat_baseline(spark, data_dir, rows):
    metrics = studies.training_consistency(spark, data_dir).toArrow().to_pandas()
    assert len(metrics) == 18
    for (market, _), runs in metrics.groupby(["transacao", "model"]):
        assert (
            runs.mae.nunique() == 3
            and runs.mae.max() < 0.8 * mean_baseline_mae(rows)[market]
        )
        np.testing.assert_allclose(
            runs[["mae_mean", "mae_sd"]], [[runs.mae.mean(), runs.mae.std(ddof=0)]] * 3
        )


def test_shapley_values_are_additive_and_rank_area_highest(spark, data_dir, rows):
    explanations = studies.explain_predictions(spark, data_dir).toArrow().to_pandas()
    by_prediction = explanations.groupby(["listing_id", "model"])
    assert list(by_prediction.size()) == [21] * 3 * (rows.split == "test").sum()
    np.testing.assert_allclose(
        by_prediction.base_price.first() + by_prediction.contribution.sum(),
        by_prediction.prediction.first(),
    )
    importances = explanations.assign(size=explanations.contribution.abs()).pivot_table(
        "size", "feature", ["transacao", "model"]
    )
    assert set(importances.idxmax()) == {"area"}


def test_linear_shapley_values_equal_weight_times_feature(dataset):
    model = Linear().fit(dataset.train)
    explanations = compute_shapley_values(
        dataset.test, dataset, {"linear": model}
    ).where("feature = 'area'")
    inputs = collect_tuples(dataset.test, "listing_id", "transacao", "features")
    expected = {
        listing_id: model.markets[market].weights[0] * features[0]
        for listing_id, market, features in inputs
    }
    assert dict(
        collect_tuples(explanations, "listing_id", "contribution")
    ) == pytest.approx(expected)


def test_study_scores_test_split_and_resumes_only_with_same_inputs(
    spark, data_dir, tiny_dir, out
):
    clean_listings = (
        assign_split(listings.build_located_listings(spark, data_dir))
        .toArrow()
        .to_pandas()
    )
    predictions = studies.price_study(spark, data_dir, out).toArrow()
    validation = (
        spark.read.parquet(f"{out}/validation_scores.parquet")
        .toArrow()
        .to_pandas()
        .set_index("model")
    )
    assert (
        sorted(predictions["url"].to_pylist())
        == sorted(clean_listings.url[clean_listings.split == "test"])
        and len(validation) == 10
    )
    for market, test in predictions.to_pandas().groupby("transacao"):
        assert set(test.model) == {
            validation[validation.transacao == market].mae.idxmin()
        }
        assert (
            market
            in PriceModel.load(
                spark, f"{out}/models/{test.model.iloc[0]}"
            ).regressor.markets
        )
        assert (test.prediction - test.preco).abs().mean() < 0.8 * mean_baseline_mae(
            clean_listings
        )[market]

    Path(out, "predictions.parquet", "_SUCCESS").unlink()
    upstream_files = {
        file
        for file in Path(out).glob("*.parquet/part-*")
        if "predictions" not in file.parent.name
    }
    assert_same_rows(studies.price_study(spark, data_dir, out).toArrow(), predictions)
    assert upstream_files and all(file.exists() for file in upstream_files)

    assert collect_tuples(
        studies.price_study(spark, data_dir, out, {"plain": Linear()})
        .select("model")
        .distinct()
    ) == [("plain",)]
    assert (
        0
        < studies.price_study(spark, tiny_dir, out, {"plain": Linear()}).count()
        < predictions.num_rows / 2
    )
