"""Tests for hierarchical target encoding (price levels) against a Python reference, and for the models that use it."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from morada.models.dataset import Dataset
from morada.models.pipeline import (
    BoostingRegressor,
    ForestRegressor,
    InputPreparer,
    NetworkRegressor,
    PriceLevelEncoder,
    load_pipeline,
)
from morada.models.price_levels import PriceLevels
from morada.models.trees import Forest
from morada.operators import joins
from morada.operators.geocoding import with_address_parts
from morada.plans import studies
from morada.plans.stages import build_modelling_rows
from morada.session import materialize
from morada.sources.tables import read_table
from tests.support import INF, NAN, make_df, collect_tuples
from tests.test_wide_models import make_synthetic_listings

LISTINGS_SCHEMA = "url string, transacao string, town string, street string, preco double, area double"
LEVELS = PriceLevels(["town", "street"], folds=3, smoothing=2.0)


def make_edge_case_listings() -> list[tuple]:
    rng = np.random.default_rng(0)
    locations = [
        ("a", "x"),
        ("a", "x"),
        ("a", "y"),
        ("b", "x"),
        ("b", None),
        (None, "x"),
        ("c" * 100_000, ""),
    ]
    rows = [
        (
            str(n),
            "venda" if n % 4 else "aluguel",
            *locations[n % 7],
            rng.uniform(1, 99),
            2.0,
        )
        for n in range(90)
    ]
    invalid_rows = [
        (f"odd {n}", "venda", "a", "x", price, 1.0)
        for n, price in enumerate([None, NAN, INF, 0.0, -1.0])
    ]
    return [
        *rows,
        *invalid_rows,
        rows[0],
        (None, "venda", "a", "z", 5.0, 0.0),
        ("alone", "other", "a", "x", 5.0, 1.0),
    ]


def test_levels_match_smoothed_out_of_fold_means(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    conflicting_columns = (
        f"'extra' AS {name}"
        for name in ("fold", "scope", "total", "listing", "target", "town_level")
    )
    listings = make_df(spark, LISTINGS_SCHEMA, make_edge_case_listings()).selectExpr(
        "*", f"{LEVELS._fold()} AS drawn", *conflicting_columns
    )
    rows = LEVELS.encode(listings, LEVELS.sum_up(listings)).toArrow().to_pylist()
    assert len(rows) == len(make_edge_case_listings()) and {
        row["fold"] for row in rows
    } == {"extra"}
    valid_rows = [row for row in rows if 0 < (row["preco"] or 0) < INF and row["area"]]
    for row in rows:
        peers = [
            other
            for other in valid_rows
            if other["drawn"] != row["drawn"] and other["transacao"] == row["transacao"]
        ]
        level = sum(math.log(peer["preco"] / peer["area"]) for peer in peers) / max(
            len(peers), 1
        )
        for column in ("town", "street"):
            matching_peers = [peer for peer in peers if peer[column] == row[column]]
            category_rows, peers = (
                [] if row[column] is None else matching_peers
            ), matching_peers
            level = (
                sum(math.log(peer["preco"] / peer["area"]) for peer in category_rows)
                + 2 * level
            ) / (len(category_rows) + 2)
            assert row[f"{column}_level"] == pytest.approx(level, rel=1e-6)


def test_price_affects_neighbour_levels_without_target_leakage(spark):
    listings = make_df(spark, LISTINGS_SCHEMA, make_edge_case_listings())
    before, after = (
        dict(
            collect_tuples(
                LEVELS.encode(listings, LEVELS.sum_up(listings, target)),
                "url",
                "street_level",
            )
        )
        for target in ("preco", "if(url = '1', 1e30, preco)")
    )
    assert after["1"] == before["1"] and after != before


@pytest.mark.parametrize(
    "settings", [{"folds": 1}, {"smoothing": 0.0}, {"smoothing": NAN}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="two folds"):
        PriceLevels(["street"], **settings)


def test_trees_and_networks_learn_high_cardinality_streets_from_six_features(spark):
    listings = materialize(make_synthetic_listings(spark, 90_000, 5000))
    encoder = PriceLevelEncoder(
        inputCols=["street"],
        target="preco - 50 * area - 900 * int(tipo)",
        smoothing=0.1,
    )
    preparer = InputPreparer(numericCols=["area", "street_level"], flagCols=[])
    pipeline_model = Pipeline(stages=[encoder, preparer]).fit(
        listings.where("split = 'train'")
    )
    prepared_df = materialize(pipeline_model.transform(listings).drop("features"))
    assert collect_tuples(prepared_df.select("width").distinct()) == [(6,)]
    # Noise alone gives an MAE of 250; a model that ignores the street would have an MAE of about 1,000.
    for regressor in (
        BoostingRegressor(trees=8, maxDepth=6, learningRate=0.5),
        NetworkRegressor(),
    ):
        predictions_df = regressor.fit(prepared_df.where("split = 'train'")).transform(
            prepared_df.where("split = 'test'")
        )
        [mae] = predictions_df.selectExpr("avg(abs(prediction - preco))").first()
        assert mae < 350


def test_reloaded_forest_pipeline_matches_standalone_learner(spark, tiny_dir, out):
    listings = materialize(build_modelling_rows(spark, tiny_dir))
    learner = Forest(trees=3, input_share=0.3)
    dataset = Dataset.of(listings)
    expected = collect_tuples(
        learner.fit(dataset.train).predict(dataset.rows), "url", "prediction"
    )
    Pipeline(stages=[InputPreparer(), ForestRegressor.like(learner)]).fit(
        listings.where("split = 'train'")
    ).save(out)
    predictions_df = PipelineModel.load(out).transform(listings)
    assert dict(collect_tuples(predictions_df, "url", "prediction")) == pytest.approx(
        dict(expected)
    )


def test_address_features_reduce_error_and_saved_pipeline_needs_no_coordinates(
    spark, data_dir, out
):
    scores = studies.address_price_models(spark, data_dir, out).toPandas()
    errors = scores.pivot(index="transacao", columns="model", values="mae")
    assert (
        errors.shape == (2, 5)
        and (errors.ridge < errors.ridge_without_address).all()
        and (scores.r2 > 0.4).all()
    )

    listings = read_table(spark, data_dir, "located_listings").drop(
        "longitude", "latitude", "preco"
    )
    predictions_df = load_pipeline(spark, f"{out}/pipelines/boosted").transform(
        with_address_parts(listings)
    )
    reloaded_predictions = dict(
        collect_tuples(predictions_df, "listing_id", "prediction")
    )
    saved_df = spark.read.parquet(f"{out}/predictions.parquet").where(
        "model = 'boosted'"
    )
    assert len(reloaded_predictions) == listings.count()
    assert all(
        reloaded_predictions[listing_id] == pytest.approx(price)
        for listing_id, price in collect_tuples(saved_df, "listing_id", "prediction")
    )
