"""Tests for neural price models: gradients, the optimizer and scoring with saved networks."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from morada.models import backprop
from morada.plans import streams
from morada.plans.records_sql import NORMALIZE_LISTINGS
from morada.plans.stages import build_structure_dataset
from tests.support import NAN, run_sql, table, collect_tuples

REFERENCE_ACTIVATIONS = {
    "relu": lambda z: z * (z.real > 0),
    "tanh": np.tanh,
    "sigmoid": lambda z: (1 + np.tanh(z / 2)) / 2,
}


def load_saved_networks(data_dir: str) -> list[dict]:
    return run_sql(data_dir, "FROM saved_networks ORDER BY network_id").to_pylist()


def reference_prices(network: dict, listings: pd.DataFrame) -> np.ndarray:
    activations = np.nan_to_num(
        listings[network["features"]].to_numpy(float), posinf=0, neginf=0
    )
    activations = (activations - network["means"]) / network["scales"]
    for layer in network["layers"]:
        output = activations @ layer["kernel"] + layer["bias"]
        activations = REFERENCE_ACTIVATIONS[network["activation"]](output)
    return output[:, 0] * network["target_scale"] + network["target_mean"]


def reference_loss(network: dict, listings: pd.DataFrame) -> complex:
    errors = (
        reference_prices(network, listings) - listings.preco.to_numpy()
    ) / network["target_scale"]
    return (errors**2).mean() + 0.01 * sum(
        np.square(layer["kernel"]).sum() for layer in network["layers"][:-1]
    )


@pytest.fixture(scope="module")
def dataset(spark, data_dir):
    return build_structure_dataset(spark, data_dir)


@pytest.mark.parametrize("activation", backprop.ACTIVATIONS)
def test_gradients_match_finite_differences(activation):
    rng = np.random.default_rng(0)
    widths = (3, 4, 4, 4, 1)
    inputs = rng.normal(size=(6, 3))
    targets = rng.normal(size=6)
    masks = 2.0 * (rng.random((2, 6, 4)) < 0.5)
    parameters = rng.normal(size=len(backprop.init_parameters(widths, 0)))

    def loss_and_gradient(values):
        gradient = np.empty_like(values)
        layers = backprop.unpack_layers(values, widths)
        gradients = backprop.unpack_layers(gradient, widths)
        return (
            np.mean(
                backprop.backward(layers, activation, inputs, targets, gradients, masks)
                ** 2
            ),
            gradient,
        )

    perturbations = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (loss_and_gradient(parameters + h)[0] - loss_and_gradient(parameters - h)[0])
        / 2e-6
        for h in perturbations
    ]
    np.testing.assert_allclose(
        loss_and_gradient(parameters)[1], numerical_gradient, rtol=1e-5, atol=1e-7
    )


def test_adam_matches_published_update_rule():
    state = np.zeros((3, 5))
    parameters = np.zeros(5)
    first_moment = 0
    second_moment = 0
    for step, gradient in enumerate(np.random.default_rng(0).normal(size=(30, 5)), 1):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters -= (
            0.01
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7)
        )
        backprop.adam_step(state, gradient, 0.01, step)
    np.testing.assert_allclose(state[0], parameters)


def test_stream_scoring_uses_first_network_per_market(spark, data_dir):
    records = run_sql(
        data_dir, f"FROM ({NORMALIZE_LISTINGS}) WHERE area > 0 ORDER BY record_id"
    ).to_pandas()
    scores = (
        streams.stream_score_listings(spark, data_dir)
        .toArrow()
        .sort_by("record_id")
        .to_pandas()
    )
    assert list(scores.record_id) == list(records.record_id)
    for market, rows in records.groupby("transacao"):
        network = next(
            network
            for network in load_saved_networks(data_dir)
            if network["transacao"] == market
        )
        actual = scores.loc[rows.index]
        expected = reference_prices(network, rows)
        assert set(actual.network_id) == {network["network_id"]}
        np.testing.assert_allclose(actual.prediction, expected)
        np.testing.assert_allclose(
            actual.price_ratio,
            np.where((rows.preco > 0) & (expected > 0), rows.preco / expected, NAN),
        )
