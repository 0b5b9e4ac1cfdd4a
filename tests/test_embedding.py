"""Tests for the price model with neighbourhood embeddings."""

import numpy as np
import pytest

from morada.models.embedding import Embedding
from morada.operators.enrichment import add_location_features
from morada.plans.studies import embedding_price_model
from morada.sources.tables import read_table, stage
from tests.support import make_df, collect_tuples


def test_embeddings_learn_price_levels_and_unknown_neighbourhoods_share_a_vector(spark):
    schema = "transacao string, url string, bairro_id bigint, preco double, features array<double>"
    price_levels = {1: 100.0, 2: 400.0, None: 200.0}
    train_df = make_df(
        spark,
        schema,
        [
            ("a", f"/{n}/{bairro_id}", bairro_id, price_levels[bairro_id], [0.0])
            for bairro_id in price_levels
            for n in range(900)
        ],
    )
    test_df = make_df(
        spark,
        schema,
        [("a", "/", bairro_id, None, [0.0]) for bairro_id in (None, 1, 2, 3)],
    )
    estimator = Embedding(epochs=24, epochs_per_round=12)
    predictions, repartitioned_predictions = (
        collect_tuples(estimator.fit(df).predict(test_df), "bairro_id", "prediction")
        for df in (train_df, train_df.repartition(5))
    )
    assert (
        predictions == repartitioned_predictions
        and dict(predictions)[3] == dict(predictions)[None]
    )
    assert dict(predictions) == pytest.approx(price_levels | {3: 200.0}, rel=0.15)
