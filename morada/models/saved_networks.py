"""Validation, inference and fine-tuning for networks in the `saved_networks` table."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from morada.functions.numbers import finite_or_default, is_positive
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    literal_array,
    to_named_columns,
)
from morada.models.backprop import (
    ACTIVATIONS,
    unpack_layers,
    backward,
    regularized_slice,
)
from morada.models.networks import Network, predict_network_price
from morada.models.neural import decayed_rate
from morada.models.vectors import to_matrix, split_batch, split_table
from morada.operators.latest import keep_latest
from morada.session import split_key_ranges, materialize, create_small_df
from morada.sources.tables import SCHEMAS, materialize_and_union

# Each task receives a copy of the networks it runs, so they are loaded in groups capped by these limits.
NETWORKS_PER_GROUP = 1024
WEIGHTS_PER_GROUP = 2_000_000

# Listing columns that a saved network may use as input features.
NUMERIC_COLUMNS = (
    "listing_id preco area andar quartos suites banheiros vagas_de_carro valor_condominio iptu longitude latitude"
).split()


class FineTuneResult(NamedTuple):
    """The updated networks in the `saved_networks` schema, with their loss and MAE after each epoch."""

    networks: DataFrame
    curves: DataFrame


def filter_valid_networks(networks_df: DataFrame) -> DataFrame:
    """Return the saved networks with a valid activation, features, scaling and layer shapes."""

    def is_valid_vector(array: str, length: str) -> str:
        return f"(array_size({array}) = {length} AND forall({array}, number -> number IS NOT NULL))"

    def is_valid_layer(layer: str, num_inputs: str) -> str:
        num_units = f"array_size({layer}.bias)"
        return f"""array_size({layer}.kernel) = {num_inputs} AND {num_units} > 0 AND {is_valid_vector(f"{layer}.bias", num_units)}
            AND forall({layer}.kernel, weights -> {is_valid_vector("weights", num_units)})"""

    return networks_df.where(
        f"""activation IN ({comma_separated(map(literal, ACTIVATIONS))})
        AND size(features) > 0 AND forall(features, name -> array_contains({literal_array(NUMERIC_COLUMNS)}, name))
        AND {is_valid_vector("means", "size(features)")} AND {is_valid_vector("scales", "size(features)")}
        AND forall(scales, scale -> scale != 0) AND target_scale != 0 AND target_mean IS NOT NULL
        AND size(layers) > 0 AND 1 = aggregate(
            layers, size(features), (inputs, layer) -> if({is_valid_layer("layer", "inputs")}, size(layer.bias), -1))"""
    )


def select_first_network_per_market(networks: DataFrame) -> DataFrame:
    """Return the network with the lowest `network_id` in each market."""
    return keep_latest(networks, ["transacao"], ["~network_id"])


def predict_listing_prices(listings_df: DataFrame, networks: DataFrame) -> DataFrame:
    """Return one row per listing and valid network in its market, with `network_id` and `prediction`.

    The prediction is null for listings without a positive area.
    """

    def predict_group(group: Sequence[Row]) -> DataFrame:
        predictions_df = _build_network_inputs(listings_df, group).withColumn(
            "prediction",
            predict_network_price(_index_networks_by_id(group), "network_id"),
        )
        return with_columns(
            predictions_df,
            prediction=f"CASE WHEN {is_positive('area')} THEN prediction END",
        ).drop("features")

    return materialize_and_union(
        ([predict_group(group)], is_last)
        for group, is_last in _iter_network_groups(networks)
    )[0]


def fine_tune(
    train_df: DataFrame,
    networks: DataFrame,
    epochs: int = 20,
    lr: float = 0.01,
    penalty: float = 0.01,
) -> FineTuneResult:
    """Fine-tune each valid network on its market's training rows, with one full-batch gradient descent step per epoch."""
    return FineTuneResult(
        *materialize_and_union(
            (_fine_tune_group(train_df, group, epochs, lr, penalty), is_last)
            for group, is_last in _iter_network_groups(networks)
        )
    )


def _iter_network_groups(networks: DataFrame) -> Iterator[tuple[list[Row], bool]]:
    sizes_df = networks.selectExpr(
        "network_id", "size(flatten(flatten(layers.kernel)))"
    )
    for first_id, last_id, is_last in split_key_ranges(
        sizes_df, NETWORKS_PER_GROUP, WEIGHTS_PER_GROUP
    ):
        yield networks.where(
            f"network_id BETWEEN {literal(first_id)} AND {literal(last_id)}"
        ).collect(), is_last


def _fine_tune_group(
    train_df: DataFrame, networks: Sequence[Row], epochs: int, lr: float, penalty: float
) -> FineTuneResult:
    """Fine-tune a group of networks together. Each pass evaluates the previous step and computes the next gradient."""
    target_expr = "(preco - _network.target_mean) / _network.target_scale AS target"
    inputs_df = materialize(
        _build_network_inputs(train_df, networks, target_expr).select(
            "network_id", "features", "target"
        )
    ).persist()
    networks_by_id, curves = _index_networks_by_id(networks), []
    for epoch in range(epochs + 1):
        terms_df = inputs_df.mapInArrow(
            partial(_compute_errors_and_gradients, networks_by_id),
            "network_id bigint, place bigint, term double",
        )
        totals_table = (
            terms_df.groupBy("network_id", "place")
            .agg(*to_named_columns(total="sum(term)"))
            .toArrow()
            .sort_by("place")
        )
        totals_by_id = {
            key: part["total"].to_numpy()
            for (key,), part in split_table(totals_table, ["network_id"])
        }
        networks_by_id = {
            network_id: networks_by_id[network_id] for network_id in totals_by_id
        }
        for network_id, totals in totals_by_id.items():
            network, (num_rows, sum_squared_error, sum_abs_error), gradient = (
                networks_by_id[network_id],
                totals[:3],
                totals[3:],
            )
            hidden_weights = network.parameters[regularized_slice(network.widths)]
            if epoch > 0:
                curves.append(
                    {
                        "network_id": network_id,
                        "epoch": epoch - 1,
                        "rate": decayed_rate(lr, epoch - 1),
                        "loss": sum_squared_error / num_rows
                        + penalty * (hidden_weights @ hidden_weights),
                        "mae": sum_abs_error / num_rows * abs(network.target_scale),
                    }
                )
            if epoch < epochs:
                gradient = gradient / num_rows
                gradient[: len(hidden_weights)] += 2 * penalty * hidden_weights
                networks_by_id[network_id] = replace(
                    network,
                    parameters=network.parameters - decayed_rate(lr, epoch) * gradient,
                )
    inputs_df.unpersist()

    updated_rows = [
        {**row.asDict(), **networks_by_id[row.network_id].as_row()}
        for row in networks
        if row.network_id in networks_by_id
    ]
    return FineTuneResult(
        create_small_df(train_df.sparkSession, updated_rows, SCHEMAS["saved_networks"]),
        create_small_df(
            train_df.sparkSession,
            curves,
            "network_id bigint, epoch bigint, rate double, loss double, mae double",
        ),
    )


def _index_networks_by_id(networks: Sequence[Row]) -> dict[int, Network]:
    return {row.network_id: Network.from_row(row) for row in networks}


def _build_network_inputs(
    listings_df: DataFrame, networks: Sequence[Row], *extra_exprs: str
) -> DataFrame:
    """Join listings to their market's networks and standardize `features` per network. Missing values are imputed as 0."""
    feature_cols = [
        name
        for name in NUMERIC_COLUMNS
        if any(name in row.features for row in networks)
    ]
    scaling_df = create_small_df(
        listings_df.sparkSession,
        (
            {
                **row.asDict(),
                "sources": [feature_cols.index(name) for name in row.features],
            }
            for row in networks
        ),
        """network_id bigint, transacao string, sources array<int>, means array<double>, scales array<double>,
        target_mean double, target_scale double""",
    ).selectExpr("transacao", "struct(*) AS _network")
    values_sql = comma_separated(
        (
            finite_or_default(f"double({name})", "0D")
            if name in listings_df.columns
            else "0D"
        )
        for name in feature_cols
    )
    joined_df = with_columns(
        listings_df, _values=f"CAST(array({values_sql}) AS ARRAY<DOUBLE>)"
    ).join(broadcast(scaling_df), "transacao")
    scaled_expr = "transform(_network.sources, (source, i) -> (_values[source] - _network.means[i]) / _network.scales[i])"
    return joined_df.selectExpr(
        *listings_df.columns,
        "_network.network_id",
        f"{scaled_expr} AS features",
        *extra_exprs,
    )


def _compute_errors_and_gradients(
    networks: Mapping[int, Network], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per network, indexed by `place`: row count, squared error, absolute error, then the gradient."""
    for batch in batches:
        for key, rows in split_batch(batch, ["network_id"]):
            network = networks[key[0]]
            gradient = np.empty_like(network.parameters)
            layers, layer_gradients = (
                unpack_layers(vector, network.widths)
                for vector in (network.parameters, gradient)
            )
            errors = backward(
                layers,
                network.activation,
                to_matrix(rows["features"]),
                rows["target"].to_numpy(),
                layer_gradients,
            )
            terms = np.append(
                [len(rows), errors @ errors, np.abs(errors).sum()], gradient * len(rows)
            )
            indices = np.arange(len(terms))
            yield pa.record_batch(
                {
                    "network_id": np.full_like(indices, key[0]),
                    "place": indices,
                    "term": terms,
                }
            )
