"""Inference and persistence for trained neural network price models."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf

from morada.models.backprop import unpack_layers, forward
from morada.models.base import MARKETS_PER_GROUP
from morada.models.vectors import to_matrix
from morada.session import collect_at_most, create_small_df
from morada.sources.tables import table_path, write_table

_STORED_SCHEMA = """transacao string, activation string,
    layers array<struct<kernel: array<array<double>>, bias: array<double>>>, target_mean double, target_scale double"""


@dataclass(frozen=True, eq=False)
class Network:
    """A dense network that predicts a price as `output * target_scale + target_mean`."""

    widths: tuple[int, ...]
    activation: str
    parameters: np.ndarray
    target_mean: float
    target_scale: float

    def prices(self, inputs: np.ndarray) -> np.ndarray:
        """Predict a price for each row of preprocessed inputs, with dropout disabled."""
        with np.errstate(all="ignore"):
            outputs = forward(
                unpack_layers(self.parameters, self.widths), self.activation, inputs
            )
            return outputs * self.target_scale + self.target_mean

    def as_row(self) -> dict:
        """Serialize the network to a dict of column values."""
        layers = unpack_layers(self.parameters, self.widths)
        return {
            "activation": self.activation,
            "layers": [
                {"kernel": kernel.tolist(), "bias": bias[0].tolist()}
                for kernel, bias in layers
            ],
            "target_mean": self.target_mean,
            "target_scale": self.target_scale,
        }

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Deserialize a network from a row in the `as_row` format."""
        widths = (len(row.layers[0].kernel), *(len(layer.bias) for layer in row.layers))
        param_arrays = [
            *(np.ravel(layer.kernel) for layer in row.layers),
            *(layer.bias for layer in row.layers),
        ]
        return cls(
            widths,
            row.activation,
            np.concatenate(param_arrays),
            row.target_mean,
            row.target_scale,
        )


def predict_network_price(
    networks: Mapping[str | int, Network], key_col: str
) -> Column:
    """Return a column that predicts each row's price from `features`, using the network selected by `key_col`."""

    @arrow_udf("double")
    def predict_udf(keys: pa.Array, features: pa.Array) -> pa.Array:
        prices = np.empty(len(keys))
        for key in keys.unique():
            indices = pc.indices_nonzero(pc.equal(keys, key))
            prices[indices.to_numpy()] = networks[key.as_py()].prices(
                to_matrix(features.take(indices))
            )
        return pa.array(prices)

    return predict_udf(key_col, "features")


@dataclass(frozen=True)
class NetworkModels:
    """Trained networks keyed by market."""

    TABLE: ClassVar[str] = "networks"
    markets: Mapping[str, Network]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column using each market's network, dropping rows whose market has none."""
        matched_df = df.where(df.transacao.isin(list(self.markets)))
        return matched_df.withColumn(
            "prediction", predict_network_price(self.markets, "transacao")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the networks to a table with one row per market."""
        rows = (
            {"transacao": market, **network.as_row()}
            for market, network in self.markets.items()
        )
        write_table(
            create_small_df(spark, rows, _STORED_SCHEMA).coalesce(1), folder, self.TABLE
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the networks written by `save`."""
        rows = collect_at_most(
            spark.read.parquet(table_path(folder, cls.TABLE)),
            MARKETS_PER_GROUP,
            "markets",
        )
        return cls({row.transacao: Network.from_row(row) for row in rows})
