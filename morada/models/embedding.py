"""A neural price model that learns neighbourhood embeddings jointly with the network weights.

The number of neighbourhoods grows with the data, so embeddings stay in a DataFrame and are never collected. Rows
are sharded by neighbourhood, with large neighbourhoods salted. In each round, every shard is joined with the
embeddings it needs and trained independently; weights and embeddings are then averaged, weighted by row count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from morada.functions.metrics import mean_and_scale
from morada.functions.sql import with_columns, to_named_columns
from morada.models.backprop import (
    adam_step,
    unpack_layers,
    backward,
    init_parameters,
    regularized_slice,
)
from morada.models.base import summarise_markets
from morada.models.networks import Network, NetworkModels
from morada.models.neural import SHARD_ROWS, decayed_rate
from morada.models.vectors import to_matrix
from morada.operators.joins import attach, join_with_key_counts
from morada.operators.partitioning import repartition_by_keys
from morada.session import create_small_df
from morada.sources.tables import stage, table_path, write_table

_PLACE_KEYS = ["transacao", "place"]
_SHARD_KEYS = ["transacao", "shard"]
# `place` is a string key, so the shared embedding and the network weights can use the same join and averaging.
_SHARED, _WEIGHTS = "shared", "weights"
_PLACE_NAME_EXPR = f"coalesce(string(bairro_id), '{_SHARED}')"
_VECTORS_SCHEMA = "transacao string, bairro_id bigint, vector array<double>"
_UPDATES_SCHEMA = "transacao string, place string, seen bigint, vector array<float>"
_PIECE_ROWS = SHARD_ROWS // 16
_MAX_LOG_PRICE = 709
# All embeddings start at the same non-zero value: at zero they get no gradient if the other inputs are also zero.
_EMBEDDING_INIT_VALUE = 0.1


@dataclass(frozen=True)
class EmbeddingModels:
    """One log-price network per market, and an embedding `vector` per `transacao` and `bairro_id`.

    The shared embedding (null `bairro_id`) is the fallback for neighbourhoods that are missing or unseen in training.
    """

    TABLE: ClassVar[str] = "neighbourhood_vectors"
    markets: Mapping[str, Network]
    vectors: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the `prediction` of the market's model to rows with `features` and `bairro_id`."""
        shared_vectors = self.vectors.where("bairro_id IS NULL").selectExpr(
            "transacao", "vector AS _shared"
        )
        neighbourhood_vectors = self.vectors.withColumnRenamed("vector", "_own")
        joined_df = attach(
            rows,
            neighbourhood_vectors,
            ["transacao", "bairro_id"],
            rows.columns,
            "left",
        )
        joined_df = attach(joined_df, shared_vectors, ["transacao"], rows.columns)
        features_df = with_columns(
            joined_df,
            _inputs="features",
            features="concat(features, coalesce(_own, _shared))",
        )
        log_prices_df = NetworkModels(self.markets).predict(features_df)
        prices_df = with_columns(
            log_prices_df,
            features="_inputs",
            prediction=f"exp(least(prediction, {_MAX_LOG_PRICE}))",
        )
        return prices_df.select(*rows.columns, "prediction")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the networks and embeddings to `folder`."""
        NetworkModels(self.markets).save(spark, folder)
        write_table(self.vectors, folder, self.TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the networks and embeddings written by `save`."""
        vectors = spark.read.schema(_VECTORS_SCHEMA).parquet(
            table_path(folder, cls.TABLE)
        )
        return cls(NetworkModels.load(spark, folder).markets, vectors)


@dataclass(frozen=True)
class Embedding:
    """A network with one hidden layer over a listing's features and its neighbourhood embedding.

    The target is the log price, so neighbourhood effects are multiplicative. A random `unknown_share` of the
    rows train the shared embedding instead of their own, so that it represents a typical neighbourhood.
    """

    dimensions: int = 4
    neurons: int = 32
    lr: float = 0.01
    penalty: float = 0.001
    vector_penalty: float = 0.3
    unknown_share: float = 0.05
    epochs: int = 36
    epochs_per_round: int = 6
    batch_size: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        for name in (
            "dimensions",
            "neurons",
            "epochs",
            "epochs_per_round",
            "batch_size",
        ):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, but is {getattr(self, name)}"
                )

    def fit(self, rows: DataFrame) -> EmbeddingModels:
        """Train one model per market. `rows` must also include `bairro_id`."""
        spark, (mean, scale) = rows.sparkSession, mean_and_scale("ln(preco)")
        markets = summarise_markets(
            rows, size="count(*)", inputs="max(size(features))", mean=mean, scale=scale
        )
        networks = {}
        for market in markets:
            widths = (market.inputs + self.dimensions, self.neurons, 1)
            # Round to float32 so the model does not depend on the order in which prices were summed.
            target_stats = np.float32([market.mean, market.scale]).tolist()
            networks[market.transacao] = Network(
                widths, "relu", init_parameters(widths, self.seed), *target_stats
            )
        shard_counts = (
            {
                "transacao": market.transacao,
                "shards": math.ceil(market.size / SHARD_ROWS),
            }
            for market in markets
        )
        sharded_df = stage(
            _assign_shards(
                rows,
                create_small_df(spark, shard_counts, "transacao string, shards bigint"),
            )
        )
        shard_places = stage(
            sharded_df.selectExpr(
                *_SHARD_KEYS, f"explode(array(place, '{_SHARED}')) AS place"
            ).distinct()
        )

        params_df = create_small_df(spark, [], _UPDATES_SCHEMA).drop("seen")
        for epochs in batched(range(self.epochs), self.epochs_per_round):
            shard_vectors = attach(shard_places, params_df, _PLACE_KEYS, ["shard"])
            params_df = stage(
                _average_updates(
                    self._train_round(networks, epochs, sharded_df, shard_vectors)
                )
            )
            weights = (
                params_df.where(f"place = '{_WEIGHTS}'")
                .select("transacao", "vector")
                .collect()
            )
            networks = {
                name: replace(networks[name], parameters=np.array(values))
                for name, values in weights
            }
        vectors = params_df.where(f"place != '{_WEIGHTS}'").selectExpr(
            "transacao",
            "try_cast(place AS BIGINT) AS bairro_id",
            "CAST(vector AS ARRAY<DOUBLE>) AS vector",
        )
        return EmbeddingModels(networks, vectors)

    def _train_round(
        self,
        networks: Mapping[str, Network],
        epochs: Sequence[int],
        rows: DataFrame,
        vectors: DataFrame,
    ) -> DataFrame:
        """Train each shard and return its updated weights and embeddings, with the row count of each in `seen`."""

        def train_shard(
            key: tuple[pa.Scalar, pa.Scalar], shard: pa.Table, shard_vectors: pa.Table
        ) -> pa.Table:
            (market, shard_id), shard = (part.as_py() for part in key), shard.sort_by(
                "url"
            )
            places = [_SHARED, *sorted(set(shard["place"].to_pylist()) - {_SHARED})]
            place_idx, trained_idx = (
                pc.index_in(table["place"], pa.array(places)).to_numpy()
                for table in (shard, shard_vectors)
            )
            embeddings = np.full(
                (len(places), self.dimensions), _EMBEDDING_INIT_VALUE, np.float32
            )
            embeddings[trained_idx] = np.reshape(
                shard_vectors["vector"].to_pylist(), (-1, self.dimensions)
            )
            weights, embeddings = self._descend(
                networks[market], embeddings, shard, place_idx, epochs, shard_id
            )
            row_counts = [len(shard), len(shard), *np.bincount(place_idx)[1:].tolist()]
            updates = pa.array([weights, *embeddings], pa.list_(pa.float32()))
            names = [_WEIGHTS, *places]
            return pa.table(
                {
                    "transacao": [market] * len(names),
                    "place": names,
                    "seen": row_counts,
                    "vector": updates,
                }
            )

        grouped_rows, grouped_vectors = (
            repartition_by_keys(df, _SHARD_KEYS).groupBy(*_SHARD_KEYS)
            for df in (rows, vectors)
        )
        return grouped_rows.cogroup(grouped_vectors).applyInArrow(
            train_shard, _UPDATES_SCHEMA
        )

    def _descend(
        self,
        network: Network,
        embeddings: np.ndarray,
        shard: pa.Table,
        place_idx: np.ndarray,
        epochs: Sequence[int],
        shard_id: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the weights and embeddings with mini-batch Adam. Row 0 of `embeddings` is the shared embedding."""
        features = to_matrix(shard["features"].combine_chunks())
        targets = np.float32(
            (np.log(shard["preco"].to_numpy()) - network.target_mean)
            / network.target_scale
        )
        num_params = len(network.parameters)
        l2_slice = regularized_slice(network.widths)
        state = np.zeros((3, num_params + embeddings.size), np.float32)
        state[0] = np.concatenate([network.parameters, embeddings.ravel()])
        gradient = np.empty_like(state[0])
        layers, layer_grads = (
            unpack_layers(values[:num_params], network.widths)
            for values in (state[0], gradient)
        )
        embeddings, embedding_grads = (
            values[num_params:].reshape(embeddings.shape)
            for values in (state[0], gradient)
        )
        batch_starts = range(0, len(targets), self.batch_size)
        for epochs_done, epoch in enumerate(epochs):
            rng = np.random.default_rng([self.seed, shard_id, epoch])
            order = rng.permutation(len(place_idx))
            masked_idx = place_idx * (rng.random(len(place_idx)) >= self.unknown_share)
            for step, start in enumerate(
                batch_starts, epochs_done * len(batch_starts) + 1
            ):
                batch = order[start : start + self.batch_size]
                batch_inputs = np.hstack(
                    [features[batch], embeddings[masked_idx[batch]]]
                )
                input_grads = np.empty_like(batch_inputs)
                backward(
                    layers,
                    network.activation,
                    batch_inputs,
                    targets[batch],
                    layer_grads,
                    input_gradient=input_grads,
                )
                gradient[l2_slice] += 2 * self.penalty * state[0, l2_slice]
                embedding_grads[:] = 2 * self.vector_penalty / len(targets) * embeddings
                np.add.at(
                    embedding_grads,
                    masked_idx[batch],
                    input_grads[:, -self.dimensions :],
                )
                adam_step(
                    state, gradient, np.float32(decayed_rate(self.lr, epoch)), step
                )
        return state[0, :num_params], embeddings


def _assign_shards(rows: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Hash rows into their market's `shards` by neighbourhood, salted into buckets of about `_PIECE_ROWS` rows."""
    features_expr = "CAST(features AS ARRAY<FLOAT>) AS features"
    keyed_df = rows.selectExpr(
        "transacao", "url", "preco", features_expr, f"{_PLACE_NAME_EXPR} AS place"
    )
    place_counts = stage(
        attach(
            keyed_df.groupBy(*_PLACE_KEYS).agg(*to_named_columns(listings="count(*)")),
            shard_counts,
            ["transacao"],
            ["place"],
        )
    )
    salt_expr = f"pmod(xxhash64(url), ceil(listings / {_PIECE_ROWS}))"
    joined_df = join_with_key_counts(
        keyed_df, place_counts, _PLACE_KEYS, ["url"], "listings"
    )
    return with_columns(
        joined_df, shard=f"pmod(xxhash64(place, {salt_expr}), shards)"
    ).drop("listings", "shards")


def _average_updates(updates: DataFrame) -> DataFrame:
    """Average the updates weighted by `seen`, summing in double precision so order does not affect the float result."""
    exploded_df = updates.selectExpr(
        *_PLACE_KEYS, "seen", "posexplode(vector) AS (position, value)"
    )
    means_df = exploded_df.groupBy(*_PLACE_KEYS, "position").agg(
        *to_named_columns(value="float(sum(double(value) * seen) / sum(seen))")
    )
    return means_df.groupBy(*_PLACE_KEYS).agg(
        *to_named_columns(
            vector="sort_array(collect_list(struct(position, value))).value"
        )
    )
