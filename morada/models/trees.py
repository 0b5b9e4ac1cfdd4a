"""Random forest and gradient-boosted tree regressors trained with Spark ML."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar, NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, comma_separated, literal, quoted
from morada.models.base import MARKETS_PER_GROUP, summarise_markets
from morada.session import (
    collect_at_most,
    run_concurrently,
    get_shared_dir,
    create_small_df,
)
from morada.sources.tables import table_path, write_table

_SMALL_TASK_ROWS = 20_000
_LARGE_TASK_ROWS = 250_000
_MAX_SMALL_TASKS = 6
_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestRegressionModel, GBTRegressionModel)
}


class Ensemble(NamedTuple):
    """A tree ensemble trained on prices centered on `centre`, the market's mean price.

    Spark ML produces a tree that predicts 0 when its sample is empty. Centering makes that a reasonable prediction.
    """

    model: RandomForestRegressionModel | GBTRegressionModel
    centre: float


@dataclass(frozen=True)
class TreeModels:
    """Fitted tree ensembles, keyed by market."""

    TABLE: ClassVar[str] = "ensembles"
    markets: Mapping[str, Ensemble]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column by scoring each row with its market's ensemble."""
        scored_dfs = [
            with_columns(
                model.transform(_build_market_vectors(df, market)),
                prediction=f"prediction + {literal(mean_price)}",
            )
            for market, (model, mean_price) in self.markets.items()
        ]
        empty_df = with_columns(df.where("false"), prediction="0D")
        return reduce(
            DataFrame.unionByName,
            (scored_df.drop("vector") for scored_df in scored_dfs),
            empty_df,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save each ensemble in Spark ML format, along with an index table mapping markets to ensembles."""
        index = [
            {
                "transacao": market,
                "model_type": type(model).__name__,
                "centre": mean_price,
                "subfolder": f"ensemble-{i}",
            }
            for i, (market, (model, mean_price)) in enumerate(self.markets.items())
        ]
        writers = [
            (self.markets[entry["transacao"]].model.write(), entry["subfolder"])
            for entry in index
        ]
        run_concurrently(
            spark,
            (
                partial(writer.save, f"{model_dir}/{subfolder}")
                for writer, subfolder in writers
            ),
        )
        index_df = create_small_df(
            spark,
            index,
            "transacao string, model_type string, centre double, subfolder string",
        )
        write_table(index_df.coalesce(1), model_dir, self.TABLE)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the ensembles written by `save`."""
        index = collect_at_most(
            spark.read.parquet(table_path(model_dir, cls.TABLE)),
            MARKETS_PER_GROUP,
            "markets",
        )
        models = (
            _MODEL_TYPES[row.model_type].load(f"{model_dir}/{row.subfolder}")
            for row in index
        )
        return cls(
            {
                row.transacao: Ensemble(model, row.centre)
                for row, model in zip(index, models, strict=True)
            }
        )


@dataclass(frozen=True)
class TreeLearner(ABC):
    """Base class with the hyperparameters and training logic shared by both ensemble types."""

    trees: int
    max_depth: int
    min_leaf_rows: int = 3
    max_bins: int = 64
    seed: int = 42

    def fit(self, df: DataFrame) -> TreeModels:
        """Fit one ensemble per market concurrently. Spark ML checkpoints long fits to the shared directory."""
        spark = df.sparkSession
        get_shared_dir(spark)
        # Round the mean so the model does not depend on floating-point summation order.
        mean_price_expr = (
            "least(greatest(double(float(avg(preco))), min(preco)), max(preco))"
        )
        markets = summarise_markets(df, size="count(*)", centre=mean_price_expr)
        ensembles = run_concurrently(
            spark, (partial(self._fit_market, df, *market) for market in markets)
        )
        return TreeModels(
            {
                market.transacao: ensemble
                for market, ensemble in zip(markets, ensembles, strict=True)
            }
        )

    def predict_by_size(
        self, train_df: DataFrame, validation_df: DataFrame, sizes: Sequence[int]
    ) -> DataFrame:
        """Return one market's validation rows once per ensemble size, with `trees` and `prediction` columns.

        The first n trees of the largest ensemble form an ensemble of size n, so a single fit covers all sizes.
        """
        [(market, (model, mean_price))] = (
            replace(self, trees=max(sizes)).fit(train_df).markets.items()
        )
        predictions_df = _build_market_vectors(validation_df, market)
        for tree_index, tree in enumerate(model.trees):
            predictions_df = (
                tree.setFeaturesCol("vector")
                .setPredictionCol(f"_tree_{tree_index}")
                .transform(predictions_df)
            )

        def build_prediction_expr(size: int) -> str:
            terms = (
                f"{literal(weight)} * _tree_{i}"
                for i, weight in enumerate(self._vote_weights(size))
            )
            return f"struct({literal(size)} AS trees, {' + '.join(terms)} + {literal(mean_price)} AS prediction)"

        return predictions_df.selectExpr(
            *map(quoted, validation_df.columns),
            f"inline(array({comma_separated(map(build_prediction_expr, set(sizes)))}))",
        )

    @abstractmethod
    def _vote_weights(self, size: int) -> list[float]:
        """Return the weight of each tree in an ensemble of the given size."""

    @abstractmethod
    def _estimator(self) -> RandomForestRegressor | GBTRegressor:
        """Create the Spark ML estimator with its algorithm-specific hyperparameters."""

    def _fit_market(
        self, df: DataFrame, market: str, row_count: int, mean_price: float
    ) -> Ensemble:
        """Fit one market. Spark ML samples by partition and row position, so both are made deterministic first."""
        train_df = _center_labels(df, market, mean_price)
        partitioned_df = train_df.repartition(
            _choose_partition_count(row_count), "url"
        ).sortWithinPartitions("url")
        estimator = self._estimator().setParams(
            featuresCol="vector",
            labelCol="preco",
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
        )
        return Ensemble(estimator.fit(partitioned_df), mean_price)


@dataclass(frozen=True)
class Forest(TreeLearner):
    """Random forest: averages trees trained on bootstrap samples, using a random feature subset at each split."""

    trees: int = 40
    max_depth: int = 8
    input_share: float = 0.5

    def _vote_weights(self, size: int) -> list[float]:
        return [1 / size] * size

    def _estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=self.trees, featureSubsetStrategy=str(float(self.input_share))
        )


@dataclass(frozen=True)
class Boosting(TreeLearner):
    """Gradient-boosted trees with squared-error loss, each trained on a random subsample of the rows."""

    trees: int = 25
    max_depth: int = 4
    learning_rate: float = 0.15
    row_share: float = 0.8

    def _vote_weights(self, size: int) -> list[float]:
        return [1.0] + [self.learning_rate] * (size - 1)

    def _estimator(self) -> GBTRegressor:
        return GBTRegressor(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
        )


def _choose_partition_count(row_count: int) -> int:
    """Use a few small partitions, adding more only once they reach `_LARGE_TASK_ROWS` rows each.

    For every level of every tree, each task shuffles its histograms and reports to the driver. This overhead
    is the same regardless of partition size.
    """
    return max(
        min(math.ceil(row_count / _SMALL_TASK_ROWS), _MAX_SMALL_TASKS),
        math.ceil(row_count / _LARGE_TASK_ROWS),
    )


def _build_market_vectors(df: DataFrame, market: str) -> DataFrame:
    """Filter to one market and add `features` as a Spark ML `vector` column."""
    return df.where(f"transacao = {literal(market)}").withColumn(
        "vector", array_to_vector("features")
    )


def _center_labels(df: DataFrame, market: str, mean_price: float) -> DataFrame:
    return _build_market_vectors(df, market).selectExpr(
        "url", "vector", f"preco - {literal(mean_price)} AS preco"
    )
