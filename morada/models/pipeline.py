"""Spark ML `Pipeline` stages for feature preprocessing and price regression.

The stages expose Params, so they can be tuned with `ParamGridBuilder` and `CrossValidator` and combined with built-in
stages. A fitted pipeline is saved as a unit and loaded with `PipelineModel.load`. Every stage operates per
`transacao`, supports any number of markets, and drops rows from markets not seen during fitting.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from functools import partial
from typing import ClassVar, Self

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, to_named_columns, quoted
from morada.models.base import Learner, Regressor
from morada.models.dataset import FOLDS, SPLIT_SEED, deterministic_hash
from morada.models.features import STRUCTURE, InputColumns, Preprocessor, group_markets
from morada.models.linear import Linear
from morada.models.networks import NetworkModels
from morada.models.neural import Neural, learning_curves, train_networks
from morada.models.price_levels import LOG_PRICE_PER_M2, SUMS_SCHEMA, PriceLevels
from morada.models.price_model import REGRESSOR_TYPES
from morada.models.scorers import Scorer, resolve_scorer
from morada.models.trees import Boosting, Forest
from morada.models.tuning import RIDGE_ALPHAS, search_ridge
from morada.models.vectors import COMPACT_VECTOR_COLUMNS, sparse_vector, with_features
from morada.session import materialize, resolve_output_dir
from morada.sources.tables import materialize_and_union, table_path, write_table
from morada.sources.versions import (
    find_current_version,
    next_version_path,
    publish_version,
)


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, folder: str) -> None:
    """Save a fitted pipeline as a new version in `folder`, leaving earlier versions unchanged."""
    version_path = next_version_path(spark, folder)
    pipeline.write().session(spark).save(version_path)
    publish_version(
        spark,
        version_path,
        {"stages": [stage.uid for stage in pipeline.stages]},
        "stages array<string>",
    )


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest complete pipeline version written by `save_pipeline`."""
    if version_path := find_current_version(spark, folder):
        return PipelineModel.load(version_path)
    raise FileNotFoundError(f"{folder} holds no complete pipeline")


def _make_param(name: str, type_converter: Callable, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class _FittedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for models that persist data tables alongside their Spark ML Params."""

    def write(self) -> DefaultParamsWriter:
        """Return a writer for the model's Params and tables."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for the model's Params and tables."""
        return _ModelReader(cls)

    @abstractmethod
    def save_tables(self, spark: SparkSession, folder: str) -> dict:
        """Write the fitted state and return the metadata to pass to `load_tables` as keyword arguments."""

    @abstractmethod
    def load_tables(self, spark: SparkSession, folder: str, **contents: object) -> Self:
        """Restore the fitted state written by `save_tables`."""


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        contents = self.instance.save_tables(self.sparkSession, f"{path}/data")
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"contents": contents}
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedModel:
        contents = self.loadMetadata(path, self.sparkSession)["contents"]
        return (
            super()
            .load(path)
            .load_tables(self.sparkSession, f"{path}/data", **contents)
        )


class _PriceLevelParams(HasInputCols):
    keyCol = _make_param(
        "keyCol",
        TypeConverters.toString,
        "a text that tells the listings of a market apart",
    )
    numFolds = _make_param("numFolds", TypeConverters.toInt, "how many folds to draw")
    smoothing = _make_param(
        "smoothing",
        TypeConverters.toFloat,
        "as how many listings the surrounding level counts",
    )

    def _levels(self) -> PriceLevels:
        return PriceLevels(
            *map(self.getOrDefault, ("inputCols", "keyCol", "numFolds", "smoothing"))
        )


class PriceLevelEncoder(
    Estimator, _PriceLevelParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Target-encodes high-cardinality `inputCols`, ordered coarsest first, for trees and networks. See `PriceLevels`."""

    target = _make_param(
        "target", TypeConverters.toString, "the expression whose mean makes a level"
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(
            keyCol=PriceLevels.key,
            numFolds=PriceLevels.folds,
            smoothing=PriceLevels.smoothing,
        )
        self._setDefault(target=LOG_PRICE_PER_M2)._set(**params)

    def _fit(self, dataset: DataFrame) -> "PriceLevelModel":
        return self._copyValues(
            PriceLevelModel(self._levels().sum_up(dataset, self.getOrDefault("target")))
        )


class PriceLevelModel(_FittedModel, _PriceLevelParams):
    """Adds a `<column>_level` encoding for each of `inputCols`, for use in the `numericCols` of an `InputPreparer`."""

    def __init__(self, sums: DataFrame | None = None) -> None:
        super().__init__()
        self.sums = sums

    def save_tables(self, spark: SparkSession, folder: str) -> dict:
        """Write the per-category target statistics."""
        write_table(self.sums, folder, "sums")
        return {}

    def load_tables(self, spark: SparkSession, folder: str) -> Self:
        """Load the per-category target statistics."""
        self.sums = spark.read.schema(SUMS_SCHEMA).parquet(table_path(folder, "sums"))
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._levels().encode(dataset, self.sums)


class InputPreparer(
    Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits scaling statistics and categories per market. Inputs default to the property's structural attributes."""

    numericCols = _make_param(
        "numericCols",
        TypeConverters.toListString,
        "numbers to standardise, a null as 0",
    )
    flagCols = _make_param(
        "flagCols", TypeConverters.toListString, "booleans to pass on as 0 or 1"
    )
    categoricalCols = _make_param(
        "categoricalCols",
        TypeConverters.toListString,
        "columns that get an indicator per value",
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(
            numericCols=STRUCTURE.numeric,
            flagCols=STRUCTURE.flags,
            categoricalCols=STRUCTURE.categorical,
        )
        self._setDefault(outputCol="features")._set(**params)

    def _fit(self, dataset: DataFrame) -> "InputPreparerModel":
        columns = (
            tuple(self.getOrDefault(name))
            for name in ("numericCols", "flagCols", "categoricalCols")
        )
        return self._copyValues(
            InputPreparerModel(Preprocessor.fit(dataset, InputColumns(*columns)))
        )


class InputPreparerModel(_FittedModel, HasOutputCol):
    """Adds the features as a sparse vector for built-in stages and as `COMPACT_VECTOR_COLUMNS` for this module's."""

    def __init__(self, preparation: Preprocessor | None = None) -> None:
        super().__init__()
        self.preparation = preparation

    def save_tables(self, spark: SparkSession, folder: str) -> dict:
        """Write the scaling statistics and categories."""
        self.preparation.save(folder)
        return {}

    def load_tables(self, spark: SparkSession, folder: str) -> Self:
        """Load the scaling statistics and categories."""
        self.preparation = Preprocessor.load(spark, folder)
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        compact_df = self.preparation.assemble(dataset).select(
            *dataset.columns, *COMPACT_VECTOR_COLUMNS
        )
        annotated_df = compact_df.withMetadata(
            "narrow", {"standardized": len(self.preparation.inputs.numeric)}
        )
        return annotated_df.withColumn(self.getOutputCol(), sparse_vector())


class _PriceEstimator(
    Estimator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits one model per market on the output of `InputPreparerModel`, processing markets in groups of bounded size."""

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(labelCol="preco", **self._defaults())._set(**params)

    @abstractmethod
    def _defaults(self) -> dict:
        """Return the default values of the subclass's Params."""

    @abstractmethod
    def _fit_markets(self, df: DataFrame) -> tuple[Regressor, DataFrame | None]:
        """Fit one group of markets and return the regressor with an optional training report."""

    def _own_columns(self) -> dict[str, str]:
        """Return SQL expressions, keyed by alias, for the columns needed besides the market, features and label."""
        return {}

    def _fit(self, dataset: DataFrame) -> "PriceRegressionModel":
        spark = dataset.sparkSession
        label_expr = f"double({quoted(self.getLabelCol())})"
        train_df = materialize(
            dataset.select(
                "transacao",
                *COMPACT_VECTOR_COLUMNS,
                *to_named_columns(preco=label_expr, **self._own_columns()),
            )
        )
        widths_df, loaders, reports = (
            materialize(
                train_df.groupBy("transacao").agg(
                    *to_named_columns(width="max(size(narrow))")
                )
            ),
            [],
            [],
        )
        for condition, is_last in group_markets(widths_df):
            regressor, report = self._fit_markets(
                with_features(train_df.where(condition))
            )
            reports += [] if report is None else [report]
            if not is_last:
                regressor.save(spark, spill_dir := resolve_output_dir(spark, None))
                loaders.append(partial(type(regressor).load, spark, spill_dir))
        [report] = (
            materialize_and_union(([df], df is reports[-1]) for df in reports)
            if reports
            else [None]
        )
        return self._copyValues(
            PriceRegressionModel([*loaders, lambda: regressor], report)
        )


class RidgeRegressor(_PriceEstimator):
    """Ridge regression supporting any number of categories. Reduces to ordinary least squares when `alpha` is 0."""

    alpha = _make_param(
        "alpha",
        TypeConverters.toFloat,
        "the factor of the squared weights beside the squared errors",
    )
    logPrice = _make_param(
        "logPrice", TypeConverters.toBoolean, "whether to fit the label's logarithm"
    )

    def _defaults(self) -> dict:
        return {"alpha": 1.0, "logPrice": False}

    def _fit_markets(self, df: DataFrame) -> tuple[Regressor, None]:
        return (
            Linear(self.getOrDefault("alpha"), self.getOrDefault("logPrice")).fit(df),
            None,
        )


class RidgeSearch(_PriceEstimator):
    """Ridge regression with the penalty selected per market by cross-validation.

    The fitted model's `report` ranks the penalties. Markets with rows in fewer than two folds get no model.
    """

    alphas = _make_param("alphas", TypeConverters.toListFloat, "the penalties to try")
    logPrice = RidgeRegressor.logPrice
    scorer = _make_param(
        "scorer",
        lambda scorer: (
            scorer if isinstance(scorer, dict) else asdict(resolve_scorer(scorer))
        ),
        "a Scorer, its name, or an aggregate loss of preco (the label) and prediction",
    )
    foldCol = _make_param(
        "foldCol",
        TypeConverters.toString,
        "the rows' folds; if empty, they are drawn by keyCol",
    )
    numFolds = _PriceLevelParams.numFolds
    keyCol = _PriceLevelParams.keyCol

    def _defaults(self) -> dict:
        fold_defaults = {"foldCol": "", "numFolds": FOLDS, "keyCol": "url"}
        return {
            "alphas": RIDGE_ALPHAS,
            "logPrice": False,
            "scorer": "mae",
            **fold_defaults,
        }

    def _own_columns(self) -> dict[str, str]:
        # Use a different seed from the holdout split, whose training rows would otherwise leave one fold empty.
        hash_expr = deterministic_hash(
            quoted(self.getOrDefault("keyCol")), SPLIT_SEED + 1
        )
        fold_expr = f"{hash_expr} % {self.getOrDefault('numFolds')}"
        return {
            "fold": (
                f"bigint({quoted(fold_col)})"
                if (fold_col := self.getOrDefault("foldCol"))
                else fold_expr
            )
        }

    def _fit_markets(self, df: DataFrame) -> tuple[Regressor, DataFrame]:
        alphas, scorer, log_price = map(
            self.getOrDefault, ("alphas", "scorer", "logPrice")
        )
        search = search_ridge(
            df,
            df.schema["narrow"].metadata["standardized"],
            alphas,
            Scorer(**scorer),
            log_price,
        )
        return search.winners["ridge"], search.ranking


class _SeededEstimator(_PriceEstimator):
    """Exposes the hyperparameters of `LEARNER` as Params. Rows are sorted by key so seeded fits are reproducible."""

    LEARNER: ClassVar[type[Learner]]
    keyCol = _PriceLevelParams.keyCol

    @classmethod
    def like(cls, learner: Learner) -> Self:
        """Create a stage with the same hyperparameters as `learner`."""
        return cls(**_to_spark_params(learner))

    def _defaults(self) -> dict:
        return _to_spark_params(self.LEARNER()) | {"keyCol": "url"}

    def _own_columns(self) -> dict[str, str]:
        return {"url": quoted(self.getOrDefault("keyCol"))}

    def _learner(self) -> Learner:
        return self.LEARNER(
            **{
                field.name: self.getOrDefault(_to_camel_case(field.name))
                for field in fields(self.LEARNER)
            }
        )


class _TreeEstimator(_SeededEstimator):
    trees = _make_param("trees", TypeConverters.toInt, "the number of trees")
    maxDepth = _make_param(
        "maxDepth", TypeConverters.toInt, "the most splits on the way to a leaf"
    )
    minLeafRows = _make_param(
        "minLeafRows", TypeConverters.toInt, "the fewest rows in a leaf"
    )
    maxBins = _make_param(
        "maxBins", TypeConverters.toInt, "into how many ranges an input is cut"
    )
    seed = _make_param(
        "seed", TypeConverters.toInt, "the seed of the samples of rows and inputs"
    )

    def _fit_markets(self, df: DataFrame) -> tuple[Regressor, None]:
        return self._learner().fit(df), None


class ForestRegressor(_TreeEstimator):
    """Random forest regressor backed by `Forest`."""

    LEARNER = Forest
    inputShare = _make_param(
        "inputShare",
        TypeConverters.toFloat,
        "the share of the inputs that a split chooses among",
    )


class BoostingRegressor(_TreeEstimator):
    """Gradient-boosted tree regressor backed by `Boosting`."""

    LEARNER = Boosting
    learningRate = _make_param(
        "learningRate",
        TypeConverters.toFloat,
        "how much each tree after the first counts",
    )
    rowShare = _make_param(
        "rowShare",
        TypeConverters.toFloat,
        "the share of the rows that a tree is grown on",
    )


class NetworkRegressor(_SeededEstimator):
    """Dense neural network regressor backed by `Neural`. The fitted model's `report` holds the learning curves."""

    LEARNER = Neural
    lr = _make_param("lr", TypeConverters.toFloat, "the learning rate before it decays")
    hiddenLayers = _make_param(
        "hiddenLayers", TypeConverters.toInt, "the number of hidden layers"
    )
    neurons = _make_param(
        "neurons", TypeConverters.toInt, "the units of each hidden layer"
    )
    activation = _make_param(
        "activation", TypeConverters.toString, "relu, tanh or sigmoid"
    )
    dropout = _make_param(
        "dropout",
        TypeConverters.toFloat,
        "the share of units dropped after each later hidden layer",
    )
    penalty = _make_param(
        "penalty", TypeConverters.toFloat, "the factor of the squared hidden weights"
    )
    optimizer = _make_param("optimizer", TypeConverters.toString, "adam or sgd")
    epochs = _make_param("epochs", TypeConverters.toInt, "the passes over the rows")
    batchSize = _make_param("batchSize", TypeConverters.toInt, "the rows of one step")
    seed = _make_param(
        "seed",
        TypeConverters.toInt,
        "the seed of the first weights, the order of the rows and the dropout",
    )

    def _fit_markets(self, df: DataFrame) -> tuple[Regressor, DataFrame]:
        learner = self._learner()
        results = train_networks(df, [learner])[learner]
        networks = NetworkModels(
            {market: result.network for market, result in results.items()}
        )
        return networks, learning_curves(df.sparkSession, learner, results)


class PriceRegressionModel(_FittedModel, HasPredictionCol):
    """Predicts prices with each market's model. Each callable in `groups` lazily loads one market group's models."""

    def __init__(
        self,
        groups: Sequence[Callable[[], Regressor]] = (),
        report: DataFrame | None = None,
    ) -> None:
        super().__init__()
        self.groups, self.report = groups, report

    def in_groups(self, func: Callable[[Regressor], DataFrame]) -> DataFrame:
        """Apply `func` to each group's regressor and union the results, loading one group into memory at a time."""
        return materialize_and_union(
            ([func(loader())], loader is self.groups[-1]) for loader in self.groups
        )[0]

    def save_tables(self, spark: SparkSession, folder: str) -> dict:
        """Write each group's models and the report, if any."""
        for index, loader in enumerate(self.groups):
            (regressor := loader()).save(spark, f"{folder}/group-{index}")
        if self.report is not None:
            write_table(self.report, folder, "report")
        return {
            "kind": regressor.TABLE,
            "groups": len(self.groups),
            "has_report": self.report is not None,
        }

    def load_tables(
        self, spark: SparkSession, folder: str, kind: str, groups: int, has_report: bool
    ) -> Self:
        """Create a lazy loader for each group's models and read the report, if any."""
        self.groups = [
            partial(REGRESSOR_TYPES[kind].load, spark, f"{folder}/group-{index}")
            for index in range(groups)
        ]
        self.report = (
            spark.read.parquet(table_path(folder, "report")) if has_report else None
        )
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = with_features(
            dataset.selectExpr(
                "transacao", *COMPACT_VECTOR_COLUMNS, "struct(*) AS _listing"
            )
        )

        def predict_group(regressor: Regressor) -> DataFrame:
            predictions_df = (
                regressor.predict(features_df)
                if regressor.markets
                else with_columns(features_df.where("false"), prediction="0D")
            )
            return predictions_df.selectExpr(
                "_listing.*", f"prediction AS {quoted(self.getPredictionCol())}"
            )

        return self.in_groups(predict_group)


def _to_spark_params(learner: Learner) -> dict:
    return {_to_camel_case(name): value for name, value in asdict(learner).items()}


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(map(str.title, rest))
