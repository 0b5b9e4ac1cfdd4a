"""Persistence and inference for a fitted regressor bundled with its preprocessor."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns
from morada.models.base import Learner, Regressor
from morada.models.dataset import Dataset
from morada.models.embedding import EmbeddingModels
from morada.models.features import Preprocessor
from morada.models.linear import Linear, LinearModels
from morada.models.networks import NetworkModels
from morada.models.neural import Neural
from morada.models.trees import Boosting, Forest, TreeModels
from morada.session import run_concurrently
from morada.sources.folders import list_child_names
from morada.sources.tables import materialize_and_union
from morada.sources.versions import (
    find_current_version,
    next_version_path,
    publish_version,
    read_version_metadata,
    list_version_folders,
)

MODEL_FAMILIES: dict[str, Learner] = {
    "linear": Linear(),
    "ridge": Linear(alpha=1.0),
    "forest": Forest(),
    "boosted": Boosting(),
    "network": Neural(),
}

_METADATA_SCHEMA = "kind string, groups int"
REGRESSOR_TYPES = {
    regressor_cls.TABLE: regressor_cls
    for regressor_cls in (LinearModels, TreeModels, NetworkModels, EmbeddingModels)
}


@dataclass(frozen=True)
class PriceModel:
    """A preprocessor and regressor that predict prices from listing columns, per market.

    Only the first market group is held in memory. Any remaining `groups` are loaded on demand from the saved `version`.
    """

    preparation: Preprocessor
    regressor: Regressor
    version: str | None = None
    groups: int = 1

    def predict(self, listings_df: DataFrame) -> DataFrame:
        """Add `prediction` to listings that have the model's input columns, dropping markets without a model."""

        def predict_group(group_index: int) -> DataFrame:
            model = (
                self._load_group(listings_df.sparkSession, self.version, group_index)
                if group_index
                else self
            )
            if not model.regressor.markets:
                return with_columns(listings_df.where("false"), prediction="0D")
            return model.regressor.predict(
                model.preparation.assemble(listings_df)
            ).select(*listings_df.columns, "prediction")

        return materialize_and_union(
            ([predict_group(index)], index == self.groups - 1)
            for index in range(self.groups)
        )[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest complete model version written by `save_models`."""
        if version_path := find_current_version(spark, folder):
            return cls._load_group(spark, version_path, 0)
        raise FileNotFoundError(f"{folder} holds no complete price model")

    @classmethod
    def _load_group(
        cls, spark: SparkSession, version_path: str, group_index: int
    ) -> Self:
        (kind, num_groups), group_path = (
            read_version_metadata(spark, version_path, _METADATA_SCHEMA),
            f"{version_path}/group-{group_index}",
        )
        return cls(
            Preprocessor.load(spark, group_path),
            REGRESSOR_TYPES[kind].load(spark, group_path),
            version_path,
            num_groups,
        )


def save_models(
    folder: str, dataset: Dataset, regressors: Mapping[str, Regressor]
) -> None:
    """Save each regressor with the dataset's preprocessor as a price model under `<folder>/models/<name>`.

    The first market group creates a new version, and the last group publishes it.
    """
    spark = dataset.rows.sparkSession

    def save_model(name: str) -> None:
        model_path = f"{folder}/models/{name}"
        regressor = regressors[name]
        version_path = (
            list_version_folders(spark, model_path)[0]
            if dataset.group
            else next_version_path(spark, model_path)
        )
        group_path = f"{version_path}/group-{dataset.group}"
        run_concurrently(
            spark,
            [
                partial(dataset.preparation.save, group_path),
                partial(regressor.save, spark, group_path),
            ],
        )
        if dataset.is_last:
            publish_version(
                spark,
                version_path,
                {"kind": regressor.TABLE, "groups": dataset.group + 1},
                _METADATA_SCHEMA,
            )

    run_concurrently(spark, (partial(save_model, name) for name in regressors))


def list_saved_models(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the price models under `<folder>/models` that have a published version."""
    names = list_child_names(spark, f"{folder}/models")
    return [
        name for name in names if find_current_version(spark, f"{folder}/models/{name}")
    ]


def get_pending_families(spark: SparkSession, folder: str) -> dict[str, Learner]:
    """Return the model families whose save was interrupted, or all families if `folder` has no complete model."""
    started = list_child_names(spark, f"{folder}/models")
    saved = list_saved_models(spark, folder)
    pending = set(started) - set(saved) if saved else MODEL_FAMILIES
    return {
        name: learner for name, learner in MODEL_FAMILIES.items() if name in pending
    }


def label_coefficients(preprocessor: Preprocessor, weights_df: DataFrame) -> DataFrame:
    """Return linear model coefficients as `transacao`, `term` and `weight`, where `term` is a feature or `intercept`."""
    terms_df = weights_df.join(preprocessor.layout(), ["transacao", "position"], "left")
    return terms_df.selectExpr(
        "transacao", "coalesce(feature, 'intercept') AS term", "weight"
    )
