"""Protocols and helpers shared by all model families."""

from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from morada.functions.sql import to_named_columns
from morada.session import collect_at_most

# Fitted models are held in memory, so `Dataset.in_groups` processes markets in batches of this size.
MARKETS_PER_GROUP = 16


class Regressor(Protocol):
    """Fitted models of one family, one per market, saved to the table named by `TABLE`."""

    TABLE: ClassVar[str]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `prediction` to rows with `transacao` and a feature vector. Markets without a model are dropped."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the models to `folder`."""


class Learner(Protocol):
    """A model family with its hyperparameters."""

    def fit(self, rows: DataFrame) -> Regressor:
        """Fit one model per market on rows with `transacao`, a unique `url`, a feature vector and `preco`."""


def summarise_markets(rows: DataFrame, /, **aggregates: str) -> list[Row]:
    """Collect one row of aggregates for each market in a group, sorted by market name."""
    summary_df = rows.groupBy("transacao").agg(*to_named_columns(**aggregates))
    return sorted(
        collect_at_most(summary_df, MARKETS_PER_GROUP, "markets"),
        key=lambda market: market.transacao,
    )
