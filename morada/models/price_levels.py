"""Hierarchical out-of-fold target encoding for high-cardinality categorical columns.

Trees and networks read every vector position, so thousands of one-hot features slow them down, and most are too rare
to learn from. Each category is instead encoded as a price level: its mean target, shrunk towards the level of its
parent category. The fewer listings a category has, the stronger the shrinkage (Micci-Barreca, 2001).

Listings are hashed into folds and encoded with statistics from the other folds, which prevents target leakage.
New listings follow the same rule, so encodings have the same quality at inference time as in training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from morada.functions.numbers import is_finite
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
    quoted,
)
from morada.models.dataset import FOLDS
from morada.operators.joins import attach
from morada.sources.tables import stage

LOG_PRICE_PER_M2 = "ln(try_divide(preco, area))"
SUMS_SCHEMA = "depth int, scope bigint, fold int, listings bigint, total double"


def level_of(column: str) -> str:
    """Return the name of the target-encoded output column for `column`."""
    return f"{column}_level"


@dataclass(frozen=True)
class PriceLevels:
    """Target encoder for a hierarchy of `columns` within each market, ordered coarsest first (e.g. town, street).

    `key` is hashed to assign a listing's fold. `smoothing` is the weight of the parent level, in number of listings.
    """

    columns: Sequence[str]
    key: str = "url"
    folds: int = FOLDS
    smoothing: float = 10.0

    def __post_init__(self) -> None:
        if self.folds < 2 or not self.smoothing > 0:
            raise ValueError("levels need at least two folds, and a smoothing above 0")

    def sum_up(self, train_df: DataFrame, target: str = LOG_PRICE_PER_M2) -> DataFrame:
        """Compute and stage the out-of-fold count (`listings`) and target sum (`total`) per category and fold.

        Categories are keyed by a hash (`scope`), so rows stay small regardless of name length. Listings without a
        finite target are ignored. Map-side partial aggregation keeps large categories from causing skew.
        """
        explode_expr = (
            f"posexplode(array({comma_separated(self._scopes())})) AS (depth, scope)"
        )
        exploded_df = train_df.selectExpr(
            f"double({target}) AS target", f"{self._fold()} AS own", explode_expr
        )
        out_of_fold_exprs = (
            f"struct({k} AS fold, count_if(own != {k}) AS listings, sum(if(own != {k}, target, 0D)) AS total)"
            for k in range(self.folds)
        )
        by_category = exploded_df.where(
            f"scope IS NOT NULL AND {is_finite('target')}"
        ).groupBy("depth", "scope")
        sums_df = by_category.agg(
            *to_named_columns(others=f"array({comma_separated(out_of_fold_exprs)})")
        )
        return stage(sums_df.selectExpr("depth", "scope", "inline(others)"))

    def encode(self, listings_df: DataFrame, sums_df: DataFrame) -> DataFrame:
        """Add or replace `<column>_level` for each column, using the statistics returned by `sum_up`.

        Null or unseen categories fall back to the parent level, and unseen markets to 0. No rows are dropped or duplicated.
        """
        output_cols = [level_of(column) for column in self.columns]
        passthrough_cols = comma_separated(
            quoted(name) for name in listings_df.columns if name not in output_cols
        )
        scopes_expr = f"array({comma_separated(self._scopes())})"
        levels_expr = "CAST(array() AS ARRAY<DOUBLE>)"
        encoded_df = listings_df.select(
            *to_named_columns(
                listing=f"struct({passthrough_cols})",
                key=quoted(self.key),
                fold=self._fold(),
                scopes=scopes_expr,
                levels=levels_expr,
            )
        )
        weight = literal(self.smoothing)
        smoothed_expr = f"(coalesce(total, 0D) + {weight} * element_at(levels, -1)) / (coalesce(listings, 0) + {weight})"
        for depth, level_expr in enumerate(
            [
                "coalesce(try_divide(total, listings), 0D)",
                *[smoothed_expr] * len(output_cols),
            ]
        ):
            depth_sums_df = sums_df.where(f"depth = {depth}")
            joined_df = attach(
                with_columns(encoded_df, scope=f"scopes[{depth}]"),
                depth_sums_df,
                ["scope", "fold"],
                ["key"],
                "left",
            )
            encoded_df = with_columns(
                joined_df, levels=f"levels || array({level_expr})"
            ).select(*encoded_df.columns)
        # Round to single precision so that floating-point summation order does not affect the models.
        rounded_exprs = {
            name: f"double(float(levels[{depth}]))"
            for depth, name in enumerate(output_cols, 1)
        }
        return encoded_df.select("listing.*", *to_named_columns(**rounded_exprs))

    def _fold(self) -> str:
        return f"int(pmod(xxhash64('levels', {quoted(self.key)}), {self.folds}))"

    def _scopes(self) -> list[str]:
        """Return hash expressions for the market and each category's full path, so same-named streets stay distinct."""
        path = [f"string({quoted(name)})" for name in ("transacao", *self.columns)]
        return [
            f"nvl2({leaf}, xxhash64(to_json(array({comma_separated(path[:n])}))), NULL)"
            for n, leaf in enumerate(path, 1)
        ]
