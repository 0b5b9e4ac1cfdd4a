"""The modelling dataset: cleaned listings with a deterministic train/test split, folds and feature vectors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from morada.functions.sql import with_columns
from morada.models.features import STRUCTURE, InputColumns, Preprocessor
from morada.models.vectors import COMPACT_VECTOR_COLUMNS, with_features
from morada.session import materialize
from morada.sources.tables import materialize_and_union

SPLIT_SEED = 42
TEST_ONE_IN = 5
FOLDS = 5
VALIDATION_FOLD = 0


def deterministic_hash(key: str, seed: int = SPLIT_SEED) -> str:
    """Return a SQL expression for a seeded 32-bit hash of a string key, reproducible on any system with MD5."""
    return f"bigint(conv(left(md5(concat('{seed}:', {key})), 8), 16, 10))"


def assign_split(
    listings: DataFrame,
    key: str = "url",
    seed: int = SPLIT_SEED,
    test_one_in: int = TEST_ONE_IN,
    folds: int = FOLDS,
) -> DataFrame:
    """Add `split` (train or test) and, for training rows, `fold`.

    Both are derived from a hash of the key, so a listing's assignment is stable as the table grows or is repartitioned.
    """
    if folds < 2:
        raise ValueError(f"there must be at least two folds, but there are {folds}")
    hash_expr = deterministic_hash(key, seed)
    return with_columns(
        listings,
        split=f"if({hash_expr} % {test_one_in} = 0, 'test', 'train')",
        fold=f"if({hash_expr} % {test_one_in} = 0, NULL, {hash_expr} DIV {test_one_in} % {folds})",
    )


@dataclass(frozen=True)
class Dataset:
    """Materialized rows with feature vectors, and the preprocessor that built them, fitted on training rows only.

    For a subset yielded by `groups`, `group` is the index of its market group and `is_last` flags the final one.
    """

    preparation: Preprocessor
    rows: DataFrame
    group: int = 0
    is_last: bool = True

    @classmethod
    def of(cls, listings: DataFrame, inputs: InputColumns = STRUCTURE) -> Self:
        """Build a dataset from the output of `assign_split`. `listings` is scanned more than once."""
        preprocessor = Preprocessor.fit(listings.where("split = 'train'"), inputs)
        metadata_cols = [
            name
            for name in ("listing_id", "tipo", "bairro_id")
            if name in listings.columns
        ]
        assembled_df = preprocessor.assemble(listings).select(
            *metadata_cols,
            "url",
            "transacao",
            "split",
            "fold",
            "preco",
            *COMPACT_VECTOR_COLUMNS,
        )
        return cls(preprocessor, with_features(materialize(assembled_df)))

    def groups(self) -> Iterator[Self]:
        """Yield one subset per group of markets, or a single empty subset if there are no markets."""
        for group_idx, (condition, is_last, preprocessor) in enumerate(
            self.preparation.groups()
        ):
            yield Dataset(preprocessor, self.rows.where(condition), group_idx, is_last)

    def in_groups(self, func: Callable[[Self], DataFrame]) -> DataFrame:
        """Apply `func` to each market group and union the results, holding one group's models in memory at a time."""
        return materialize_and_union(
            ([func(subset)], subset.is_last) for subset in self.groups()
        )[0]

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.where("split = 'test'")

    @property
    def fitting(self) -> DataFrame:
        """The training rows outside the validation fold, used to fit candidate models."""
        return self.rows.where(f"fold != {VALIDATION_FOLD}")

    @property
    def validation(self) -> DataFrame:
        """The training rows in the validation fold, used to compare candidate models."""
        return self.rows.where(f"fold = {VALIDATION_FOLD}")
