"""Feature preprocessing: standardised numeric inputs, flags and one-hot categories, fitted per market on training data.

Categories are stored in a DataFrame, so their cardinality is unbounded. An input with more than `NARROW_CATEGORIES`
categories in a market is "wide" in that market. Its one-hot features come last in the vector and are stored
sparsely, as the index of the active feature.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from morada.functions.metrics import mean_and_scale
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    literal_array,
    to_named_columns,
)
from morada.models.base import MARKETS_PER_GROUP
from morada.models.vectors import COMPACT_VECTOR_COLUMNS, with_features
from morada.operators.enrichment import COUNT_COLUMNS, DISTANCE_COLUMNS
from morada.operators.joins import MAX_BROADCAST_ROWS, attach
from morada.operators.sequences import OrderedGroups
from morada.session import split_key_ranges, run_concurrently, materialize
from morada.sources.tables import table_path, write_table

NARROW_CATEGORIES = 64
# A linear fit's memory is quadratic in a market's number of narrow features, so this limits the size of a market group.
CROSS_PRODUCTS_PER_GROUP = 1_000_000

_DICTIONARY = "transacao string, input int, category string, position bigint"


@dataclass(frozen=True)
class InputColumns:
    """A model's input columns, grouped by feature type."""

    numeric: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All input column names: numeric, then flags, then categorical."""
        return self.numeric + self.flags + self.categorical

    def __add__(self, other: Self) -> Self:
        return InputColumns(
            self.numeric + other.numeric,
            self.flags + other.flags,
            self.categorical + other.categorical,
        )


STRUCTURE = InputColumns(
    numeric=("area", "andar", "quartos", "suites", "banheiros", "vagas_de_carro"),
    flags=(
        "mobiliado",
        "piscina",
        "condominio",
        "elevador",
        "jardim",
        "quadra_esportiva",
        "academia",
    ),
    categorical=("tipo",),
)
LOCATION = InputColumns(
    numeric=(*COUNT_COLUMNS, *(f"log_{name}" for name in DISTANCE_COLUMNS)),
    flags=("in_favela",),
)


def add_log_distances(enriched_df: DataFrame) -> DataFrame:
    """Add the log-distance columns used by `LOCATION`. The log models the diminishing effect of extra distance."""
    return with_columns(
        enriched_df, **{f"log_{name}": f"log1p({name})" for name in DISTANCE_COLUMNS}
    )


def group_markets(narrow_widths_df: DataFrame) -> Iterator[tuple[str, bool]]:
    """Split markets into groups whose models fit in memory, based on each market's number of narrow features.

    Yields a SQL predicate for each group and a flag indicating whether it is the last group.
    """
    sizes_df = narrow_widths_df.toDF("transacao", "width").selectExpr(
        "transacao", "pow(width + 1, 2)"
    )
    for first, last, is_last in split_key_ranges(
        sizes_df, MARKETS_PER_GROUP, CROSS_PRODUCTS_PER_GROUP
    ):
        yield f"transacao BETWEEN {literal(first)} AND {literal(last)}", is_last


@dataclass(frozen=True)
class Preprocessor:
    """A fitted feature preprocessor. Applying it drops listings from markets not seen during fitting.

    `table` has one row per market, with the `means` and `scales` of the numeric inputs and the cardinalities
    (`sizes`) of the categorical ones. `dictionary` has one row per market, categorical `input` and `category`, with
    its `position` within that input in code-point order. `values` is an upper bound on the number of statistics
    and categories in both tables, used to decide whether to broadcast them.
    """

    inputs: InputColumns
    table: DataFrame
    dictionary: DataFrame
    values: int

    @classmethod
    def fit(cls, train_df: DataFrame, inputs: InputColumns = STRUCTURE) -> Self:
        """Fit the scaling statistics and category dictionary. Numeric nulls count as 0 at fit and transform time."""
        moments = [mean_and_scale(_null_to_zero(column)) for column in inputs.numeric]
        means, scales = (
            _typed_array([pair[i] for pair in moments], "DOUBLE") for i in (0, 1)
        )
        categories_expr = _typed_array(
            [f"string({column})" for column in inputs.categorical], "STRING"
        )
        categories_df = (
            train_df.selectExpr(
                "transacao", f"posexplode({categories_expr}) AS (input, category)"
            )
            .dropna()
            .distinct()
        )
        stats_df = train_df.groupBy("transacao").agg(
            *to_named_columns(means=means, scales=scales)
        )
        stats_df, categories_df = run_concurrently(
            train_df.sparkSession,
            [partial(materialize, stats_df), partial(materialize, categories_df)],
        )

        sizes = _typed_array(
            [f"count_if(input = {i})" for i in range(len(inputs.categorical))], "INT"
        )
        by_market = stats_df.unionByName(
            categories_df, allowMissingColumns=True
        ).groupBy("transacao")
        table = materialize(
            by_market.agg(
                *to_named_columns(means="max(means)", scales="max(scales)", sizes=sizes)
            )
        )
        num_values = _count_values(inputs, table)
        if num_values <= MAX_BROADCAST_ROWS:
            position_expr = "row_number() OVER (PARTITION BY transacao, input ORDER BY category) - 1L"
            return cls(
                inputs,
                table,
                with_columns(categories_df.coalesce(1), position=position_expr),
                num_values,
            )
        indexed_categories = OrderedGroups.of(
            categories_df, ["transacao", "input"], ["category"]
        ).with_position("position")
        return cls(inputs, table, materialize(indexed_categories.rows()), num_values)

    def groups(self) -> Iterator[tuple[str, bool, Self]]:
        """Yield (predicate, is_last, filtered preprocessor) for each group of markets whose models fit in memory."""
        for condition, is_last in group_markets(
            self._markets().select("transacao", "_narrow_width")
        ):
            group_preprocessor = replace(
                self,
                table=self.table.where(condition),
                dictionary=self.dictionary.where(condition),
            )
            yield condition, is_last, group_preprocessor

    def standardize(self, listings: DataFrame) -> DataFrame:
        """Replace each numeric input with its z-score within the market."""
        return with_columns(
            self._join(listings, self._markets()), **self._standardized()
        ).select(*listings.columns)

    def indicators(self, listings: DataFrame, row_id: str) -> DataFrame:
        """One-hot encode in long format: one row per listing, categorical input and known category, with a 0/1 `value`."""
        categories_expr = _typed_array(
            [f"string({column})" for column in self.inputs.categorical], "STRING"
        )
        exploded_df = listings.selectExpr(
            row_id, "transacao", f"posexplode({categories_expr}) AS (input, own)"
        )
        return self._join(
            exploded_df, self.dictionary, ["transacao", "input"]
        ).selectExpr(
            row_id,
            f"{literal_array(self.inputs.categorical)}[input] AS column_name",
            "position",
            "category",
            "bigint(category <=> own) AS value",
        )

    def assemble(self, listings: DataFrame) -> DataFrame:
        """Add the feature vector as `COMPACT_VECTOR_COLUMNS` and `features`. Null or unseen categories encode as zeros."""
        df = self._join(listings, self._markets())
        input_indices = range(len(self.inputs.categorical))
        for i, column in enumerate(self.inputs.categorical):
            lookup_df = self.dictionary.where(f"input = {i}")
            lookup_df = lookup_df.selectExpr(
                "transacao", "category AS _category", f"int(position) AS _position_{i}"
            )
            df = self._join(
                with_columns(df, _category=f"string({column})"),
                lookup_df,
                ["transacao", "_category"],
                "left",
            )

        scalars_expr = _typed_array(
            [*self._standardized().values(), *map(_null_to_zero, self.inputs.flags)],
            "DOUBLE",
        )
        one_hot_exprs = (
            _one_hot_narrow(f"_sizes[{i}]", f"_position_{i}") for i in input_indices
        )
        wide_exprs = (
            f"if(_sizes[{i}] > {NARROW_CATEGORIES}, array(_starts[{i}] + _position_{i}), array())"
            for i in input_indices
        )
        vector_parts = {
            "narrow": [scalars_expr, *one_hot_exprs],
            "wide": [_typed_array([], "INT"), *wide_exprs],
        }
        compact_df = with_columns(
            df,
            width="_width",
            **{
                name: f"concat({comma_separated(arrays)})"
                for name, arrays in vector_parts.items()
            },
        )
        return with_features(
            compact_df.select(*listings.columns, *COMPACT_VECTOR_COLUMNS)
        )

    def layout(self) -> DataFrame:
        """Return the `feature` name at each `position` of each market's vectors, such as `area` or `tipo=casa`."""
        scalar_names = _typed_array(
            list(map(literal, self.inputs.numeric + self.inputs.flags)), "STRING"
        )
        categorical_names = _typed_array(
            list(map(literal, self.inputs.categorical)), "STRING"
        )
        one_hot_df = self._join(self.dictionary, self._markets()).selectExpr(
            "transacao",
            "int(_starts[input] + position) AS position",
            f"{categorical_names}[input] || '=' || category AS feature",
        )
        return self.table.selectExpr(
            "transacao", f"posexplode({scalar_names}) AS (position, feature)"
        ).union(one_hot_df)

    def with_layout(self, rows: DataFrame) -> DataFrame:
        """Repeat each row for every `position` and `feature` of its market."""
        return self._join(rows, self.layout())

    def with_sources(self, rows: DataFrame) -> DataFrame:
        """Add `sources`, which maps each position in `features` to the index of its source column in `inputs.columns`."""
        num_scalars = len(self.inputs.numeric + self.inputs.flags)
        input_indices = range(len(self.inputs.categorical))
        source_index_exprs = (
            f"if(at - _starts[{i}] BETWEEN 0 AND _sizes[{i}] - 1, {num_scalars + i}, NULL)"
            for i in input_indices
        )
        sources_expr = f"transform(array_repeat(0, _width), (zero, at) -> coalesce({comma_separated([*source_index_exprs, 'at'])})) AS sources"
        return self._join(rows, self._markets().selectExpr("transacao", sources_expr))

    def feature_sources(self) -> dict[str, list[int]]:
        """Collect each market's `sources` to the driver. Intended for a single group of markets."""
        return dict(self.with_sources(self.table.select("transacao")).collect())

    def save(self, folder: str) -> None:
        """Write the `preparation` table (one row per market) and the `categories` table."""
        input_exprs = {
            kind: _typed_array(list(map(literal, names)), "STRING")
            for kind, names in asdict(self.inputs).items()
        }
        tables = {
            "preparation": with_columns(self.table, **input_exprs),
            "categories": self.dictionary,
        }
        run_concurrently(
            self.table.sparkSession,
            (partial(write_table, df, folder, name) for name, df in tables.items()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a preprocessor written by `save`."""
        table = spark.read.parquet(table_path(folder, "preparation"))
        inputs = InputColumns(
            *map(tuple, table.select("numeric", "flags", "categorical").first() or ())
        )
        dictionary = spark.read.schema(_DICTIONARY).parquet(
            table_path(folder, "categories")
        )
        table = table.select("transacao", "means", "scales", "sizes")
        return cls(inputs, table, dictionary, _count_values(inputs, table))

    def _standardized(self) -> dict[str, str]:
        return {
            column: f"({_null_to_zero(column)} - _means[{i}]) / _scales[{i}]"
            for i, column in enumerate(self.inputs.numeric)
        }

    def _markets(self) -> DataFrame:
        """Return `table` with internal column names, the narrow and total widths, and each categorical input's offset."""
        num_scalars = str(len(self.inputs.numeric + self.inputs.flags))
        input_indices = range(len(self.inputs.categorical))
        narrow_sizes = [
            f"if(sizes[{i}] > {NARROW_CATEGORIES}, 0, sizes[{i}])"
            for i in input_indices
        ]
        wide_sizes = [
            f"if(sizes[{i}] > {NARROW_CATEGORIES}, sizes[{i}], 0)"
            for i in input_indices
        ]

        def width_expr(*sizes: str) -> str:
            return " + ".join([num_scalars, *sizes])

        offsets = [
            f"if({wide_sizes[i]} > 0, {width_expr(*narrow_sizes, *wide_sizes[:i])}, {width_expr(*narrow_sizes[:i])})"
            for i in input_indices
        ]
        aliases = {f"_{name}": name for name in ("means", "scales", "sizes")}
        layout_exprs = {
            "_starts": _typed_array(offsets, "INT"),
            "_narrow_width": width_expr(*narrow_sizes),
            "_width": width_expr(*narrow_sizes, *wide_sizes),
        }
        return self.table.select(
            "transacao", *to_named_columns(**aliases, **layout_exprs)
        )

    def _join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: list[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        keys = keys or ["transacao"]
        if self.values <= MAX_BROADCAST_ROWS:
            return rows.join(broadcast(lookup_df), keys, how)
        # With one high-cardinality input, the market table and other lookups can still be small, so size each separately.
        return attach(
            rows,
            lookup_df,
            keys,
            [name for name, dtype in rows.dtypes if "map<" not in dtype],
            how,
        )


def _count_values(inputs: InputColumns, table: DataFrame) -> int:
    market_count_expr = (
        f"aggregate(sizes, {1 + len(inputs.columns)}L, (total, size) -> total + size)"
    )
    return (
        table.coalesce(1)
        .selectExpr(f"coalesce(sum({market_count_expr}), 0)")
        .first()[0]
    )


def _one_hot_narrow(size: str, position: str) -> str:
    """Build a one-hot array expression (all zeros for a null position). Avoids lambdas so Spark can use codegen."""
    return f"""CASE
        WHEN {size} > {NARROW_CATEGORIES} THEN array()
        WHEN {position} IS NULL THEN array_repeat(0D, {size})
        ELSE concat(array_repeat(0D, {position}), array(1D), array_repeat(0D, {size} - {position} - 1))
    END"""


def _typed_array(items: list[str], kind: str) -> str:
    return f"CAST(array({comma_separated(items)}) AS ARRAY<{kind}>)"


def _null_to_zero(column: str) -> str:
    return f"coalesce(double({column}), 0D)"
