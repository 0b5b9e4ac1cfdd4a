"""IQR outlier detection per market: values below Q1 - k * (Q3 - Q1) or above Q3 + k * (Q3 - Q1) are outliers."""

from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from morada.functions.numbers import is_positive
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
)
from morada.operators.joins import join_summary
from morada.operators.latest import keep_latest
from morada.operators.quantiles import Quantile, exact_quantiles, has_large_groups
from morada.session import materialize

MARKET_KEYS = ("transacao",)
OUTLIER_COLUMNS = ("preco", "area")
IQR_MULTIPLIER = 1.5


class TrimResult(NamedTuple):
    """The listings remaining after outlier removal, and a history with one row per market and iteration."""

    survivors: DataFrame
    history: DataFrame


def fence_column_names(columns: Sequence[str] = OUTLIER_COLUMNS) -> list[str]:
    """Return the lower and upper fence column names for the given columns."""
    return [f"{column}_{side}" for column in columns for side in ("low", "high")]


def within_fences(columns: Sequence[str] = OUTLIER_COLUMNS) -> str:
    """Build a SQL predicate that is true when every column is within its fences (inclusive)."""
    return (
        "(" + " AND ".join(f"{c} >= {c}_low AND {c} <= {c}_high" for c in columns) + ")"
    )


def compute_iqr_fences(
    listings: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    by: Sequence[str] = MARKET_KEYS,
    k: float = IQR_MULTIPLIER,
    narrow: bool | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Compute `<column>_low` and `<column>_high` per group from exact quartiles, plus any extra aggregates."""
    quartiles = {
        f"{column}_q{n}": Quantile(column, n / 4) for column in columns for n in (1, 3)
    }
    fence_exprs = [
        fence
        for column in columns
        for fence in _fence_expressions(f"{column}_q1", f"{column}_q3", k)
    ]
    quartiles_df = exact_quantiles(listings, by, quartiles, narrow, **extra_aggs)
    return with_columns(
        quartiles_df, **dict(zip(fence_column_names(columns), fence_exprs, strict=True))
    ).drop(*quartiles)


def flag_outliers(
    listings: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    by: Sequence[str] = MARKET_KEYS,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add the fences, a `<column>_outlier` flag per column, and a `kept` flag for rows with no outliers."""
    joined_df = join_summary(
        listings, compute_iqr_fences(listings, columns, by, k), by, columns
    )
    flag_exprs = {
        f"{column}_outlier": f"NOT {within_fences([column])}" for column in columns
    }
    return with_columns(joined_df, **flag_exprs, kept=within_fences(columns))


def trim_until_stable(
    listings: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    by: Sequence[str] = MARKET_KEYS,
    k: float = IQR_MULTIPLIER,
) -> TrimResult:
    """Iteratively remove outliers from each group until an iteration removes no rows or the group is empty.

    A row is retained if and only if it is within the tightest fences so far. Only those bounds carry
    over between iterations, so the listings are never rewritten and the query plan does not grow.
    """
    bound_columns = [f"{name}est" for name in fence_column_names(columns)]
    within_bounds = " AND ".join(
        f"{c} >= {c}_lowest AND {c} <= {c}_highest" for c in columns
    )
    bound_exprs = {f"{c}_lowest": f"greatest({c}_min, {c}_low)" for c in columns}
    bound_exprs |= {f"{c}_highest": f"least({c}_max, {c}_high)" for c in columns}
    min_max_aggs = {
        f"{column}_{agg}": f"{agg}({column})"
        for column in columns
        for agg in ("min", "max")
    }
    has_outliers = " OR ".join(
        f"{c}_min < {c}_low OR {c}_max > {c}_high" for c in columns
    )

    def filter_within_bounds(bounds_df: DataFrame) -> DataFrame:
        joined_df = join_summary(
            listings, bounds_df.select(*by, *bound_columns), by, columns, "inner"
        )
        return joined_df.where(within_bounds).select(*listings.columns)

    remaining_df = listings
    round_stats = []
    narrow = True
    for round_no in count(1):
        narrow = narrow and has_large_groups(remaining_df, by, columns)
        fences_df = compute_iqr_fences(
            remaining_df, columns, by, k, narrow, rows_in="count(*)", **min_max_aggs
        )
        round_stats.append(
            materialize(
                with_columns(
                    fences_df,
                    round_no=literal(round_no),
                    unstable=has_outliers,
                    **bound_exprs,
                )
            )
        )
        if round_stats[-1].where("unstable").isEmpty():
            break
        remaining_df = filter_within_bounds(round_stats[-1].where("unstable"))

    history_df = reduce(DataFrame.unionByName, round_stats)
    rows_out = f"lead(rows_in, 1, 0) OVER (PARTITION BY {comma_separated(by)} ORDER BY round_no)"
    report_df = history_df.selectExpr(
        *by,
        "round_no",
        "rows_in",
        f"if(unstable, rows_in - {rows_out}, 0) AS removed",
        *fence_column_names(columns),
    )
    return TrimResult(
        filter_within_bounds(keep_latest(history_df, by, ["round_no"])), report_df
    )


def approximate_fences(
    listings: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = MARKET_KEYS,
    k: float = IQR_MULTIPLIER,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quartiles and fences of the positive values per group and column, using fixed-size sketches.

    The relative rank error is at most 1 / `accuracy`. The count of outliers beyond the estimated
    fences is exact.
    """
    map_args = comma_separated(f"'{column}', double({column})" for column in columns)
    values_df = listings.selectExpr(
        *by, f"explode(map({map_args})) AS (column_name, value)"
    ).where(is_positive("value"))
    group_keys = [*by, "column_name"]
    quartiles_df = values_df.groupBy(*group_keys).agg(
        *to_named_columns(
            q=f"percentile_approx(value, array(0.25, 0.5, 0.75), {accuracy})"
        )
    )
    low, high = _fence_expressions("q[0]", "q[2]", k)
    fences_df = with_columns(
        quartiles_df,
        q1="q[0]",
        median="q[1]",
        q3="q[2]",
        low_fence=low,
        high_fence=high,
    ).drop("q")
    grouped = join_summary(values_df, fences_df, group_keys, ["value"]).groupBy(
        *fences_df.columns
    )
    counts_df = grouped.agg(
        *to_named_columns(
            n="count(*)", outliers="count_if(value < low_fence OR value > high_fence)"
        )
    )
    return counts_df.select(
        *group_keys, "n", "q1", "median", "q3", "low_fence", "high_fence", "outliers"
    )


def _fence_expressions(q1: str, q3: str, k: float) -> tuple[str, str]:
    margin = f"{literal(k)} * ({q3} - {q1})"
    return f"{q1} - {margin}", f"{q3} + {margin}"
