"""Exact quantiles for groups of any size.

Spark's `percentile` is exact but holds every distinct value of a group in one task, so group
cardinality is estimated first. For high-cardinality groups, histograms iteratively narrow the range
containing each target rank, and the group's values are clamped to that range. Clamping preserves
order, and therefore the quantile, while bounding the number of distinct values `percentile` holds.
"""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
)
from morada.operators.joins import join_summary
from morada.session import materialize

MAX_DISTINCT_VALUES = 50_000
HISTOGRAM_BINS = 4096

_DISTINCT_VALUES = "approx_count_distinct({}, 0.1)"


class Quantile(NamedTuple):
    """A quantile definition: the linearly interpolated value at index `probability * (n - 1)` of the sorted column."""

    column: str
    probability: float


def median(column: str) -> Quantile:
    """Return the quantile definition for the median of a column."""
    return Quantile(column, 0.5)


def has_large_groups(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> bool:
    """Return whether any group's estimated cardinality exceeds `MAX_DISTINCT_VALUES` in any of the columns."""
    return not _find_large_groups(df, keys, columns).isEmpty()


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    narrow: bool | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Compute the named quantiles per group, ignoring nulls, plus any extra aggregates.

    The input must not contain NaN. It is scanned at least twice, so materialize it first if it is expensive
    to compute. If the result of `has_large_groups` is already known, pass it as `narrow` to save a scan.
    """
    value_exprs = {name: quantile.column for name, quantile in quantiles.items()}
    columns = sorted(set(value_exprs.values()))
    if has_large_groups(df, keys, columns) if narrow is None else narrow:
        large_groups_df = _find_large_groups(df, keys, columns)
        df = with_columns(df, _group=f"struct({comma_separated(keys)})")
        df = join_summary(
            df,
            _compute_clamp_ranges(df, large_groups_df, quantiles),
            ["_group"],
            list(value_exprs.values()),
        )
        value_exprs = {
            name: f"nvl2({column}, least(greatest({column}, _ranges['{name}'].low), _ranges['{name}'].high), NULL)"
            for name, column in value_exprs.items()
        }
    quantile_aggs = {
        name: f"percentile({value_exprs[name]}, {literal(q.probability)})"
        for name, q in quantiles.items()
    }
    return df.groupBy(*keys).agg(*to_named_columns(**extra_aggs, **quantile_aggs))


def _find_large_groups(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the high-cardinality groups with each column's count, min, max and approximate distinct count."""
    stats_aggs = {column: f"""struct(
            count({column}) AS rows, double(min({column})) AS low, double(max({column})) AS high,
            {_DISTINCT_VALUES.format(column)} AS variety)""" for column in columns}
    stats_df = df.groupBy(*keys).agg(*to_named_columns(**stats_aggs))
    is_high_cardinality = " OR ".join(
        f"{column}.variety > {MAX_DISTINCT_VALUES}" for column in columns
    )
    return stats_df.where(is_high_cardinality).selectExpr(
        f"struct({comma_separated(keys)}) AS _group", *columns
    )


def _compute_clamp_ranges(
    df: DataFrame, large_groups_df: DataFrame, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """For each large group, map each quantile name to a narrow value range containing its floor and ceiling ranks."""
    initial_range_exprs = [
        f"""struct(
            '{name}' AS name, '{column}' AS source, '{side}' AS side,
            {side}({literal(probability)} * ({column}.rows - 1)) AS rank,
            {column}.low AS low, {column}.high AS high, {column}.variety AS variety)"""
        for name, (column, probability) in quantiles.items()
        for side in ("floor", "ceil")
    ]
    ranges = materialize(
        large_groups_df.selectExpr(
            "_group", f"inline(array({comma_separated(initial_range_exprs)}))"
        )
    )
    map_args = comma_separated(
        f"'{column}', double({column})"
        for column in sorted({q.column for q in quantiles.values()})
    )
    values = df.selectExpr("_group", f"explode(map({map_args})) AS (source, value)")
    is_high_cardinality = f"variety > {MAX_DISTINCT_VALUES}"
    while not ranges.where(is_high_cardinality).isEmpty():
        narrowed_df = _narrow_ranges(values, ranges.where(is_high_cardinality))
        ranges = materialize(
            ranges.where(f"NOT {is_high_cardinality}").unionByName(narrowed_df)
        )
    merged_ranges_df = ranges.groupBy("_group", "name").agg(
        *to_named_columns(span="struct(min(low) AS low, max(high) AS high)")
    )
    return merged_ranges_df.groupBy("_group").agg(
        *to_named_columns(_ranges="map_from_entries(collect_list(struct(name, span)))")
    )


def _narrow_ranges(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Narrow each range to the histogram bin containing its target rank, and make the rank relative to that bin."""
    in_range_df = join_summary(
        values, ranges, ["_group", "source"], ["value"], "inner"
    ).where("value BETWEEN low AND high")
    range_keys = ["_group", "name", "source", "side", "rank"]
    normalized_value = f"try_divide({_histogram_scale('value')} - {_histogram_scale('low')}, {_histogram_scale('high')} - {_histogram_scale('low')})"
    bins_df = in_range_df.groupBy(
        *range_keys,
        *to_named_columns(bin=f"floor({HISTOGRAM_BINS} * {normalized_value})"),
    ).agg(
        *to_named_columns(
            rows="count(*)",
            low="min(value)",
            high="max(value)",
            variety=_DISTINCT_VALUES.format("value"),
        )
    )
    bins_df = with_columns(
        bins_df,
        below=f"sum(rows) OVER (PARTITION BY {comma_separated(range_keys)} ORDER BY bin) - rows",
    )
    target_bins_df = bins_df.where("rank >= below AND rank < below + rows")
    return with_columns(target_bins_df, rank="rank - below").select(*ranges.columns)


def _histogram_scale(value: str) -> str:
    """Apply a log scale when the range spans orders of magnitude, so extreme values cannot push the rest into one bin."""
    finite_value = f"least(greatest({value}, {literal(-sys.float_info.max)}), {literal(sys.float_info.max)})"
    spans_magnitudes = "high - low > 1 + least(abs(low), abs(high)) OR low = -high"
    return f"if({spans_magnitudes}, sign({finite_value}) * log1p(abs({finite_value})), {value})"
