"""Deduplicate to the latest row per key. Rows are reduced map-side before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morada.functions.sql import comma_separated, to_named_columns, quoted


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row that sorts highest by the `order_by` expressions for each key. The ordering must have no ties."""
    # URLs share a common prefix. Sorting by hash first resolves most comparisons on the 8-byte sort prefix.
    partition_clause = f"xxhash64({comma_separated(keys)}), {comma_separated(keys)}"
    order_clause = comma_separated(f"{expression} DESC" for expression in order_by)
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_clause} ORDER BY {order_clause}) AS _recency",
    )
    return ranked.where("_recency = 1").drop("_recency")


def keep_latest_with_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like `keep_latest`, but append aggregates over all rows of each key, replacing any columns with the same names."""
    row_columns = comma_separated(
        quoted(name) for name in df.columns if name not in aggregates
    )
    latest_row = f"max_by(struct({row_columns}), struct({comma_separated(order_by)}))"
    return (
        df.groupBy(*keys)
        .agg(*to_named_columns(_row=latest_row, **aggregates))
        .select("_row.*", *aggregates)
    )
