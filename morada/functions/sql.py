"""Helpers for quoting identifiers, escaping literals and building columns from SQL expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Render a Python value as a SQL string, bigint, double or NULL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    return f"{value}L" if isinstance(value, int) else f"double('{float(value)!r}')"


def literal_array(values: Iterable[str | int | float]) -> str:
    """Render Python values as a SQL array literal."""
    return f"array({comma_separated(map(literal, values))})"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def null_if_empty(text: str) -> str:
    """Emulate `nullif(text, '')`, which Spark would move to a separate projection and inline into downstream filters."""
    return f"get(filter(array({text}), candidate -> candidate != ''), 0)"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `agg`, `groupBy` and `select`."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input DataFrame's columns."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_columns_no_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `with_columns`, for expensive expressions used in downstream filters or joins. The columns are appended last.

    Spark pushes a filter below a projection by inlining the expression into each of its predicates.
    It cannot do that across a generator, so a single-row `inline` acts as a pushdown barrier.
    """
    struct_fields = comma_separated(
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    )
    replaced_cols = [quoted(name) for name in expressions if name in df.columns]
    return df.selectExpr(
        f"* EXCEPT ({comma_separated(replaced_cols)})" if replaced_cols else "*",
        f"inline(array(struct({struct_fields})))",
    )
