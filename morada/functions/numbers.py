"""NaN-safe predicates on doubles. Spark orders NaN above every number, so a plain `x > 0` is true for NaN."""

INFINITY = "double('inf')"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite; null for null input."""
    return f"(abs({value}) < {INFINITY})"


def is_positive(value: str) -> str:
    """Check that a value is finite and greater than zero, in a form that supports Parquet predicate pushdown."""
    return f"({value} > 0 AND {value} < {INFINITY})"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Return the value if it is finite, otherwise `default`."""
    return f"if({is_finite(value)}, {value}, {default})"
