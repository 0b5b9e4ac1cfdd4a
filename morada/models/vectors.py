"""Feature vector representations: compact columns, dense arrays, Spark ML vectors and per-task NumPy matrices."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from morada.functions.sql import with_columns

# A vector has length `width` and starts with the dense values in `narrow`. The rest is one-hot encoded:
# `wide` holds the index of the 1 for each high-cardinality feature, or null if its category is unknown.
COMPACT_VECTOR_COLUMNS = ("narrow", "wide", "width")


def with_features(df: DataFrame) -> DataFrame:
    """Add the dense vector as the array column `features`. Spark computes it only for models that read it."""
    one_hot_expr = "double(array_contains(wide, i + size(narrow)) IS TRUE)"
    return with_columns(
        df,
        features=f"narrow || transform(array_repeat(0, width - size(narrow)), (zero, i) -> {one_hot_expr})",
    )


def sparse_vector() -> Column:
    """Build a sparse Spark ML vector column. Parsing JSON is the only way to do so without leaving the JVM."""
    nonzero_indices = (
        "array_compact(transform(narrow, (value, i) -> if(value != 0, i, NULL)))"
    )
    vector_struct = f"""struct(
        0Y AS type, width AS size, concat({nonzero_indices}, array_compact(wide)) AS indices,
        concat(filter(narrow, value -> value != 0), transform(array_compact(wide), at -> 1D)) AS values)"""
    return from_json(
        expr(f"to_json(struct({vector_struct} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def dot_product(left: str, right: str) -> str:
    """Return a SQL expression for the dot product of two equal-length arrays."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"


def split_batch(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Group a record batch by a few non-null key columns, yielding (key values, rows) pairs."""
    if not keys:
        yield (), batch
        return
    for value in batch[keys[0]].unique():
        for remaining_values, group in split_batch(
            batch.filter(pc.equal(batch[keys[0]], value)), keys[1:]
        ):
            yield (value.as_py(), *remaining_values), group


def split_table(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Apply `split_batch` to a collected Arrow table."""
    return (
        group
        for batch in table.combine_chunks().to_batches()
        if len(batch)
        for group in split_batch(batch, keys)
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
