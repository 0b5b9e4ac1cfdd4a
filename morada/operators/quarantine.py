"""Apply a Python function to every row, quarantining failed rows instead of failing the job."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from morada.operators.latest import keep_latest
from morada.operators.partitioning import ensure_min_partitions
from morada.session import materialize

# Limit the chunk size: inputs and results use several times more memory as Python objects than in Arrow.
PIECE_BYTES = 1 << 20


class QuarantineResult(NamedTuple):
    """Successful rows, and failed rows with their error message in `erro`."""

    results: DataFrame
    errors: DataFrame


def deduplicate_batch(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """Deduplicate an Arrow batch on a numeric key."""
    return batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])


def try_map_column(
    df: DataFrame,
    func: Callable,
    column: str,
    result_type: str,
    args: Sequence = (),
    copy_key: str | None = None,
) -> DataFrame:
    """Replace `column` with `result`, the output of `func(*args, value)`, and `failure`, the error message if any.

    Input values are sent to Python in Arrow batches and are not sent back. Select only the required
    columns first, since Spark cannot push column pruning or filters through this step. Supports streaming.
    If `copy_key` is set, each batch is deduplicated on it. Batches are processed in chunks of
    `PIECE_BYTES`, and each chunk is yielded before the next is converted to Python objects.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _pieces(
                deduplicate_batch(batch, copy_key) if copy_key else batch
            ):
                outcomes = [
                    _try_call(func, *args, value) for value in chunk[column].to_pylist()
                ]
                results, failures = _to_arrow_arrays(outcomes, arrow_type)
                yield chunk.append_column("result", results).append_column(
                    "failure", failures
                ).drop_columns([column])

    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType(
        [
            *passthrough_fields,
            StructField("result", spark_type),
            StructField("failure", StringType()),
        ]
    )
    return ensure_min_partitions(df).mapInArrow(map_batches, schema)


def map_with_quarantine(
    df: DataFrame,
    func: Callable,
    column: str,
    result_type: str,
    keys: Sequence[str],
    order: Sequence[str],
    args: Sequence = (),
) -> QuarantineResult:
    """Apply `func` to `column` and return all successful rows and the latest failure per key, by `order`.

    The output is materialized before it is split, so `func` runs once per row and both DataFrames
    are consistent even if it is non-deterministic.
    """
    outcomes = materialize(try_map_column(df, func, column, result_type, args))
    failures = (
        outcomes.where("failure IS NOT NULL")
        .drop("result")
        .withColumnRenamed("failure", "erro")
    )
    return QuarantineResult(
        outcomes.where("failure IS NULL").drop("failure"),
        keep_latest(failures, keys, order),
    )


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively split a batch into zero-copy chunks of at most `PIECE_BYTES` or a single row."""
    if len(batch) > 1 and batch.nbytes > PIECE_BYTES:
        yield from _pieces(batch[: len(batch) // 2])
        yield from _pieces(batch[len(batch) // 2 :])
    else:
        yield batch


def _try_call(func: Callable, *args: object) -> tuple[object, str | None]:
    try:
        return func(*args), None
    except MemoryError:
        raise
    except Exception as error:
        return (
            None,
            str(error).encode(errors="replace").decode() or type(error).__name__,
        )


def _to_arrow_arrays(
    outcomes: list[tuple], arrow_type: pa.DataType
) -> tuple[pa.Array, pa.Array]:
    """Convert outcomes to result and failure arrays. A type conversion error fails only the affected row."""
    results, conversion_error = _try_call(
        pa.array, [result for result, _ in outcomes], arrow_type
    )
    failures = [failure for _, failure in outcomes]
    if conversion_error:
        failures = [
            failure or _try_call(pa.array, [result], arrow_type)[1]
            for result, failure in outcomes
        ]
        valid_results = [
            None if failure else result
            for (result, _), failure in zip(outcomes, failures, strict=True)
        ]
        results = pa.array(valid_results, arrow_type)
    return results, pa.array(failures, pa.string())
