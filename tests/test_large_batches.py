"""Tests that a task deserializes only a few rows at a time, regardless of batch size. All pages are synthetic."""

import tracemalloc

import pyarrow as pa

from morada.operators.quarantine import try_map_column
from tests.support import collect_tuples


def test_task_materializes_only_a_fraction_of_its_batch_as_python_objects(spark):
    num_rows = 2000
    num_partitions = spark.sparkContext.defaultParallelism
    input_df = spark.range(
        num_rows * num_partitions, numPartitions=num_partitions
    ).where(f"id < {num_rows}")
    input_df = input_df.selectExpr("id", "rpad(string(id), 10000, ' ') AS content")

    def measure_memory(page):
        if int(page) == 0:
            # Arrow imports pandas when it builds its first array; trigger that before tracing so it is not counted.
            pa.array([0])
            tracemalloc.start()
        traced_bytes = tracemalloc.get_traced_memory()[0]
        if int(page) == num_rows - 1:
            tracemalloc.stop()
        return traced_bytes, page.replace(" ", "\t")

    result_df = try_map_column(
        input_df, measure_memory, "content", "struct<held: bigint, copy: string>"
    )
    rows = collect_tuples(
        result_df.selectExpr("id", "bigint(result.copy)", "failure", "result.held")
    )
    assert [row[:3] for row in rows] == [(n, n, None) for n in range(num_rows)]
    assert 0 < max(row[3] for row in rows) < 5_000_000
