"""Repartitioning helpers for compute-heavy steps, which Spark under-parallelizes as it sizes tasks by input alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morada.session import get_fixed_partition_count


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by `keys` into a fixed number of partitions, which adaptive query execution will not coalesce."""
    return df.repartition(get_fixed_partition_count(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame that has fewer partitions than cores. Large inputs have enough and are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores)
    )
