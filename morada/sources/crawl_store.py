"""Read and write a crawl as a results table `<name>` and an errors table `<name>_erros`."""

from pyspark.sql import SparkSession

from morada.operators.quarantine import QuarantineResult
from morada.session import run_concurrently, create_small_df
from morada.sources.folders import exists
from morada.sources.tables import table_path, write_table

ERRORS_SUFFIX = "_erros"


def write_crawl(crawl: QuarantineResult, base_dir: str, name: str) -> QuarantineResult:
    """Overwrite both tables, even if one is empty, and return them read back from storage."""
    written_dfs = run_concurrently(
        crawl.results.sparkSession,
        [
            lambda: write_table(crawl.results, base_dir, name),
            lambda: write_table(crawl.errors, base_dir, name + ERRORS_SUFFIX),
        ],
    )
    return QuarantineResult(*written_dfs)


def read_crawl(
    spark: SparkSession,
    base_dir: str,
    name: str,
    results_schema: str,
    errors_schema: str,
) -> QuarantineResult:
    """Read both tables. Return an empty crawl if either is missing, as both are needed to determine pending fetches."""
    schemas = {
        table_path(base_dir, name): results_schema,
        table_path(base_dir, name + ERRORS_SUFFIX): errors_schema,
    }
    if all(exists(spark, path) for path in schemas):
        return QuarantineResult(
            *(
                spark.read.schema(schema).parquet(path)
                for path, schema in schemas.items()
            )
        )
    return QuarantineResult(
        *(create_small_df(spark, [], schema) for schema in schemas.values())
    )
