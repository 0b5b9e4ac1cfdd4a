"""Input table schemas and helpers for reading and writing Parquet tables."""

import hashlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morada.functions.geometry import GEOMETRY_TYPE
from morada.functions.sql import quoted
from morada.session import resolve_output_dir, create_small_df
from morada.sources.folders import exists

SCHEMAS = {
    "searches": """
        search_id bigint, base_url string, transacao string, categoria string, localidade string,
        fetched_at timestamp, status int, content string""",
    "result_pages": """
        fetch_id bigint, search_id bigint, pagina bigint, fetched_at timestamp, content string, erro string""",
    "detail_pages": """
        fetch_id bigint, url_imovel string, transacao string, fetched_at timestamp, content string, erro string""",
    "detail_records": """
        record_id bigint, transacao string, bairro string, scraped_at timestamp, url_imovel string, url string,
        content map<string, string>, conteudo map<string, string>""",
    "located_listings": """
        listing_id bigint, transacao string, scraped_at timestamp, url string, endereco string, preco double,
        area double, andar bigint, quartos bigint, suites bigint, banheiros bigint, vagas_de_carro bigint,
        valor_condominio double, iptu double, mobiliado boolean, piscina boolean, condominio boolean,
        elevador boolean, jardim boolean, quadra_esportiva boolean, academia boolean, finalidade string,
        tipo string, longitude double, latitude double""",
    "gazetteer": "endereco string, longitude double, latitude double, updated_at timestamp",
    "street_gazetteer": "endereco string, longitude double, latitude double, updated_at timestamp",
    "owner_records": """
        record_id bigint, transacao string, scraped_at timestamp, url_imovel string, url string,
        content map<string, string>, conteudo map<string, string>""",
    "geo_features": f"""
        feature_id bigint, layer string, srid int, point struct<x: double, y: double>, rings {GEOMETRY_TYPE},
        attributes map<string, string>""",
    "landing_files": "path string, modified_at timestamp, content binary",
    "logged_predictions": "listing_id bigint, model string, transacao string, y_true double, y_pred double",
    "tuning_trials": """
        run_id bigint, trial_no bigint, transacao string, lr double, hidden_layers bigint, neurons bigint,
        activation string, dropout double, mae double, rmse double, r2 double, finished_at timestamp""",
    "saved_networks": """
        network_id bigint, transacao string, activation string, dropout double, features array<string>,
        means array<double>, scales array<double>,
        layers array<struct<kernel: array<array<double>>, bias: array<double>>>,
        target_mean double, target_scale double""",
    "refresh_log": "fonte string, linha string",
}

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table: a Parquet file or folder named `<name>.parquet`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table. With `missing_ok`, return an empty DataFrame if the table does not exist."""
    path = table_path(data_dir, name)
    if missing_ok and not exists(spark, path):
        return create_small_df(spark, [], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table to `folder`, overwriting any table of that name, and return a DataFrame that reads it back.

    Partition columns must be non-null strings.
    """
    path = table_path(folder, name)
    write_parquet(df, path, partition_by)
    return _read_back(df.sparkSession, path, df.schema, partition_by)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder so that later steps benefit from column pruning."""
    return write_table(df, resolve_output_dir(df.sparkSession, None), "staged")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Overwrite a Parquet folder, writing the `_SUCCESS` marker last so that `is_write_complete` is reliable."""
    df.write.options(**_WRITE_OPTIONS, **options).parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def load_or_build_table(
    spark: SparkSession,
    folder: str,
    name: str,
    cache_key: str,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Load an intermediate table, building it first unless an earlier run completed it with the same cache key.

    The key must cover all of the table's dependencies. It is stored in the table's folder, so both are replaced together.
    """
    path = table_path(folder, name)
    marker_path = f"{path}/_recipe-{hashlib.sha256(cache_key.encode()).hexdigest()}"
    if not (is_write_complete(spark, path) and is_write_complete(spark, marker_path)):
        write_table(build(), folder, name)
        write_parquet(
            create_small_df(spark, [{"recipe": cache_key}], "recipe string"),
            marker_path,
        )
    return spark.read.parquet(path)


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> str:
    """Return a metadata-only fingerprint that changes when a table file is added, removed, moved or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(data_dir, name) for name in table_names])
    count, digest = files.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count} files of {', '.join(table_names)} with the digest {digest}"


def materialize_and_union(
    batches: Iterable[tuple[Sequence[DataFrame], bool]],
) -> Sequence[DataFrame]:
    """Union the DataFrames at each position across a series of `(dfs, is_last)` batches.

    Each batch is written before the next is requested, so only one is held at a time. A single batch is returned as is.
    """
    folder = None
    for dfs, is_last in batches:
        if is_last and folder is None:
            return dfs
        folder = folder or resolve_output_dir(dfs[0].sparkSession, None)
        for position, df in enumerate(dfs):
            df.write.parquet(f"{folder}/{position}", mode="append")
    return [
        _read_back(df.sparkSession, f"{folder}/{i}", df.schema, ())
        for i, df in enumerate(dfs)
    ]


def _read_back(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read a written table, restoring the column order and the empty strings that partitioning turns into nulls."""
    columns = [
        (
            f"coalesce({quoted(name)}, '') AS {quoted(name)}"
            if name in partition_by
            else quoted(name)
        )
        for name in schema.names
    ]
    return spark.read.schema(schema).parquet(path).selectExpr(*columns)
