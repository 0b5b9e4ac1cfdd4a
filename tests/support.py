"""Test helpers for building small input tables and comparing results."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morada.cli import discover_jobs
from morada.models.features import STRUCTURE
from morada.session import create_small_df
from morada.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

# Reference DuckDB queries by job name, for the jobs that define one.
STATEMENTS = {
    name: statement
    for name, job in discover_jobs().items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2024-09-01 12:00 UTC."""
    return datetime(2024, 9, 1, 12, tzinfo=UTC) + timedelta(hours=hours)


# Default values for non-nullable columns. If omitted, the first column defaults to the 1-based row number.
DEFAULTS = {
    "searches": {
        "base_url": "https://site.example",
        "transacao": "aluguel",
        "categoria": "imoveis",
        "localidade": "qb+porto",
        "fetched_at": at(0),
    },
    "result_pages": {"search_id": 1, "pagina": 1, "fetched_at": at(0)},
    "detail_pages": {"url_imovel": "/a", "transacao": "aluguel", "fetched_at": at(0)},
    "detail_records": {"transacao": "aluguel", "scraped_at": at(0)},
    "located_listings": {
        "transacao": "aluguel",
        "scraped_at": at(0),
        "vagas_de_carro": 0,
        "finalidade": "residencial",
        **dict.fromkeys(STRUCTURE.flags, False),
    },
    "gazetteer": {"updated_at": at(0)},
    "street_gazetteer": {"updated_at": at(0)},
    "owner_records": {"transacao": "aluguel", "scraped_at": at(0)},
    "geo_features": {"srid": 4326},
    "landing_files": {"modified_at": at(0)},
    "logged_predictions": {"model": "a", "transacao": "aluguel"},
    "tuning_trials": {
        "transacao": "aluguel",
        "lr": 0.001,
        "hidden_layers": 1,
        "neurons": 32,
        "activation": "relu",
        "dropout": 0.2,
        "finished_at": at(0),
    },
    "saved_networks": {"transacao": "aluguel", "activation": "relu", "dropout": 0.2},
    "refresh_log": {},
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the named input table as an Arrow table, filling omitted columns with defaults."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [
            {schema.names[0]: n, **DEFAULTS[name], **row}
            for n, row in enumerate(rows, 1)
        ],
        schema,
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build the named input table as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables as Parquet files for jobs to read and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def polygon(layer: str, *rings: Iterable, name: str | None = None) -> dict:
    """Build a `geo_features` row from rings of `(x, y)` pairs."""
    vertices = [[{"x": x, "y": y} for x, y in ring] for ring in rings]
    return {"layer": layer, "rings": vertices, "attributes": {"nome": name}}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def evaluate(
    spark: SparkSession, expression: str, values: Iterable, value_type: str = "string"
) -> list:
    """Evaluate a SQL expression on each value as column `x`. The shuffle prevents constant folding, so codegen runs."""
    inputs = make_df(spark, f"n int, x {value_type}", enumerate(values)).repartition(2)
    return [
        row["y"]
        for row in inputs.selectExpr("n", f"{expression} AS y")
        .toArrow()
        .sort_by("n")
        .to_pylist()
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by rounding error, distances by 2 mm."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            tolerance = 2e-3 if name.endswith("_m") else 1e-8
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-10, atol=tolerance, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
