"""Test helpers for synthetic text and small document tables."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from morada.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.support import make_df

SYLLABLES = (
    "an",
    "be",
    "co",
    "di",
    "en",
    "fa",
    "go",
    "hu",
    "in",
    "ja",
    "ke",
    "lo",
    "mi",
    "no",
    "pé",
    "ra",
    "st",
    "tü",
)

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "doc_rank doc_version size words lines found start stop high low node root hash key bucket evidence carried kept "
    "score ids target taken stratum occurrences _salt removed findings toxic quality weight draw item term document "
    "rank length shard slot part block members conversation piece copies seen cost audit"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate one line of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from `(doc_id, text[, lang[, source]])` rows, plus `CONFLICTING_COLUMNS`."""
    padded_rows = [
        (*row, *(None,) * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return (
        make_df(spark, DOCUMENTS_SCHEMA, padded_rows)
        .repartition(3)
        .selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a labels DataFrame from `(doc_id, quality, toxic)` rows."""
    return make_df(spark, LABELS_SCHEMA, rows)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts."""
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect rows into a dict keyed by `doc_id`."""
    return {row["doc_id"]: row for row in collect_dicts(df)}


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the `documents` and `benchmark` tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
