"""Corpus table schemas and readers, the word pattern, and document key helpers."""

from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import literal
from morada.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
REVIEWED_FINDINGS_SCHEMA = (
    "before string, candidate string, after string, is_secret boolean"
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A document is a distinct (id, text) pair. Its key is never null and sorts by id, with null ids last.
KEY_COLUMNS = ("doc_rank", "doc_version")
KEY_SCHEMA = "doc_rank bigint, doc_version bigint"
NULL_ID_RANK = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annotator labels for a subset of the documents: `quality` is 1 if good, `toxic` is 1 if toxic."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation benchmark items."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        table_path(data_dir, "benchmark")
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, which has one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        table_path(data_dir, "conversations")
    )


def read_reviewed_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read candidate secrets with their surrounding context and reviewed `is_secret` label."""
    return spark.read.schema(REVIEWED_FINDINGS_SCHEMA).parquet(
        table_path(data_dir, "reviewed_findings")
    )


def select_with_key(docs: DataFrame, *expressions: str) -> DataFrame:
    """Select the document key and the given expressions. Other columns are dropped to avoid name collisions."""
    key_exprs = (
        f"coalesce(doc_id, {literal(NULL_ID_RANK)}) AS doc_rank",
        "xxhash64(text) AS doc_version",
    )
    return docs.selectExpr(*key_exprs, *expressions)


def rank_to_doc_id(rank: int) -> int | None:
    """Convert a `doc_rank` back to its `doc_id`, which may be None."""
    return None if rank == NULL_ID_RANK else rank


def null_safe_key(value: str) -> str:
    """Build SQL for a non-null join and sort key from a nullable column. It sorts by code point, nulls last."""
    return f"coalesce(concat('0', {value}), '1')"


def count_matches(text: str, pattern: str) -> str:
    """Build SQL that counts the matches of a regex pattern, treating null text as empty."""
    return f"bigint(regexp_count(coalesce({text}, ''), {literal(pattern)}))"
