"""Read, write and verify shard files, with a manifest of each shard's expected contents.

Every write creates a new numbered version, which is published only after its files are read back and verified
against the manifest. Nothing is overwritten, so training runs that read an earlier version are unaffected.
"""

from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, to_named_columns
from morada.llm.corpus import KEY_COLUMNS, select_with_key
from morada.llm.sharding import MEASURES
from morada.sources.tables import table_path, write_parquet, write_table
from morada.sources.versions import (
    find_current_version,
    next_version_path,
    publish_version,
)

_SHARDS_SCHEMA = "shard int, slot bigint, doc_id bigint, text string"
_MANIFEST_SCHEMA = "shard int, documents bigint, bytes bigint, checksum bigint"


def write_shards(docs: DataFrame, assignments: DataFrame, base_dir: str) -> str:
    """Write the documents to the shards chosen by `assign_shards` and return the new version's path.

    The `shards` table holds `slot`, `doc_id` and `text`, partitioned into `shard=<n>` directories whose files are
    in slot order. Multiple tasks can write one shard. The `manifest` holds each shard's `documents`, `bytes` and
    `checksum`. If an assigned document is missing or has changed, ValueError is raised and the previous version
    remains current. Null texts stay null, each duplicate row gets its own slot, and empty input gives an empty version.
    """
    spark = docs.sparkSession
    version_path = next_version_path(docs.sparkSession, base_dir)
    write_table(_summarize_shards(assignments).repartition(1), version_path, "manifest")
    texts = assignments.join(
        select_with_key(docs, "text").dropDuplicates(list(KEY_COLUMNS)),
        list(KEY_COLUMNS),
    )
    partitioned = texts.select("shard", "slot", "doc_id", "text").repartitionByRange(
        "shard", "slot"
    )
    write_parquet(
        partitioned.sortWithinPartitions("shard", "slot"),
        table_path(version_path, "shards"),
        ["shard"],
    )
    if corrupt_count := verify_shards(spark, version_path).where("NOT intact").count():
        raise ValueError(
            f"{corrupt_count} shards in {version_path} do not hold the documents that were assigned to them"
        )
    publish_version(spark, version_path, {"verified": True}, "verified boolean")
    return version_path


def get_latest_shards_version(spark: SparkSession, base_dir: str) -> str:
    """Return the path of the latest version that `write_shards` published in a directory."""
    if version_path := find_current_version(spark, base_dir):
        return version_path
    raise FileNotFoundError(f"{base_dir} holds no complete set of shards")


def read_shards(spark: SparkSession, version_path: str) -> DataFrame:
    """Read the shards of a version. Filters on `shard` benefit from partition pruning."""
    return (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(table_path(version_path, "shards"))
        .select("shard", "slot", "doc_id", "text")
    )


def verify_shards(spark: SparkSession, version_path: str) -> DataFrame:
    """Return each `shard` with its manifest entry (`promised`), actual summary (`found`) and an `intact` flag.

    Detects missing, duplicated, moved and modified rows, as well as shards present on only one side.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        table_path(version_path, "manifest")
    )
    summaries = {
        "promised": manifest,
        "found": _summarize_shards(
            read_shards(spark, version_path).selectExpr("*", *MEASURES)
        ),
    }
    expected, actual = (
        df.selectExpr("shard", f"struct(documents, bytes, checksum) AS {name}")
        for name, df in summaries.items()
    )
    return with_columns(
        expected.join(actual, "shard", "full"), intact="promised <=> found"
    )


def _summarize_shards(df: DataFrame) -> DataFrame:
    """Aggregate the document count, total bytes and checksum of each shard.

    Each row's hash includes its slot, so the checksum detects reordering yet supports partial aggregation.
    """
    checksum = "bit_xor(xxhash64(slot, doc_id, text_crc32))"
    return df.groupBy("shard").agg(
        *to_named_columns(documents="count(*)", bytes="sum(size)", checksum=checksum)
    )
