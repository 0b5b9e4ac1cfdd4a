"""Versioned storage for multi-part artifacts that must be updated atomically.

Each save goes into a new numbered folder and is committed by writing its `version` table. Nothing is
overwritten, so an interrupted save leaves the previous version current and does not affect its readers.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Row, SparkSession

from morada.session import create_small_df
from morada.sources.folders import list_child_names
from morada.sources.tables import is_write_complete, table_path, write_parquet

_VERSION_PATTERN = re.compile(r"version-\d{6}")


def list_version_folders(spark: SparkSession, folder: str) -> list[str]:
    """List all version folders, including uncommitted ones, newest first."""
    return [
        f"{folder}/{name}"
        for name in reversed(list_child_names(spark, folder))
        if _VERSION_PATTERN.fullmatch(name)
    ]


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the folder path for the next version."""
    version_paths = list_version_folders(spark, folder)
    return (
        f"{folder}/version-{int(version_paths[0][-6:]) + 1 if version_paths else 1:06d}"
    )


def publish_version(
    spark: SparkSession, version_path: str, metadata: Mapping, schema: str
) -> None:
    """Commit a version by writing its single-row metadata table."""
    write_parquet(
        create_small_df(spark, [metadata], schema), table_path(version_path, "version")
    )


def find_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    committed = (
        path
        for path in list_version_folders(spark, folder)
        if is_write_complete(spark, table_path(path, "version"))
    )
    return next(committed, None)


def read_version_metadata(spark: SparkSession, version_path: str, schema: str) -> Row:
    """Read the metadata row that a version was published with."""
    return (
        spark.read.schema(schema).parquet(table_path(version_path, "version")).first()
    )
