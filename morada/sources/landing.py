"""Read landing files from a folder or from the table that archives them.

Small files are read whole. Large files are read in byte ranges so that tasks can process them in parallel.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, literal, to_named_columns
from morada.operators.partitioning import repartition_by_keys
from morada.session import create_small_df
from morada.sources.folders import exists, qualify_path
from morada.sources.ranges import can_open, read_range
from morada.sources.tables import read_table, stage, table_path

BLOCK_BYTES = 1 << 22

_RANGE_COLUMNS = ["path", "start", "stop"]


@dataclass(frozen=True)
class LandingFiles(ABC):
    """A source of files with `path`, `size` and `content` columns. Files over `block_bytes` count as large."""

    files: DataFrame
    block_bytes: int

    def __post_init__(self) -> None:
        if self.block_bytes < 1:
            raise ValueError("a block has at least one byte")

    @abstractmethod
    def contents_up_to(self, max_bytes: int) -> DataFrame:
        """Return all `files`, with null `content` for those larger than `max_bytes`."""

    @abstractmethod
    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Distribute `(path, start, stop)` rows across tasks and add the bytes of each range as `content`."""

    def read_blocks(self, files: DataFrame) -> DataFrame:
        """Split `(path, size)` rows into blocks, each with its `start`, `stop` and `content`."""
        block_starts = with_columns(
            files, start=f"explode(sequence(0L, size - 1, {literal(self.block_bytes)}))"
        )
        return self.read_ranges(
            with_columns(block_starts, stop=f"least(start + {self.block_bytes}, size)")
        )


class TableFileSource(LandingFiles):
    """Files that Spark loads whole. The task that loads a file only slices it into ranges."""

    def contents_up_to(self, max_bytes: int) -> DataFrame:
        """Return all files in a single scan, with null `content` for those larger than `max_bytes`."""
        return with_columns(
            self.files, content=f"if(size <= {max_bytes}, content, NULL)"
        )

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Read byte ranges, grouping them by file before the join to avoid copying the content for each range."""
        ranges_by_path = stage(
            ranges.groupBy("path").agg(
                *to_named_columns(ranges="collect_list(struct(*))")
            )
        )
        slice_expr = "transform(ranges, it -> struct(it, substring(content, it.start + 1, it.stop - it.start) AS content))"
        slices = self.files.join(ranges_by_path, "path").selectExpr(
            f"inline({slice_expr})"
        )
        return repartition_by_keys(slices.select("it.*", "content"), _RANGE_COLUMNS)


@dataclass(frozen=True)
class FolderFileSource(LandingFiles):
    """Files under a `root` folder that supports random access from every task."""

    root: str

    def contents_up_to(self, max_bytes: int) -> DataFrame:
        """Return all files, listing those larger than `max_bytes` without reading their content."""
        is_small = f"size <= {max_bytes}"
        return self.files.where(is_small).union(
            with_columns(self.files.where(f"NOT {is_small}"), content="binary(NULL)")
        )

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Read byte ranges directly from the file system, one at a time within each task."""
        root = self.root

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                path, start, stop = (
                    range_row[name][0].as_py() for name in _RANGE_COLUMNS
                )
                yield range_row.append_column(
                    "content", pa.array([read_range(f"{root}/{path}", start, stop)])
                )

        return repartition_by_keys(ranges, _RANGE_COLUMNS).mapInArrow(
            read_partition, with_columns(ranges, content="X''").schema.toNullable()
        )


def read_folder(spark: SparkSession, root: str, subfolder: str) -> DataFrame:
    """Read all files under `subfolder` recursively, with paths relative to `root`."""
    if not exists(spark, f"{root}/{subfolder}"):
        return create_small_df(spark, [], "path string, size bigint, content binary")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{root}/{subfolder}")
    )
    # Spark's scan skips empty files, so recover them from its existing file listing.
    listed_paths = create_small_df(
        spark,
        ({"path": _normalize_uri(file)} for file in files.inputFiles()),
        "path string",
    )
    empty_files = listed_paths.join(
        files.select("path"), "path", "left_anti"
    ).selectExpr("path", "0L", "X''")
    relative_path = f"substr(path, {len(qualify_path(spark, root)) + 2}) AS path"
    return (
        files.select("path", "length", "content")
        .union(empty_files)
        .selectExpr(relative_path, "length AS size", "content")
    )


def find_landing_folder(spark: SparkSession, data_dir: str) -> str | None:
    """Return the `landing_files` folder path, or None if it is missing or a table of that name exists."""
    folder = f"{data_dir}/landing_files"
    return (
        folder
        if not exists(spark, table_path(data_dir, "landing_files"))
        and exists(spark, folder)
        else None
    )


def read_landing_files(
    spark: SparkSession, data_dir: str, subfolder: str, block_bytes: int = BLOCK_BYTES
) -> LandingFiles:
    """Read the files under `subfolder` from the `landing_files` table, falling back to a folder of that name."""
    if folder := find_landing_folder(spark, data_dir):
        files = read_folder(spark, folder, subfolder)
        root = qualify_path(spark, folder)
        return (
            FolderFileSource(files, block_bytes, root)
            if can_open(root)
            else TableFileSource(files, block_bytes)
        )
    archived_files = read_table(spark, data_dir, "landing_files").where(
        f"startswith(path, {literal(subfolder + '/')})"
    )
    return TableFileSource(
        archived_files.selectExpr(
            "path", "bigint(octet_length(content)) AS size", "content"
        ),
        block_bytes,
    )


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)
