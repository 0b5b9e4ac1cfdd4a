"""Streaming readers for incoming Parquet files, existing tables and text logs."""

import threading
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morada.sources.folders import exists, is_file, qualify_path
from morada.sources.ranges import can_open
from morada.sources.tables import SCHEMAS, table_path
from morada.streaming.changing_files import ChangingFiles

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
LOG_SUFFIX = ".log"

_REGISTERING = threading.Lock()
_REGISTERED = WeakSet()


def stream_new_files(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream immutable Parquet files as they arrive in a folder, using the input table's declared schema."""
    stream = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    return stream.select(*StructType.fromDDL(SCHEMAS[table]).names)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream a table's current contents in several batches of row ranges, regardless of its file count.

    A later run with the same `work_dir` picks up files added or rewritten since. On a file system that only
    Spark can open, batches contain whole files and rewritten files are not detected.
    """
    root, offset_log_dir = (
        qualify_path(spark, path)
        for path in (table_path(data_dir, table), f"{work_dir}/ledger")
    )
    if can_open(root) and can_open(offset_log_dir):
        return _stream_changing_files(
            spark,
            SCHEMAS[table],
            root=root,
            ledger=offset_log_dir,
            format="parquet",
            batches=batches,
        )
    # Spark's file source accepts only directories and globs, so a single-file table is passed as a glob.
    return stream_new_files(
        spark, f"{root[:-1]}[{root[-1]}]" if is_file(spark, root) else root, table
    )


def tail_logs(
    spark: SparkSession, folder: str, work_dir: str, keep_polling: bool = False
) -> DataFrame:
    """Stream each complete line (`linha`) appended to the `<fonte>.log` files in a folder and its subfolders.

    A log is reread from the start if it was truncated, or if the first or last bytes already read have changed.
    Without `keep_polling`, data written after the stream starts is deferred to a later run with the same `work_dir`.
    """
    paths = {
        "root": qualify_path(spark, folder),
        "ledger": qualify_path(spark, f"{work_dir}/ledger"),
    }
    options = {"format": "lines", "pattern": f"*{LOG_SUFFIX}", "once": not keep_polling}
    lines = _stream_changing_files(
        spark, "file string, line string", **paths, **options
    )
    return lines.selectExpr(
        f"left(file, length(file) - {len(LOG_SUFFIX)}) AS fonte", "line AS linha"
    )


def stream_refresh_lines(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Stream lines from the `refresh_log` table, falling back to the text logs in a folder of the same name."""
    if exists(spark, table_path(data_dir, "refresh_log")):
        return replay_table(spark, data_dir, "refresh_log", work_dir)
    return tail_logs(spark, f"{data_dir}/refresh_log", work_dir)


def _stream_changing_files(
    spark: SparkSession, schema: str, root: str, **options: object
) -> DataFrame:
    if not exists(spark, root):
        raise FileNotFoundError(root)
    with _REGISTERING:
        if spark not in _REGISTERED:
            spark.dataSource.register(ChangingFiles)
            _REGISTERED.add(spark)
    defaults = {
        "pattern": "*",
        "batches": 1,
        "once": True,
        "tasks": spark.sparkContext.defaultParallelism,
    }
    return (
        spark.readStream.format(ChangingFiles.name())
        .schema(schema)
        .options(root=root, **defaults | options)
        .load()
    )
