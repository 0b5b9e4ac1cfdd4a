"""Count the tokens of each document in flat, unindexed token files.

Each file is a plain array of token ids in which a separator terminates each document. Tasks scan fixed-size
blocks for separators independently. A prefix scan over one summary row per block then gives each block
the number of documents that ended before it and the position of the last separator.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, to_named_columns
from morada.operators.partitioning import repartition_by_keys
from morada.sources.ranges import read_range
from morada.sources.tables import stage

_BLOCK_KEYS = ["path", "block_start"]


def list_token_files(
    spark: SparkSession, base_dir: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `path` and `length` of the token files in a directory, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(base_dir).select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 21
) -> DataFrame:
    """Return one row per document in `files`, which lists each file's `path` and `length` in bytes.

    The output columns are `path`, `document` (0-based index within the file), `first_token`, `n_tokens`
    (excluding the separator) and `terminated`. Two consecutive separators delimit an empty document. Tokens
    after a file's last separator form an unterminated document, and trailing bytes that do not make a whole
    token are ignored. Empty files, rows with a null and empty input produce no rows. A file that is
    listed twice is read once, and other columns are ignored.
    """
    token_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"blocks hold a token or more, and the separator must fit into {token_dtype}"
        )
    file_sizes = files.groupBy("path").agg(
        *to_named_columns(file_tokens=f"max(length) div {token_dtype.itemsize}")
    )
    file_sizes = file_sizes.where("path IS NOT NULL AND file_tokens > 0")
    blocks = with_columns(
        file_sizes,
        block_start=f"explode(sequence(0L, file_tokens - 1, {block_tokens}L))",
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ends = _find_document_ends(
                *block.to_pylist()[0].values(), block_tokens, token_dtype, separator
            )
            yield block.append_column("ends", pa.array([ends], pa.list_(pa.int64())))

    schema = "path string, file_tokens bigint, block_start bigint, ends array<bigint>"
    scanned = repartition_by_keys(blocks, _BLOCK_KEYS).mapInArrow(scan_blocks, schema)
    scanned = stage(
        with_columns(scanned, found="size(ends)", last_end="array_max(ends)").where(
            "found > 0"
        )
    )

    preceding_window = "OVER (PARTITION BY path ORDER BY block_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_offsets = scanned.selectExpr(
        *_BLOCK_KEYS,
        f"coalesce(sum(found) {preceding_window}, 0) AS ended",
        f"coalesce(max(last_end) {preceding_window}, -1) AS open_after",
    )
    spans_expr = "transform(ends, (stop, i) -> struct(i, coalesce(get(ends, i - 1), open_after) + 1 AS start, stop))"
    document_spans = scanned.join(block_offsets, _BLOCK_KEYS).selectExpr(
        "path", "file_tokens", "ended", f"inline({spans_expr})"
    )
    return document_spans.selectExpr(
        "path",
        "ended + i AS document",
        "start AS first_token",
        "stop - start AS n_tokens",
        "stop < file_tokens AS terminated",
    )


def _find_document_ends(
    path: str,
    file_tokens: int,
    start: int,
    block_tokens: int,
    token_dtype: np.dtype,
    separator: int,
) -> np.ndarray:
    """Return the file positions of a block's separators. The end of the file also closes an unterminated document."""
    count = min(block_tokens, file_tokens - start)
    tokens = np.frombuffer(
        read_range(
            path, start * token_dtype.itemsize, (start + count) * token_dtype.itemsize
        ),
        token_dtype,
        count,
    )
    ends = np.flatnonzero(tokens == separator) + start
    return (
        np.append(ends, file_tokens)
        if start + count == file_tokens and tokens[-1] != separator
        else ends
    )
