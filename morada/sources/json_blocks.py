"""Split a large JSON array at element boundaries without any task reading the whole file.

A comma separates two elements if it is outside strings and at nesting depth 1. This cannot be determined from
a block in isolation, so each block is summarized once per possible initial lexer state. A prefix scan over
those summaries then resolves the actual state and depth at the start of every block.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bit flags that make up the lexer state before a byte is read.
ESCAPED, IN_STRING = 1, 2

_BLOCK_SUMMARY_SCHEMA = """
    path string, start bigint, stop bigint, opening binary,
    effects array<struct<state: int, depth: bigint, comma_depth: bigint, comma: bigint>>"""
_SPLIT_SCHEMA = "path string, start bigint, stop bigint, is_last boolean"


class BlockTransition(NamedTuple):
    """A block's end state, net depth change, and the relative depth and offset of its first outermost comma."""

    state: int
    depth: int
    comma_depth: int | None = None
    comma: int | None = None


def find_element_ranges(blocks: DataFrame) -> DataFrame:
    """Split files into byte ranges at up to one top-level comma per block, flagging each final range with `is_last`.

    If a file cannot be a single array, its final range is empty, which avoids parsing an arbitrarily large split.
    """
    summary_schema, split_schema = (
        to_arrow_schema(StructType.fromDDL(schema))
        for schema in (_BLOCK_SUMMARY_SCHEMA, _SPLIT_SCHEMA)
    )

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            summary = {
                "opening": block["content"].lstrip()[:1],
                "effects": list(map(tuple, effects(block["content"]))),
            }
            yield pa.RecordBatch.from_pylist([block | summary], summary_schema)

    def scan_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file_summaries in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["path"],
        ):
            rows = [
                dict(zip(split_schema.names, (path, *split), strict=True))
                for split in _iter_ranges(file_summaries)
            ]
            yield pa.RecordBatch.from_pylist(rows, split_schema)

    summaries = blocks.select("path", "start", "stop", "content").mapInArrow(
        summarize_blocks, _BLOCK_SUMMARY_SCHEMA
    )
    return (
        summaries.repartition("path")
        .sortWithinPartitions("path", "start")
        .mapInArrow(scan_summaries, _SPLIT_SCHEMA)
    )


def effects(block: bytes) -> list[BlockTransition]:
    """Compute a non-empty block's transition for each of the four initial lexer states."""
    byte_values = np.frombuffer(block, np.uint8)
    offsets = np.flatnonzero(np.isin(byte_values, list(b'"\\,[]{}'), kind="table"))
    tokens, offsets = np.append(byte_values[offsets], 0), np.append(offsets, len(block))
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"]}")
    )

    indices = np.arange(len(tokens))
    follows_backslash = np.append(
        False, (tokens[:-1] == ord("\\")) & (np.diff(offsets) == 1)
    )
    backslash_counts = indices - np.maximum.accumulate(
        np.where(follows_backslash, 0, indices)
    )

    transitions = []
    for state in range(4):
        escaped = (
            backslash_counts + (state & ESCAPED) * (backslash_counts == offsets)
        ) % 2 == 1
        in_string = (
            np.cumsum((tokens == ord('"')) & ~escaped) + bool(state & IN_STRING)
        ) % 2 == 1
        depths, comma_indices = np.cumsum(depth_deltas * ~in_string), np.flatnonzero(
            (tokens == ord(",")) & ~in_string
        )
        outermost_comma = (
            [
                values[comma_indices[depths[comma_indices].argmin()]]
                for values in (depths, offsets)
            ]
            if len(comma_indices)
            else []
        )
        transitions.append(
            BlockTransition(
                *map(
                    int,
                    (
                        ESCAPED * escaped[-1] + IN_STRING * in_string[-1],
                        depths[-1],
                        *outermost_comma,
                    ),
                )
            )
        )
    return transitions


def _iter_ranges(summaries: Iterator[dict]) -> Iterator[tuple[int, int, bool]]:
    state = depth = start = 0
    first_char = b""
    for block in summaries:
        transition = BlockTransition(**block["effects"][state])
        first_char = first_char or block["opening"]
        if (
            first_char == b"["
            and transition.comma is not None
            and depth + transition.comma_depth == 1
        ):
            yield start, block["start"] + transition.comma, False
            start = block["start"] + transition.comma + 1
        state = transition.state
        depth = depth + transition.depth
    yield start, (
        block["stop"] if first_char == b"[" and state == depth == 0 else start
    ), True
