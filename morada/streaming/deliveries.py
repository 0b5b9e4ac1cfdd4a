"""Stream deduplication by integer key, however often or late a row is redelivered."""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    inline,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from morada.operators.quarantine import deduplicate_batch

RANGE_BITS = 13

_NO_BIT_SENTINEL = -1
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def deduplicate_stream(stream: DataFrame, key: str, exempt: str = "false") -> DataFrame:
    """Keep the first row for each value of a non-null integer key, using one bit of state per key.

    The state holds one compressed bitmap per range of `2 ** RANGE_BITS` keys. Sequential keys fill their
    ranges, and a full range compresses to a few bytes, so the state stays small without a watermark and
    late rows are never dropped. Spark does not allow a streaming aggregation after this step, so compute
    totals per batch and write them to a `BatchTable` that merges them.

    Rows matching the `exempt` condition are always emitted, and their keys are not added to the state.
    """
    range_size = 1 << RANGE_BITS

    def emit_unseen_rows(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap_bytes = (
            zlib.decompress(state.get[0]) if state.exists else bytes(range_size // 8)
        )
        seen = np.unpackbits(np.frombuffer(bitmap_bytes, np.uint8))
        for chunk in chunks:
            is_exempt = chunk["bit"] == _NO_BIT_SENTINEL
            if is_exempt.any():
                yield chunk.loc[is_exempt, ["row"]]
                chunk = chunk[~is_exempt]
            bits, first_indices = np.unique(chunk["bit"].to_numpy(), return_index=True)
            unseen_indices = first_indices[seen[bits] == 0]
            seen[bits] = 1
            yield chunk[["row"]].iloc[unseen_indices]
        if seen.any():
            state.update((zlib.compress(np.packbits(seen)),))

    # Serialize rows as JSON because the pandas conversion would alter timestamps and nullable numeric columns.
    serialized = stream.select(
        shiftright(key, RANGE_BITS).alias("range"),
        when(expr(exempt), _NO_BIT_SENTINEL)
        .otherwise(pmod(key, range_size))
        .alias("bit"),
        to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("row"),
    )
    deduplicated = serialized.groupBy("range").applyInPandasWithState(
        emit_unseen_rows,
        "row string",
        "seen binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated.select(
        inline(array(from_json("row", stream.schema, _LOSSLESS_JSON_OPTIONS)))
    )


def deduplicate_within_partitions(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch of a partition, so that a heavily redelivered row does not skew a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (deduplicate_batch(batch, key) for batch in batches)

    return stream.mapInArrow(deduplicate_batches, stream.schema)
