"""Working through texts in Python tasks, a bounded slice at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIXING_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each has about `SLICE_BYTES` of `text`. A longer text stays whole."""
    for batch in batches:
        if "text" in batch.schema.names:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        else:
            sizes = np.full(len(batch), batch.nbytes // max(len(batch), 1))
        firsts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for first, end in pairwise([*firsts.tolist(), len(batch)]):
            yield batch.slice(first, end - first)


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping],
    schema: str | StructType,
) -> DataFrame:
    """Apply a function that turns a slice into the columns of `schema`, by name."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slice_batches(batches):
            yield pa.RecordBatch.from_pydict(function(piece), layout)

    return df.mapInArrow(run, columns)


def map_rows(
    df: DataFrame, function: Callable[[dict], Mapping], schema: str | StructType
) -> DataFrame:
    """As `map_slices`, for a function of one row. Columns that it does not return are passed on."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = columns.names

    def run(piece: pa.RecordBatch) -> dict:
        rows = [row | function(row) for row in piece.to_pylist()]
        return {name: [row[name] for row in rows] for name in names}

    return map_slices(df, run, columns)


def get_texts(piece: pa.RecordBatch) -> list[str]:
    """The texts of a slice, a null as empty."""
    return [text or "" for text in piece["text"].to_pylist()]


def to_code_points(text: str) -> np.ndarray:
    """A text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(codes: np.ndarray) -> str:
    """The inverse of `code_points`."""
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    for shift, multiplier in _MIXING_ROUNDS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """As `scramble`, for a plain integer."""
    for shift, multiplier in _MIXING_ROUNDS:
        value = (value ^ (value >> shift)) * multiplier & 0xFFFF_FFFF_FFFF_FFFF
    return value ^ (value >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` hashed words, of which there is at least one."""
    count = len(hashes) - width + 1
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined *= np.uint64(GOLDEN_GAMMA)
        combined += hashes[offset : offset + count]
    return mix64(combined)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]
