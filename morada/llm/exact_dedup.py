"""Exact deduplication using an extendible hash index (Fagin et al., 1979) persisted on shared storage.

A text's key is its UTF-8 encoding with whitespace removed. The leading bits of the key's hash select a
directory slot, which points to a bucket. Each task owns a range of buckets and resolves hash collisions
by comparing key bytes. An index is immutable: adding documents writes a new one, so a failed task or
an aborted job cannot corrupt it.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morada.functions.sql import literal, to_named_columns
from morada.llm.batches import SLICE_BYTES, map_rows, slice_batches
from morada.llm.corpus import NULL_ID_RANK, select_with_key
from morada.operators.joins import join_with_key_counts
from morada.session import (
    get_fixed_partition_count,
    resolve_output_dir,
    create_small_df,
)
from morada.sources.tables import stage, table_path, write_table

HASH_BITS = 63
MAX_DEPTH = 20
COMBINER_BYTES = 1 << 23
ENTRY_OVERHEAD = 500
ENTRIES = (
    "hash bigint, key binary, keep_rank bigint, keep_length bigint, group_size bigint"
)


@dataclass(frozen=True)
class BucketDirectory:
    """Maps hash prefixes to buckets. A bucket's id is its prefix with a 1 bit prepended."""

    slots: np.ndarray

    @property
    def depth(self) -> int:
        """The global depth: the number of leading hash bits that select a slot."""
        return len(self.slots).bit_length() - 1

    def bucket_of(self, hash_value: int) -> int:
        """Return the id of the bucket for this hash."""
        return int(self.slots[hash_value >> (HASH_BITS - self.depth)])

    def split(self, overflowing_buckets: Iterable[int]) -> Self:
        """Split the given buckets in two, parents first. Splitting a single-slot bucket doubles the directory."""
        slots = self.slots.copy()
        for bucket in sorted(overflowing_buckets):
            num_prefixes = 1 << (bucket.bit_length() - 1)
            if num_prefixes == len(slots):
                slots = np.repeat(slots, 2)
            halves = slots.reshape(num_prefixes, 2, -1)[bucket - num_prefixes]
            if halves[0, 0] == bucket:
                halves[0], halves[1] = 2 * bucket, 2 * bucket + 1
        return type(self)(slots)


@dataclass(frozen=True)
class HashIndex:
    """An index with one entry per distinct key, recording the row to keep and the number of rows with that key."""

    directory: BucketDirectory
    entries: DataFrame
    hash_bits: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by `find_exact_duplicates`."""
        slots, hash_bits = spark.read.parquet(table_path(folder, "directory")).first()
        return cls(
            BucketDirectory(np.array(slots, np.int32)),
            spark.read.parquet(table_path(folder, "buckets")),
            hash_bits,
        )

    def find(self, text: str | None) -> Row | None:
        """Look up the entry for a text, reading only the files of its bucket."""
        key = _key(text)
        hash_value = _hash_key(key, self.hash_bits)
        chain = self.entries.where(
            f"bucket = {self.directory.bucket_of(hash_value)} AND hash = {hash_value}"
        )
        return chain.where(col("key") == lit(key)).first()


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    base_index_dir: str | None = None,
    bucket_keys: int = 1024,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Index the texts and return each document's `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are duplicates if they differ only in ASCII whitespace; null is treated as empty. The longest text in each
    group is kept, with ties broken by lowest id, nulls last. Rows with the same id (or a null id) and duplicate
    texts produce one output row, but each counts toward `group_size`. Empty input returns no rows, and other
    columns are ignored.

    With `base_index_dir`, the run is incremental: documents are also deduplicated against that index, and the new
    index in `index_dir` covers both. A bucket splits when it exceeds `bucket_keys` hashes. At `MAX_DEPTH`, which
    bounds the directory size, it overflows instead; tasks stream their buckets, so results are unaffected.
    `hash_bits` does not affect results either: fewer bits only lengthen the collision chains.
    """
    spark = docs.sparkSession
    output_dir = resolve_output_dir(docs.sparkSession, index_dir)
    if (
        bucket_keys < 1
        or not 0 <= hash_bits <= HASH_BITS
        or output_dir == (base_index_dir or "").rstrip("/")
    ):
        raise ValueError(
            f"buckets hold a key or more, hashes have up to {HASH_BITS} bits, and the index must be new"
        )
    if base_index_dir:
        base_index = HashIndex.load(spark, base_index_dir)
    else:
        base_index = HashIndex(
            BucketDirectory(np.ones(1, np.int32)),
            create_small_df(spark, [], ENTRIES),
            hash_bits,
        )

    probes = stage(_build_probes(docs, base_index.hash_bits).distinct())
    hashes = probes.select("hash").union(base_index.entries.select("hash"))
    directory = base_index.directory.split(
        _find_overflowing_buckets(hashes, bucket_keys)
    )
    entries = write_table(
        _build_buckets(docs, base_index, directory), output_dir, "buckets"
    )
    metadata = [{"slots": directory.slots, "hash_bits": base_index.hash_bits}]
    write_table(
        create_small_df(spark, metadata, "slots array<int>, hash_bits int"),
        output_dir,
        "directory",
    )

    # Key bytes were already compared during the merge. The key's SHA-256 joins each document back to its chain entry.
    duplicate_groups = entries.select("hash", "text_sha256", "keep_id", "group_size")
    return join_with_key_counts(
        probes, duplicate_groups, ["hash", "text_sha256"], ["doc_id"], "group_size"
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def _key(text: str | None) -> bytes:
    return (text or "").encode().translate(None, b" \t\n\v\f\r")


def _hash_key(key: bytes, bits: int) -> int:
    return xxhash.xxh3_64_intdigest(key) >> (64 - bits) << (HASH_BITS - bits)


def _build_probes(docs: DataFrame, hash_bits: int) -> DataFrame:
    def hash_row(row: dict) -> dict:
        key = _key(row["text"])
        return {
            "hash": _hash_key(key, hash_bits),
            "text_sha256": hashlib.sha256(key).hexdigest(),
        }

    return map_rows(
        docs.select("doc_id", "text"),
        hash_row,
        "doc_id bigint, hash bigint, text_sha256 string",
    )


def _find_overflowing_buckets(hashes: DataFrame, bucket_keys: int) -> list[int]:
    """Collect the ids of buckets, at any depth, with over `bucket_keys` hashes. There are fewer than 2 ** MAX_DEPTH."""
    leaf_bucket_expr = f"shiftright(hash, {HASH_BITS - MAX_DEPTH}) + {1 << MAX_DEPTH}"
    leaf_counts = (
        hashes.distinct().groupBy(*to_named_columns(deepest=leaf_bucket_expr)).count()
    )
    ancestors = leaf_counts.selectExpr("*", f"explode(sequence(1, {MAX_DEPTH})) AS up")
    bucket_counts = ancestors.groupBy(
        *to_named_columns(bucket="shiftright(deepest, up)")
    ).agg(*to_named_columns(load="sum(count)"))
    return bucket_counts.where(f"load > {bucket_keys}").toArrow()["bucket"].to_pylist()


def _build_buckets(
    docs: DataFrame, base_index: HashIndex, directory: BucketDirectory
) -> DataFrame:
    """Partition existing and new entries by bucket range, then merge entries with identical keys."""
    schema = StructType.fromDDL(f"bucket int, {ENTRIES}")
    arrow_schema = to_arrow_schema(schema)
    hash_bits = base_index.hash_bits

    def assign_buckets(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                entry | {"bucket": directory.bucket_of(entry["hash"])}
                for entry in entries
            ),
            arrow_schema,
        )

    new_entries = select_with_key(docs, "text").select("doc_rank", "text")
    new_entries = new_entries.mapInArrow(
        lambda batches: assign_buckets(_combine_map_side(_rows(batches), hash_bits)),
        schema,
    )
    base_entries = base_index.entries.select(schema.names[1:]).mapInArrow(
        lambda batches: assign_buckets(_rows(batches)), schema
    )

    num_partitions = min(
        get_fixed_partition_count(docs.sparkSession), len(np.unique(directory.slots))
    )
    num_prefixes_expr = "shiftleft(1L, length(bin(bucket)) - 1)"
    partition_id = expr(
        f"int((bucket - {num_prefixes_expr}) * {num_partitions} div {num_prefixes_expr})"
    )
    partitioned = (
        new_entries.union(base_entries)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("hash")
    )
    merged = partitioned.mapInArrow(
        lambda batches: _to_record_batches(
            _merge_hash_chains(_rows(batches)), arrow_schema
        ),
        schema,
    )
    return merged.selectExpr(
        "*",
        f"nullif(keep_rank, {literal(NULL_ID_RANK)}) AS keep_id",
        "sha2(key, 256) AS text_sha256",
    )


def _combine_map_side(rows: Iterable[dict], hash_bits: int) -> Iterator[dict]:
    """Pre-aggregate duplicates within a task, so that a hot key is shuffled about once per task.

    Memory is bounded by evicting and emitting the least recently used entries.
    """
    cache, cached_bytes = {}, 0
    for row in rows:
        key = _key(row["text"])
        entry = {
            "key": key,
            "keep_rank": row["doc_rank"],
            "keep_length": len(row["text"] or ""),
            "group_size": 1,
        }
        if key in cache:
            cache[key] = _merged(cache.pop(key), entry)
        else:
            cache[key] = entry | {"hash": _hash_key(key, hash_bits)}
            cached_bytes += len(key) + ENTRY_OVERHEAD
        while cached_bytes > COMBINER_BYTES:
            lru_key = next(iter(cache))
            cached_bytes -= len(lru_key) + ENTRY_OVERHEAD
            yield cache.pop(lru_key)
    yield from cache.values()


def _merge_hash_chains(entries: Iterable[dict]) -> Iterator[dict]:
    """Reduce entries sorted by hash to one per key. Only the current hash's collision chain is held in memory."""
    for _, hash_group in groupby(entries, lambda entry: entry["hash"]):
        chain = []
        for entry in hash_group:
            for position, existing in enumerate(chain):
                if existing["key"] == entry["key"]:
                    chain[position] = _merged(existing, entry)
                    break
            else:
                chain.append(entry)
        yield from chain


def _merged(entry: dict, other: dict) -> dict:
    best = min(
        entry,
        other,
        key=lambda candidate: (-candidate["keep_length"], candidate["keep_rank"]),
    )
    return entry | best | {"group_size": entry["group_size"] + other["group_size"]}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in slice_batches(batches) for row in batch.to_pylist())


def _to_record_batches(
    entries: Iterable[dict], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += len(entry["key"]) + ENTRY_OVERHEAD
        if batch_bytes > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, arrow_schema)
