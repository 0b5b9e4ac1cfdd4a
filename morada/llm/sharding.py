"""Assign groups of documents to shards of nearly equal byte size, using Karmarkar-Karp differencing (1982).

Every group starts as its own partial partition. The two with the largest spread are merged, pairing the
heaviest part of one with the lightest of the other, until a single partition remains.

No task processes all groups. They are hashed into blocks, each block is partitioned into a few bundles, and the
bundles become the groups of the next level. The last level still has thousands of bundles, so it can compensate
for a heavily skewed group, which partitioning each block directly into shards could not.
"""

import heapq
import math
from bisect import insort
from collections.abc import Sequence

from pyspark.sql import DataFrame

from morada.functions.sql import to_named_columns
from morada.llm.batches import map_rows
from morada.llm.corpus import KEY_COLUMNS, select_with_key
from morada.operators.joins import attach, join_with_key_counts
from morada.operators.partitioning import repartition_by_keys
from morada.operators.sequences import OrderedGroups
from morada.sources.tables import stage

GROUPS_PER_TASK = 16_384
BUNDLES_PER_BLOCK = 8
MIN_BUNDLES_PER_SHARD = 32
MAX_SHARDS = 16_384

MEASURES = (
    "coalesce(octet_length(text), 0) + 1L AS size",
    "crc32(coalesce(text, '')) AS text_crc32",
)


def assign_shards(
    docs: DataFrame, shards: int, group_by: str = "coalesce(text, '')"
) -> DataFrame:
    """Assign each row to a shard and return its key, `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    Rows with the same value of the `group_by` expression share a shard. The default groups identical texts, so
    duplicates can be found within one shard. A row's size is its UTF-8 byte length plus 1 for a separator. Slots
    number the rows of a shard from 0 in doc_id order, nulls last. The result is deterministic for a given set of
    rows, and ties between groups of equal size are broken by hash.

    Null texts are treated as empty, and each duplicate row gets its own slot. A group or text larger than the
    average shard is not split and gets a shard to itself. With fewer groups than shards, the last shards are empty.
    Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards lies between 1 and {MAX_SHARDS}")
    rows = stage(
        select_with_key(docs, "doc_id", *MEASURES, f"xxhash64({group_by}) AS item")
    )
    groups = stage(
        rows.groupBy("item").agg(
            *to_named_columns(size="sum(size)", members="count(*)")
        )
    )
    assigned = join_with_key_counts(
        rows, _assign_items_to_shards(groups, shards), ["item"], KEY_COLUMNS, "members"
    )
    with_slots = OrderedGroups.of(
        assigned.drop("members"), ["shard"], [*KEY_COLUMNS, "item"]
    ).with_position("slot")
    return with_slots.rows().select(
        *KEY_COLUMNS, "doc_id", "size", "text_crc32", "shard", "slot"
    )


def largest_differencing(sizes: Sequence[int], parts: int) -> list[int]:
    """Return the part index for each size, where part 0 is the heaviest. `sizes` must not be empty.

    A partial partition lists the load and one representative item of each non-empty part, lightest first. Two
    are merged by inserting the shorter list into the longer, so the number of parts barely affects the cost.
    """

    def to_heap_entry(loads: list[tuple[int, int]]) -> tuple[int, int, list]:
        min_load = loads[0][0] if len(loads) == parts else 0
        return min_load - loads[-1][0], loads[-1][1], loads

    heap = sorted(to_heap_entry([(size, item)]) for item, size in enumerate(sizes))
    merges = []
    while len(heap) > 1:
        shorter, longer = sorted((heapq.heappop(heap)[2] for _ in range(2)), key=len)
        # The heaviest parts of each side pair with the other's empty parts, so only the lightest are merged.
        overlap = max(len(shorter) + len(longer) - parts, 0)
        pairs = list(zip(longer[:overlap], reversed(shorter[:overlap]), strict=True))
        merges += [(member, other) for (_, member), (_, other) in pairs]
        del longer[:overlap]
        for part in [
            *shorter[overlap:],
            *((load + other_load, member) for (load, member), (other_load, _) in pairs),
        ]:
            insort(longer, part)
        heapq.heappush(heap, to_heap_entry(longer))

    part_by_item = {
        member: part for part, (_, member) in enumerate(reversed(heap[0][2]))
    }
    for member, other in reversed(merges):
        part_by_item[other] = part_by_item[member]
    return [part_by_item[item] for item in range(len(sizes))]


def _assign_items_to_shards(items: DataFrame, shards: int) -> DataFrame:
    """Return the `shard` and `members` of each `item` in a staged table, bundling recursively as needed."""
    last_level_blocks = (
        max(GROUPS_PER_TASK, MIN_BUNDLES_PER_SHARD * shards) // BUNDLES_PER_BLOCK
    )
    blocks = max(math.ceil(items.count() / GROUPS_PER_TASK), last_level_blocks)
    bundled = stage(_partition_blocks(items, blocks, BUNDLES_PER_BLOCK))
    bundles = bundled.groupBy(*to_named_columns(item="part")).agg(
        *to_named_columns(size="sum(size)", members="count(*)")
    )
    if blocks > last_level_blocks:
        bundle_shards = _assign_items_to_shards(stage(bundles), shards)
    else:
        bundle_shards = stage(
            _partition_blocks(bundles, 1, shards).selectExpr(
                "item", "int(part) AS shard"
            )
        )
    assigned = attach(
        bundled, bundle_shards.selectExpr("item AS part", "shard"), ["part"], ["item"]
    )
    return stage(assigned.select("item", "members", "shard"))


def _partition_blocks(items: DataFrame, blocks: int, parts: int) -> DataFrame:
    """Hash the items into blocks and assign each item a `part`, numbered globally across blocks."""

    def partition_block(block: dict) -> dict:
        sizes = [item["size"] for item in block["items"]]
        assignments = zip(
            block["items"], largest_differencing(sizes, parts), strict=True
        )
        return {
            "items": [
                (*item.values(), block["block"] * parts + part)
                for item, part in assignments
            ]
        }

    hashed = repartition_by_keys(
        items.selectExpr("*", f"pmod(xxhash64(item), {blocks}) AS block"), ["block"]
    )
    grouped = hashed.groupBy("block").agg(
        *to_named_columns(items="sort_array(collect_list(struct(item, size, members)))")
    )
    schema = (
        "items array<struct<item: bigint, size: bigint, members: bigint, part: bigint>>"
    )
    return map_rows(grouped, partition_block, schema).selectExpr("inline(items)")
