"""Tests for shard balancing with the largest differencing (Karmarkar-Karp) method."""

import random
import shutil
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from morada.llm import jobs, sharding
from morada.llm.shard_files import (
    get_latest_shards_version,
    read_shards,
    verify_shards,
    write_shards,
)
from morada.llm.sharding import assign_shards, largest_differencing
from morada.operators import joins
from morada.sources.tables import stage, write_parquet
from tests.llm.support import documents, random_text, collect_dicts, stored
from tests.support import collect_tuples


def compute_shard_loads(
    sizes: list[int], assignments: list[int], num_shards: int
) -> list[int]:
    return sorted(
        sum(
            size
            for size, assigned in zip(sizes, assignments, strict=True)
            if assigned == shard
        )
        for shard in range(num_shards)
    )


def reference_partition_loads(sizes: list[int], num_shards: int) -> list[int]:
    partitions = [[0] * (num_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, a, b = sorted(partitions, key=lambda loads: loads[-1] - loads[0])
        partitions.append(sorted(map(sum, zip(a, reversed(b), strict=True))))
    return partitions[0]


def validate_shard_loads(rows: list[dict], texts: dict) -> list[int]:
    """Assert that slots are contiguous and identical texts share a shard, then return the sorted shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    loads = Counter()
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"], row["slot"])
    ):
        text = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[text].add(row["shard"])
        loads[row["shard"]] += row["size"]
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(loads.values())


def test_largest_differencing_on_textbook_example():
    assert compute_shard_loads(
        [8, 7, 6, 5, 4], largest_differencing([8, 7, 6, 5, 4], 2), 2
    ) == [14, 16]


@pytest.mark.parametrize("parts", [1, 2, 3, 8, 50])
def test_loads_match_reference_implementation(parts):
    rng = random.Random(parts)
    for count in (1, 2, 7, 40, 300):
        sizes = [rng.randrange(1, 10**40) for _ in range(count)]
        assert compute_shard_loads(
            sizes, largest_differencing(sizes, parts), parts
        ) == reference_partition_loads(sizes, parts)


def test_largest_differencing_balances_better_than_greedy():
    rng, greedy_loads = random.Random(0), [0] * 8
    sizes = [rng.randrange(1, 10**9) for _ in range(2000)]
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads(sizes, largest_differencing(sizes, 8), 8)
    assert 10 * (loads[-1] - loads[0]) < max(greedy_loads) - min(greedy_loads)


def test_multilevel_assignment_balances_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPS_PER_TASK", 24)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    texts = {n: random_text(n, 16 + n % 9) for n in range(6000)}
    texts |= dict.fromkeys(range(1, 6000, 14), random_text(1, 20)) | dict.fromkeys(
        range(0, 6000, 3), random_text(0, 20)
    )
    docs = documents(spark, texts.items())
    assigned = assign_shards(docs, 8)
    *others, largest = validate_shard_loads(collect_dicts(assigned), texts)
    assert (
        largest == 2000 * (len(texts[0].encode()) + 1)
        and len(others) == 7
        and others[-1] < 1.03 * others[0]
    )
    assert collect_tuples(assigned) == collect_tuples(
        assign_shards(docs.repartition(7), 8)
    )


def test_edge_case_rows_and_fewer_groups_than_shards(spark):
    rows = [
        (None, "é"),
        (1, "é"),
        (1, "é"),
        (2, None),
        (3, ""),
        (4, "x" * 3_000_000),
        (5, "ab"),
        (6, "cd"),
    ]
    assert validate_shard_loads(
        collect_dicts(assign_shards(documents(spark, rows), 8)), dict(rows)
    ) == [2, 3, 3, 9, 3_000_001]


def test_accepts_custom_grouping_expression(spark):
    docs = documents(
        spark,
        [(n, random_text(n, 5), "en", [None, "a", "b", "c"][n % 4]) for n in range(40)],
    )
    group_shards = {
        (doc_id % 4, shard)
        for doc_id, shard in collect_tuples(
            assign_shards(docs, 2, "source"), "doc_id", "shard"
        )
    }
    assert len(group_shards) == 4 and Counter(shard for _, shard in group_shards) == {
        0: 2,
        1: 2,
    }


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents(spark, []), 0)


def test_job_balances_bytes_and_writes_each_shard_in_slot_order(spark, data_dir, out):
    texts = {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    rows = collect_dicts(jobs.balanced_shards(spark, data_dir, out))
    loads = validate_shard_loads(rows, texts)
    assert len(rows) == len(texts) and len(loads) == 8 and loads[-1] - loads[0] < 20
    for shard in range(8):
        files = sorted(
            Path(
                get_latest_shards_version(spark, f"{out}/shards"),
                "shards.parquet",
                f"shard={shard}",
            ).glob("part-*")
        )
        written = [
            tuple(row.values())
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        shard_rows = sorted(
            (row["slot"], row["doc_id"]) for row in rows if row["shard"] == shard
        )
        assert written == [(slot, doc_id, texts[doc_id]) for slot, doc_id in shard_rows]


def test_manifest_detects_corruption_and_failed_write_keeps_previous_version(
    spark, out, tmp_path
):
    rows = [
        (None, "é"),
        (100, "é"),
        (100, "é"),
        (101, None),
        (102, ""),
        *((n, random_text(n, 5)) for n in range(40)),
    ]
    docs = documents(spark, rows)
    assigned = stage(assign_shards(docs, 5))
    version = write_shards(docs, assigned, out)
    written = read_shards(spark, version)
    assert Counter(collect_tuples(written, "doc_id", "text")) == Counter(rows)

    # Simulate corruption: drop shard 0, duplicate 1, reorder 2, and change the text of 3 without changing its length.
    corrupted = (
        written.where("shard > 0")
        .union(written.where("shard = 1"))
        .selectExpr(
            "shard",
            "if(shard = 2 AND slot < 2, 1 - slot, slot) AS slot",
            "doc_id",
            "if(shard = 3, reverse(text), text) AS text",
        )
    )
    write_parquet(corrupted, f"{tmp_path}/copy/shards.parquet", ["shard"])
    shutil.copytree(
        Path(version, "manifest.parquet"), tmp_path / "copy" / "manifest.parquet"
    )
    assert collect_tuples(
        verify_shards(spark, f"{tmp_path}/copy"), "shard", "intact"
    ) == [(n, n == 4) for n in range(5)]

    with pytest.raises(ValueError, match="1 shards in"):
        write_shards(
            documents(spark, [*rows[:-1], (39, "edited since")]), assigned, out
        )
    assert get_latest_shards_version(spark, out) == version


def test_missing_version_raises_and_empty_table_round_trips(spark, out):
    with pytest.raises(FileNotFoundError):
        get_latest_shards_version(spark, out)
    docs = documents(spark, [])
    assert (
        read_shards(spark, write_shards(docs, assign_shards(docs, 8), out)).count() == 0
    )
