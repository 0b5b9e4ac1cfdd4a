"""Tests for exact deduplication and its hash index."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from morada.llm import exact_dedup, jobs, jobs_sql
from morada.llm.corpus import read_documents
from morada.llm.exact_dedup import BucketDirectory, HashIndex, find_exact_duplicates
from morada.operators import joins
from tests.llm.support import documents, random_text, run_sql, stored
from tests.support import assert_same_rows, collect_tuples

DEDUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_directory_doubles_only_when_split_bucket_has_one_slot():
    directory = BucketDirectory(np.ones(1, np.int32)).split([1, 3])
    assert directory.slots.tolist() == [2, 2, 6, 7]
    assert directory.split([1, 2, 3]).slots.tolist() == [4, 5, 6, 7]
    assert directory.split([6]).slots.tolist() == [2, 2, 2, 2, 12, 13, 7, 7]


def test_job_matches_sql(spark, corpus_dir):
    assert_same_rows(
        jobs.exact_duplicates(spark, corpus_dir).toArrow(),
        run_sql(corpus_dir, jobs_sql.EXACT_DUPLICATES),
    )


def test_job_matches_python_reference(spark, corpus_dir):
    groups = defaultdict(list)
    for row in stored(corpus_dir, "documents"):
        text = row["text"] or ""
        groups[b"".join(text.encode().split())].append((-len(text), row["doc_id"]))
    assert collect_tuples(
        jobs.exact_duplicates(spark, corpus_dir), *DEDUP_COLUMNS, "text_sha256"
    ) == sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text).hexdigest(),
        )
        for text, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize("hash_bits", [0, 5])
def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, tiny_dir, monkeypatch, hash_bits
):
    monkeypatch.setattr(exact_dedup, "COMBINER_BYTES", 5000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result_df = find_exact_duplicates(
        read_documents(spark, tiny_dir), bucket_keys=2, hash_bits=hash_bits
    )
    assert_same_rows(result_df.toArrow(), run_sql(tiny_dir, jobs_sql.EXACT_DUPLICATES))


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    rows = [
        (None, "é b"),
        (1, "éb"),
        *[(2, "é\tb")] * 2,
        (3, "é\nb"),
        (4, "é\xa0b"),
        (5, None),
        (6, ""),
        (7, " "),
    ]
    result_df = find_exact_duplicates(
        documents(
            spark,
            [*rows, (8, long_text), (9, long_text + "\x0c"), (10, long_text + ".")],
        )
    )
    assert collect_tuples(result_df, *DEDUP_COLUMNS) == [
        *((n, 2, 5, n == 2) for n in (None, 1, 2, 3)),
        (4, 4, 1, True),
        *((n, 7, 3, n == 7) for n in (5, 6, 7)),
        *((n, 9, 2, n == 9) for n in (8, 9)),
        (10, 10, 1, True),
    ]
    assert (
        result_df.where("doc_id = 3").first()["text_sha256"]
        == hashlib.sha256("éb".encode()).hexdigest()
    )
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_incremental_dedup_extends_existing_index(spark, out):
    find_exact_duplicates(
        documents(spark, [(n, f"text {n}") for n in range(20)]),
        f"{out}/a",
        bucket_keys=8,
    )
    new_docs_df = documents(spark, [(1000 + n, f"text{n}") for n in range(10, 400)])
    result_df = find_exact_duplicates(
        new_docs_df, f"{out}/b", f"{out}/a", bucket_keys=8
    )
    assert collect_tuples(result_df.where("NOT kept"), *DEDUP_COLUMNS) == [
        (1000 + n, n, 2, False) for n in range(10, 20)
    ]

    old_index = HashIndex.load(spark, f"{out}/a")
    new_index = HashIndex.load(spark, f"{out}/b")
    bucket_sizes = [
        count
        for _, count in collect_tuples(new_index.entries.groupBy("bucket").count())
    ]
    assert (
        new_index.directory.depth > old_index.directory.depth
        and sum(bucket_sizes) == 400
        and max(bucket_sizes) <= 8
    )
    assert (
        new_index.find("t e x t 3")["keep_id"] == 3
        and old_index.find("text 300") is None
    )
