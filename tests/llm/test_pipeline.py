"""Tests for the corpus pipeline and its individual stages."""

from collections import Counter
from itertools import product

import pytest

import corpus_pipeline
from morada.llm import jobs
from morada.llm.pieces import decode_pieces
from morada.llm.stages import COLUMNS, drop_near_duplicates
from morada.operators import joins
from morada.sources.tables import write_table
from tests.llm.support import documents, labels, random_text, stored
from tests.llm.test_near_dedup import shingles
from tests.support import collect_tuples


def run_pipeline(spark, rows, work_dir):
    write_table(documents(spark, rows), work_dir, "documents")
    write_table(labels(spark, [(1, 1, 0), (2, None, None)]), work_dir, "labels")
    return corpus_pipeline.run(spark, work_dir, work_dir)


def test_each_stage_consumes_previous_stage_output(spark, out):
    shared_text = random_text(100, 30)
    rows = [
        (None, random_text(0, 300), None, None),
        *[(1, f"{random_text(1, 300)}\n{shared_text}", "en", "a")] * 2,
        (2, f"{shared_text}\n{random_text(2, 300)}", "en", "a"),
        (3, f"{random_text(1, 300)}\n{shared_text}", "en", "a"),
        (4, "changed " + random_text(2, 300), "fr", "b"),
        (5, random_text(5, 40_000), "fr", "b"),
        (6, "too short", "en", "a"),
        (7, None, "en", "a"),
        (8, "", None, "c"),
    ]
    encoded_df = run_pipeline(spark, rows, out)
    *stage_dfs, mixed_df = (
        spark.read.parquet(f"{out}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(df.columns == list(COLUMNS) for df in (*stage_dfs, mixed_df))
    assert [
        [doc_id for (doc_id,) in collect_tuples(df, "doc_id")] for df in stage_dfs
    ] == [
        [None, 1, 1, 2, 3, 4, 5],
        [None, 1, 1, 2, 4, 5],
        [None, 1, 2, 5],
    ]
    assert (
        2,
        random_text(2, 300),
        "en",
        "a",
        len(random_text(2, 300)),
    ) in collect_tuples(stage_dfs[1])
    assert Counter(doc_id for (doc_id,) in collect_tuples(mixed_df, "doc_id")) == {
        None: 3,
        1: 3,
        2: 3,
        5: 1,
    }
    assert collect_tuples(decode_pieces(encoded_df)) == collect_tuples(
        mixed_df, "doc_id", "text"
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_near_dedup_keeps_one_row_per_group_with_duplicate_ids(
    spark, out, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    text = random_text(1, 100)
    rows = [
        (1, text, "en", "a"),
        (1, text, "en", "b"),
        *[(2, f"{text} more", "en", "a")] * 2,
        (3, random_text(3, 100)),
    ]
    docs_df = write_table(
        documents(spark, [*rows, (4, None), (4, None), (5, None)]), out, "documents"
    )
    deduped_df = drop_near_duplicates(spark, docs_df, out)
    assert collect_tuples(deduped_df, "doc_id", "source") == [
        (1, "b"),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_all_stages_handle_empty_input_with_conflicting_columns(spark, out):
    write_table(labels(spark, []), out, "labels")
    write_table(documents(spark, []), out, "documents")
    for name, stage_fn in corpus_pipeline.STAGES:
        assert stage_fn(spark, documents(spark, []), out).count() == 0, name


def test_all_stages_handle_edge_case_rows_with_conflicting_columns(spark, out):
    rows = [
        (None, random_text(0, 60)),
        *[(1, random_text(1, 60))] * 2,
        (2, None),
        (3, " \n"),
        (4, random_text(4, 60_000)),
    ]
    write_table(labels(spark, []), out, "labels")
    docs_df = write_table(documents(spark, rows), out, "documents")
    stage_dfs = {
        name: stage_fn(spark, docs_df, out) for name, stage_fn in corpus_pipeline.STAGES
    }
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_tuples(df, "doc_id")]
        for name, df in stage_dfs.items()
    }
    assert ids_by_stage["quality_rules"] == [None, 1, 1, 4] and ids_by_stage[
        "near_dedup"
    ] == [None, 1, 2, 3, 4]
    assert (
        ids_by_stage["line_dedup"] == ids_by_stage["tokenize"] == [None, 1, 1, 2, 3, 4]
    )
    assert 4 in ids_by_stage["source_mix"] and not {2, 3} & set(
        ids_by_stage["source_mix"]
    )


def test_near_duplicates_and_short_documents_are_dropped_before_mixing(
    spark, data_dir, out
):
    corpus_pipeline.run(spark, data_dir, out)
    component_ids = dict(
        collect_tuples(jobs.near_duplicates(spark, data_dir), "doc_id", "component_id")
    )
    stage_dfs = (
        spark.read.parquet(f"{out}/{name}.parquet")
        for name in ("line_dedup", "near_dedup")
    )
    line_deduped, near_deduped = (
        dict(collect_tuples(df, "doc_id", "text")) for df in stage_dfs
    )
    assert (
        len(near_deduped)
        == len(set(map(component_ids.get, near_deduped)))
        < len(line_deduped) - 5
    )
    original_texts = {
        row["doc_id"]: row["text"] for row in stored(data_dir, "documents")
    }
    shingle_sets = [
        (doc_id, shingles(text))
        for doc_id in line_deduped
        for text in (line_deduped[doc_id], original_texts[doc_id])
    ]
    for dropped_id in line_deduped.keys() - near_deduped.keys():
        pairs = product(
            [a for n, a in shingle_sets if n == dropped_id],
            [b for n, b in shingle_sets if n < dropped_id],
        )
        assert any(100 * len(a & b) >= 75 * len(a | b) for a, b in pairs)
    assert min(len(text.split()) for text in near_deduped.values()) >= 50
