"""Tests for source mixing against a reference Sainte-Laguë apportionment and targets computed in SQL."""

from collections import Counter

import pytest

from morada.llm import jobs, jobs_sql
from morada.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.support import documents, random_text, collect_dicts, run_sql
from tests.support import assert_same_rows, make_df, physical_plan, collect_tuples

WEIGHTS = [
    ("big", 1.0),
    ("mid", 1.0),
    ("mid", 1.0),
    ("tiny", 5.0),
    (None, 1.0),
    ("off", float("nan")),
    ("gone", 9.0),
]
ROWS = [
    *((n, random_text(n, 20 + n % 21), None, "big") for n in range(63)),
    *((100 + n, random_text(n, 30), None, "mid") for n in range(20)),
    *[(200, random_text(0, 5), None, "tiny")] * 2,
    (None, random_text(1, 2000), None, None),
    (300, random_text(2, 30), None, "off"),
    (301, None, None, "big"),
    (302, " \t\n", None, "blank"),
]
# 4,530 words in total. "tiny" is capped at 3x its 10 words; the rest is split 1:2:1 until "mid" also reaches its cap.
TARGETS = {
    "big": 1350.0,
    "mid": 1800.0,
    "tiny": 30.0,
    None: 1350.0,
    "off": 0.0,
    "blank": 0.0,
}


def make_mix_plan(spark, rows=ROWS, seed=0):
    weights_df = make_df(spark, "source string, weight double", WEIGHTS)
    return mix_sources(
        documents(spark, rows),
        weights_df,
        block_tokens=16,
        blocks_per_shard=25,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix_plan(spark)


def test_targets_are_capped_and_excess_is_redistributed(mix):
    assert dict(collect_tuples(mix.documents, "source", "target")) == pytest.approx(
        TARGETS
    )


def test_shard_quotas_match_sainte_lague_apportionment(mix):
    allocated, expected = Counter(), Counter()
    for block in range(round(4530 / 16)):
        next_source = max(
            TARGETS, key=lambda source: TARGETS[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        expected[block // 25, next_source] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in collect_tuples(mix.quotas)
    } == expected


def test_sources_are_within_one_block_of_target_and_upsampled_evenly(mix):
    rows = collect_dicts(mix.documents)
    assert len(rows) == len(ROWS)
    for source, target in TARGETS.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) < 16
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]] or [
            0
        ]
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_spans_pack_sampled_tokens_into_blocks(mix):
    tokens_by_block = Counter()
    tokens_by_doc = Counter()
    for block, offset, tokens, doc_id in collect_tuples(
        mix.spans, "block", "offset", "tokens", "doc_id"
    ):
        assert offset == tokens_by_block[block]
        tokens_by_block[block] += tokens
        tokens_by_doc[doc_id] += tokens
    assert sum(tokens != 16 for tokens in tokens_by_block.values()) <= 2
    for doc_id, sampled_tokens in collect_tuples(mix.documents, "doc_id", "taken"):
        tokens_by_doc[doc_id] -= sampled_tokens
    assert not any(tokens_by_doc.values())


def test_repeat_whole_emits_one_row_per_rounded_epoch(spark, mix):
    plan_rows = collect_tuples(
        mix.documents.where("size > 0"), "doc_id", "taken", "size"
    )
    expected = [
        (doc_id,)
        for doc_id, taken, size in plan_rows
        for _ in range(int(taken / size + 0.5))
    ]
    assert (
        collect_tuples(mix.repeat_whole(documents(spark, ROWS), ["doc_id"])) == expected
    )


def test_sampling_depends_on_seed_not_row_order(spark, mix):
    baseline = collect_tuples(mix.documents, "doc_id", "taken")
    assert (
        collect_tuples(make_mix_plan(spark, ROWS[::-1]).documents, "doc_id", "taken")
        == baseline
    )
    assert (
        collect_tuples(make_mix_plan(spark, seed=1).documents, "doc_id", "taken")
        != baseline
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_samples_no_tokens(spark, rows):
    assert collect_tuples(
        make_mix_plan(spark, rows).documents, "doc_id", "size", "taken"
    ) == [(row[0], 0, 0) for row in rows]


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", None, source) for source in ("é", None, "b", "Z", "", "b")]
    )
    assert dict(collect_tuples(assign_cyclic_weights(docs_df, (1, 2, 3)))) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_job_meets_sql_targets_without_python_udfs(spark, corpus_dir):
    mixed_df = jobs.source_mix(spark, corpus_dir)
    assert "Python" not in physical_plan(mixed_df) and "Arrow" not in physical_plan(
        mixed_df
    )
    table = mixed_df.toArrow()
    assert_same_rows(
        table.select(range(4)), run_sql(corpus_dir, jobs_sql.SOURCE_TARGETS)
    )
    for source in (
        table.group_by(["source", "target"]).aggregate([("taken", "sum")]).to_pylist()
    ):
        assert abs(source["taken_sum"] - source["target"]) < 128
