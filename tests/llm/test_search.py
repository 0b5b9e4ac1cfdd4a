"""Tests for BM25 search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morada.llm import jobs, jobs_sql, search
from morada.llm.corpus import BENCHMARK_SCHEMA
from morada.llm.shared_sums import SharedSumGraph
from morada.operators import joins
from tests.llm.support import CONFLICTING_COLUMNS, documents, random_text, run_sql
from tests.support import assert_same_rows, make_df, collect_tuples


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(
    docs: list[tuple], queries: list[tuple], top_k: int = 20, k1: int = 12, b: int = 25
) -> Counter:
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    total_length = sum(tf.total() for _, tf in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    hits = Counter()
    for item_id, text in queries:
        scored_docs = []
        for doc_id, tf in term_freqs:
            length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_length
            term_scores = (
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in extract_terms(text)
                if t in tf
            )
            scored_docs.append((-sum(term_scores), doc_id is None, doc_id))
        top_docs = enumerate(sorted(scored_docs)[:top_k], 1)
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in top_docs
            if neg_score
        )
    return hits


def found(spark, docs: list[tuple], queries: list[tuple], *search_args) -> Counter:
    queries_df = make_df(spark, BENCHMARK_SCHEMA, queries).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    return Counter(
        collect_tuples(search.search(documents(spark, docs), queries_df, *search_args))
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12))
def test_shared_sum_graph_computes_all_sums_without_extra_additions(addend_sets):
    addends = sorted(set().union(*addend_sets))
    incidence = np.array(
        [[addend in addend_set for addend in addends] for addend_set in addend_sets]
    )
    graph = SharedSumGraph.mine(*np.nonzero(incidence))
    values = np.random.default_rng(0).integers(1, 10**12, (len(addends), 3))
    assert (
        graph.evaluate(*np.nonzero(values), values.ravel(), 3) == incidence @ values
    ).all()
    assert graph.additions <= incidence.sum() - len(addend_sets)


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-3, 9), st.integers(0, 3), st.integers(0, 1))),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_top_k_collector_handles_ties_and_duplicates_in_any_order(
    rows, top_k, batch_size
):
    collector = search._TopKCollector(2, top_k)
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    for start in range(0, len(rows), batch_size):
        collector.offer(
            columns[1:, start : start + batch_size],
            columns[0, start : start + batch_size],
        )
    expected = [
        sorted((-row[1 + query], row[0]) for row in rows if row[1 + query])[:top_k]
        for query in (0, 1)
    ]
    assert collector.settle().T.tolist() == [
        [query, doc_id, -score] for query in (0, 1) for score, doc_id in expected[query]
    ]


def test_top_k_collector_discards_later_ties_with_kth_score():
    collector = search._TopKCollector(3, 20)
    for doc_ids in (np.arange(20), np.arange(20, 30)):
        collector.offer(np.full((3, len(doc_ids)), 7), doc_ids)
    assert collector.waiting == 0 and np.hstack(collector.hits).shape == (3, 60)


def test_nested_term_sets_reuse_partial_sums():
    incidence = np.tril(np.ones((64, 64), bool))
    graph = SharedSumGraph.mine(*np.nonzero(incidence))
    assert len(graph.levels) > 2 and graph.additions < (incidence.sum() - 64) / 8


@pytest.mark.parametrize("cramped", [False, True])
def test_ranking_matches_brute_force_regardless_of_block_size(
    spark, monkeypatch, cramped
):
    if cramped:
        limits = {
            "ITEMS_PER_BLOCK": 12,
            "TERMS_PER_BLOCK": 90,
            "ACCUMULATORS_AT_ONCE": 500,
            "SIEVE_BITS": 70,
        }
        for name, value in limits.items():
            monkeypatch.setattr(search, name, value)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    words = random_text(0, 90).split()

    def make_zipf_text(max_words: int) -> str:
        return " ".join(
            rng.choices(
                words, [1 / n for n in range(1, 91)], k=rng.randint(0, max_words)
            )
        )

    docs = [
        (n, make_zipf_text(60) if n % 3 else f"{words[0]} {words[5]}")
        for n in range(400)
    ]
    queries = [(n, make_zipf_text(25)) for n in range(30)]
    assert found(spark, docs, queries, 7, search.Bm25(9, 40)) == brute_force_bm25(
        docs, queries, 7, 9, 40
    )


def test_handles_edge_case_rows(spark):
    docs = [
        (None, "Café, CAFÉ_x"),
        *[(1, "café CAFÉ-x")] * 2,
        (2, None),
        (3, " ...\x00"),
        (4, f"{random_text(1, 300_000)} x"),
        (5, "a b 🦜 42"),
    ]
    queries = [
        (None, "x X x"),
        (1, "cafÉ"),
        (2, None),
        (3, "?!"),
        (4, "unknown"),
        (5, random_text(1, 30_000)),
        (6, "a 🦜"),
    ]
    assert found(spark, docs, queries + queries[:2]) == brute_force_bm25(docs, queries)
    assert found(spark, docs, [(1, "x"), (1, "42")]) == brute_force_bm25(
        docs, [(1, "x 42")]
    )


def test_term_in_every_document_scores_zero(spark):
    assert not found(spark, [(n, f"the {n}") for n in range(600)], [(1, "the")])


def test_handles_empty_inputs_and_rejects_invalid_parameters(spark):
    for docs, queries in (
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
    ):
        assert not found(spark, docs, queries)
    with pytest.raises(ValueError, match="at least one"):
        found(spark, [], [], 0)
    with pytest.raises(ValueError, match="percent"):
        search.Bm25(b_percent=101)


def test_job_matches_sql(spark, corpus_dir):
    actual = jobs.benchmark_matches(spark, corpus_dir).toArrow()
    assert_same_rows(actual, run_sql(corpus_dir, jobs_sql.BENCHMARK_MATCHES))
