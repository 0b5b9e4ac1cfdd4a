"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from morada.llm import components, jobs, jobs_sql, near_dedup
from morada.llm.near_dedup import find_near_duplicates
from morada.llm.sketches import Sketcher, estimate_similarity
from morada.operators import joins
from morada.sources.tables import stage
from tests.llm.support import documents, random_text, run_sql
from tests.support import assert_same_rows, make_df, collect_tuples


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def similar_pairs(shingle_sets: list[set]) -> list[tuple[int, int]]:
    pairs = combinations(range(len(shingle_sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    component_ids = list(range(num_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["x", "y", random_text(rng.randrange(10**9), 1)]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled() -> list[str]:
    """Return chains of edited copies above and below the similarity threshold, plus texts dominated by shared boilerplate."""
    rng = random.Random(0)
    texts = [random_text(0, 120)]
    while len(texts) < 250:
        texts.append(edited(rng.choice(texts), rng.randint(1, 6), rng))
    return texts + [
        f"{random_text(1000 + n, n % 40)} {random_text(1, 70)}" for n in range(150)
    ]


def test_components_match_brute_force_with_salted_joins(spark, tangled, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    expected = reference_connected_components(
        len(tangled), similar_pairs(list(map(shingles, tangled)))
    )
    result_df = find_near_duplicates(documents(spark, enumerate(tangled)))
    assert collect_tuples(result_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


def test_shingle_filter_keeps_all_cross_group_edges_with_few_false_positives(
    spark, tangled
):
    shingle_rows = [
        (n, Sketcher().shingles(text).view(np.int64)) for n, text in enumerate(tangled)
    ]
    groups_df = make_df(
        spark, "node bigint, root bigint", [(n, n // 3) for n in range(len(tangled))]
    )
    pairs_df = near_dedup._find_cross_group_candidates(
        groups_df,
        make_df(spark, "node bigint, shingles array<bigint>", shingle_rows),
        75,
    )
    candidates = {(min(pair), max(pair)) for pair in collect_tuples(pairs_df)}
    edges = {
        (a, b)
        for a, b in similar_pairs(list(map(shingles, tangled)))
        if a // 3 != b // 3
    }
    assert (
        edges <= candidates
        and len(candidates) < 3 * len(edges)
        and all(a // 3 != b // 3 for a, b in candidates)
    )


def make_templated_texts(count: int) -> tuple[list[str], list[tuple[int, int]]]:
    """Return texts generated from one template and their near-duplicate pairs, found by brute force.

    The template has 20 slots with 4 possible values each. A few texts leave some slots unchanged.
    """
    rng = random.Random(count)
    template = random_text(0, 300).split()
    texts = []
    for n in range(count):
        slots = rng.sample(range(7, 300, 15), 20 if n % 200 else rng.randint(5, 15))
        texts.append(
            " ".join(
                f"slot{pos}value{rng.randrange(4)}" if pos in slots else template[pos]
                for pos in range(300)
            )
        )
    shingle_sets = list(map(shingles, texts))
    incidence = np.array(
        [
            [shingle in doc_shingles for doc_shingles in shingle_sets]
            for shingle in set().union(*shingle_sets)
        ],
        np.float32,
    )
    is_similar = 175 * (incidence.T @ incidence) >= 75 * np.add.outer(
        *[incidence.sum(axis=0)] * 2
    )
    return texts, list(map(tuple, np.argwhere(np.triu(is_similar, 1)).tolist()))


def test_templated_texts_match_brute_force_with_bounded_candidate_pairs(
    spark, monkeypatch
):
    (texts, edges), candidate_counts, original_links = (
        make_templated_texts(1200),
        [],
        near_dedup._PairVerifier.links,
    )

    def count_and_verify(verifier, pairs_df):
        pairs_df = stage(
            pairs_df.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
        )
        candidate_counts.append(pairs_df.count())
        return original_links(verifier, pairs_df)

    monkeypatch.setattr(near_dedup._PairVerifier, "links", count_and_verify)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_tuples(result_df, "doc_id", "component_id") == list(
        enumerate(reference_connected_components(len(texts), edges))
    )
    *leader_pair_counts, cross_group_pair_count = candidate_counts
    assert (
        len(edges) > 500
        and sum(leader_pair_counts) <= 48 * 1200
        and cross_group_pair_count < 0.1 * 1200 * 1199 / 2
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    rows = [
        (None, "two WORDS"),
        *[(1, "Two\twords")] * 2,
        (2, "two words more"),
        (3, None),
        (4, " "),
        (5, " "),
        (6, long_text),
        (7, "new " + long_text),
        (8, "a b c d e f g h"),
        (9, "a b c d e f g"),
        (10, "É"),
        (11, "é"),
    ]
    assert collect_tuples(
        find_near_duplicates(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ) == [
        (None, 1, 1, False),
        *[(1, 1, 1, True)] * 2,
        (2, 1, 2, True),
        *((n, 0, n, True) for n in (3, 4, 5)),
        (6, 99_996, 6, True),
        (7, 99_997, 6, False),
        (8, 4, 8, True),
        (9, 3, 8, False),
        *((n, 1, n, True) for n in (10, 11)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_odd_sketch_estimates_are_most_accurate_at_high_similarity(spark):
    rng, rows = random.Random(1), []
    for n in range(300):
        texts = [random_text(n, 300), edited(random_text(n, 300), n % 12, rng)]
        a, b = map(shingles, texts)
        rows.append(
            (len(a & b) / len(a | b), *Sketcher().sketch(texts)["parity"].to_pylist())
        )
    pairs_df = make_df(spark, "truth double, a array<bigint>, b array<bigint>", rows)
    jaccard, estimate = np.array(
        collect_tuples(
            pairs_df.selectExpr("truth", f"{estimate_similarity('a', 'b')} AS estimate")
        )
    ).T
    errors = estimate - jaccard
    assert (
        abs(errors.mean()) < 0.005
        and errors[jaccard > 0.9].std() < 0.015 < errors[jaccard < 0.8].std() < 0.04
    )
    assert (estimate[jaccard >= 0.75] > Sketcher().least_estimate).all()


def test_components_too_large_for_one_task_are_merged_iteratively(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    path = random.Random(2).sample(range(80), 80)
    edges = [
        *zip(path, path[1:], strict=False),
        *((n, n + 1) for n in range(80, 95)),
        *((n, 130) for n in range(100, 131)),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(reference_connected_components(131, edges))
        if node != root
    ]
    assert (
        collect_tuples(
            components.connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_job_matches_sql(spark, corpus_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, corpus_dir).toArrow(),
        run_sql(corpus_dir, jobs_sql.NEAR_DUPLICATES),
    )
