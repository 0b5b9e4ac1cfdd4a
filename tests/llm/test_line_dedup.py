"""Tests for patience diff alignment and removal of duplicate line blocks."""

import random
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from morada.llm import jobs, line_dedup
from morada.llm.line_dedup import remove_shared_blocks
from morada.llm.patience import align, align_with_moves
from morada.operators import joins
from tests.llm.support import collect_by_doc_id, documents, random_text, stored
from tests.support import collect_tuples


def lines(*numbers: int) -> str:
    """Return one four-word line per number; three such lines reach the minimum block size."""
    return "".join(f"this is line {number}\n" for number in numbers)


@settings(database=None)
@given(st.text("abcdef"), st.text("abcdef"))
def test_align_pairs_equal_items_in_order(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert align(a, a) == [(i, i) for i in range(len(a))]


@settings(database=None)
@given(
    st.lists(st.integers(0, 12), unique=True), st.lists(st.integers(0, 12), unique=True)
)
def test_align_finds_longest_common_subsequence_of_unique_items(a, b):
    lcs_lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            lcs_lengths[i + 1][j + 1] = max(
                lcs_lengths[i][j] + (x == y),
                lcs_lengths[i][j + 1],
                lcs_lengths[i + 1][j],
            )
    assert len(align(a, b)) == lcs_lengths[-1][-1]


def test_align_prefers_unique_lines_over_repeated_lines():
    assert align("xxxU", "Uxxx") == [(3, 0)]
    assert align("xaxU", "xU") == [(2, 0), (3, 1)]


@settings(database=None)
@given(st.text("abcdef"), st.text("abcdef"))
def test_align_with_moves_also_matches_items_unique_in_other_sequence(a, b):
    matches = align_with_moves(a, b)
    assert set(align(a, b)) <= set(matches) and all(a[i] == b[j] for i, j in matches)
    assert {i for i, item in enumerate(a) if b.count(item) == 1} <= {
        i for i, _ in matches
    }


def test_removes_reordered_and_repeated_blocks(spark):
    rows = [
        (1, lines(1, 2, 3, 4, 5, 6)),
        (2, lines(4, 5, 6, 20, 1, 2, 3)),
        (3, lines(2, 3, 4, 30, 2, 3, 4)),
    ]
    deduped_df = remove_shared_blocks(documents(spark, rows))
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, lines(20)),
        (3, lines(30)),
    ]


def test_removes_only_blocks_with_matching_line_order(spark):
    rows = [
        (1, lines(99)),
        (2, lines(1, 2, 99, 3, 4, 5, 6)),
        (3, lines(20, 2, 99, 3, 21)),
        (4, lines(6, 5, 4, 3)),
        (5, lines(3, 30, 4, 31, 5, 32, 99)),
        (6, lines(1, 2, 99, 40, 4, 5, 6).upper().replace("\n", " \r\n\n")),
    ]
    results = collect_by_doc_id(remove_shared_blocks(documents(spark, rows)))
    assert all(
        results[doc_id]["text"] == text
        for doc_id, text in rows
        if doc_id in (1, 2, 4, 5)
    )
    assert results[3]["text"] == lines(20, 21) and results[3]["removed"] == [
        {"start": 16, "end": 62, "first_doc_id": 2}
    ]
    assert results[6]["text"].split() == ["THIS", "IS", "LINE", "40"]


def test_removes_block_whose_lines_first_occur_in_separate_documents(spark):
    long_line = f"{random_text(1, 12)}\n"
    earlier_texts = [
        lines(1),
        lines(2),
        lines(3),
        long_line,
        lines(1, 2, 3),
        long_line + lines(1),
    ]
    deduped_df = remove_shared_blocks(
        documents(
            spark,
            enumerate([*earlier_texts, lines(1, 2, 3, 9), long_line + lines(1, 8)]),
        )
    )
    assert collect_tuples(deduped_df, "doc_id", "text") == list(
        enumerate([*earlier_texts[:5], lines(1), lines(9), lines(8)])
    )


def test_removed_blocks_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [
        f"{random_text(n, size)}\n" for n, size in enumerate((1, 2, 3, 4, 5, 6, 9, 12))
    ]
    docs = [rng.choices(line_pool, k=rng.randint(0, 12)) for _ in range(300)]
    results = collect_by_doc_id(
        remove_shared_blocks(documents(spark, enumerate(map("".join, docs))))
    )
    first_doc_ids = {}
    for doc_id, doc_lines in enumerate(docs):
        shared_indices = set()
        for start, stop in combinations(range(len(doc_lines) + 1), 2):
            block = "".join(doc_lines[start:stop])
            if (
                len(block.split()) >= 10
                and first_doc_ids.setdefault(block, doc_id) < doc_id
            ):
                shared_indices.update(range(start, stop))
        assert results[doc_id]["text"] == "".join(
            line for i, line in enumerate(doc_lines) if i not in shared_indices
        )


def test_keeps_lines_the_diff_does_not_align(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "align_with_moves", lambda a, b: [])
    rows = [
        (1, lines(1, 2, 3)),
        (2, lines(1, 2, 3)),
        (3, random_text(1, 40)),
        (4, random_text(1, 40)),
    ]
    assert (
        collect_tuples(remove_shared_blocks(documents(spark, rows)), "doc_id", "text")
        == rows
    )


def test_handles_edge_case_rows_long_texts_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    long_text = lines(*range(100, 30_100))
    dup_text = f"{random_text(1, 12)}\n{lines(7)}"
    rows = [
        (None, dup_text),
        *[(1, dup_text)] * 2,
        (2, None),
        (3, ""),
        (4, long_text),
        (5, lines(8, 162, 163, 164, 9)),
        (6, long_text),
    ]
    deduped_df = remove_shared_blocks(
        documents(spark, rows + [(n, dup_text) for n in range(10, 8000)])
    )
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (None, ""),
        *rows[1:6],
        (5, lines(8, 9)),
        *((n, "") for n in (6, *range(10, 8000))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_shared_blocks(documents(spark, [])).count() == 0


def test_job_empties_duplicates_and_removes_only_previously_seen_lines(
    spark, corpus_dir
):
    results, seen_lines, seen_texts = (
        collect_by_doc_id(jobs.without_shared_blocks(spark, corpus_dir)),
        {()},
        set(),
    )
    for row in sorted(stored(corpus_dir, "documents"), key=lambda row: row["doc_id"]):
        text, result = row["text"] or "", results[row["doc_id"]]
        removed_lines = [
            line
            for span in result["removed"]
            for line in text[span["start"] : span["end"]].split("\n")
        ]
        assert all(
            tuple(line.casefold().split()) in seen_lines for line in removed_lines
        )
        assert len(result["text"] or "") == len(text) - result["removed_chars"]
        assert (
            text not in seen_texts
            or len(text.split()) < 10
            or not result["text"].strip()
        )
        seen_lines |= {tuple(line.casefold().split()) for line in text.split("\n")}
        seen_texts.add(text)
