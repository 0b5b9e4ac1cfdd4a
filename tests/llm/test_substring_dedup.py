"""Tests for line, paragraph and passage deduplication."""

import random
import re

import pytest

from morada.llm import jobs, substring_dedup
from morada.llm.corpus import read_documents
from morada.llm.substring_dedup import remove_repeated_units
from morada.operators import joins
from tests.llm.support import collect_by_doc_id, documents, random_text, stored
from tests.support import collect_tuples


def test_line_dedup_with_salted_joins_matches_sequential_scan(
    spark, corpus_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    deduped = collect_by_doc_id(
        remove_repeated_units(read_documents(spark, corpus_dir), passage_words=None)
    )
    seen = {()}
    for row in sorted(stored(corpus_dir, "documents"), key=lambda row: row["doc_id"]):
        expected_lines = []
        for line in (row["text"] or "").split("\n"):
            if (words := tuple(line.casefold().split())) not in seen:
                seen.add(words)
                expected_lines.append(line)
        assert [
            line
            for line in (deduped[row["doc_id"]]["text"] or "").split("\n")
            if line.strip()
        ] == expected_lines


def test_handles_edge_case_rows_and_reports_original_offsets(spark):
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    rows = [
        (None, "café au lait\nno id"),
        *[(1, "Café au lait\nown\nown")] * 2,
        (2, "🦜 new\n  CAFÉ  AU LAIT\r\n\nown\nend"),
        (3, None),
        (4, " \n"),
        (5, long_text),
        (6, "line 59999\nlast"),
    ]
    deduped = remove_repeated_units(
        documents(spark, rows), carry=("n_chars", "removed")
    )
    spans = deduped.selectExpr(
        "doc_id",
        "text",
        "removed.start",
        "removed.end",
        "removed.first_doc_id",
        "n_chars",
    )
    assert collect_tuples(spans) == [
        (None, "no id", [0], [13], [1], 18),
        *[(1, "Café au lait\nown\n", [17], [20], [1], 20)] * 2,
        (2, "🦜 new\nend", [6], [29], [1], 32),
        (3, None, [], [], [], None),
        (4, " \n", [], [], [], 2),
        (5, long_text, [], [], [], len(long_text)),
        (6, "last", [0], [11], [5], 15),
    ]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    docs = documents(
        spark, [(1, "a b\nc\n\nd"), (2, "x\n \na\nb c\n\nd\ne"), (3, "y\n\nd")]
    )
    deduped = remove_repeated_units(docs, "paragraph", min_words=2)
    assert collect_tuples(deduped, "text") == [
        ("a b\nc\n\nd",),
        ("x\n \n\nd\ne",),
        ("y\n\nd",),
    ]


def test_inline_passages_are_removed_from_all_but_first_document(spark):
    passages = [random_text(-n - 1000, 50 + n) for n in range(12)]
    parts = [
        (random_text(n, 20 + n % 7), passages[n % 12], random_text(n + 500, 30))
        for n in range(48)
    ]
    deduped = collect_by_doc_id(
        remove_repeated_units(
            documents(spark, enumerate(map(" ".join, parts))), min_words=32
        )
    )
    for n, (prefix, passage, suffix) in enumerate(parts):
        assert deduped[n]["text"].startswith(prefix) and deduped[n]["text"].endswith(
            suffix
        )
        assert [span["first_doc_id"] for span in deduped[n]["removed"]] == [n % 12] * (
            n >= 12
        )
        assert n < 12 or deduped[n]["removed_words"] >= max(
            32, len(passage.split()) - 36
        )


def test_inline_passages_are_removed_at_exact_word_boundaries(spark):
    passages = [random_text(1000 + size, size) for size in range(31, 71)]
    parts = [
        (random_text(n, 25), passages[n % 40], random_text(n + 500, 25))
        for n in range(80)
    ]
    deduped = collect_by_doc_id(
        remove_repeated_units(
            documents(spark, enumerate(map(" ".join, parts))), min_words=32
        )
    )
    for n, (prefix, passage, suffix) in enumerate(parts):
        assert deduped[n]["text"] == " ".join(
            [prefix, "" if n > 40 else passage, suffix]
        )


@pytest.mark.parametrize("segments_per_task", [3, substring_dedup.SEGMENTS_PER_TASK])
def test_removed_windows_match_brute_force_search(
    spark, monkeypatch, segments_per_task
):
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_TASK", segments_per_task)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    sources = [
        random_text(size, size).split() * (200 // size)
        for size in (1, 3, 20, 33, 40, 200)
    ]
    texts = [[f"own{n}"] for n in range(120)]
    for words in texts:
        for source in rng.choices(sources, [1, 1, 1, 1, 1, 5], k=3):
            words += source[rng.randrange(150) :][: rng.randint(10, 100)]
    rows = list(enumerate(map(" ".join, texts)))
    deduped = collect_by_doc_id(
        remove_repeated_units(documents(spark, rows + rows[::7]))
    )
    first_occurrence_ends = {}
    for n, words in enumerate(texts):
        duplicate_positions = set()
        for start in range(len(words) - 31):
            if first_occurrence_ends.setdefault(
                tuple(words[start : start + 32]), (n, start + 32)
            ) <= (n, start):
                duplicate_positions.update(range(start, start + 32))
        assert deduped[n]["text"].split() == [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]


def test_job_removes_long_duplicates_and_preserves_unique_text(spark, tiny_dir):
    deduped = collect_by_doc_id(jobs.without_repeated_passages(spark, tiny_dir))
    first_occurrence_ends = {}
    seen_lines = set()
    for row in sorted(stored(tiny_dir, "documents"), key=lambda row: row["doc_id"]):
        words, duplicate_sizes = row["text"].casefold().split(), set()
        for size, start in (
            (size, start) for size in (32, 50) for start in range(len(words) - size + 1)
        ):
            first_end = first_occurrence_ends.setdefault(
                tuple(words[start : start + size]), (row["doc_id"], start + size)
            )
            duplicate_sizes |= {size} if first_end <= (row["doc_id"], start) else set()
        doc_lines = row["text"].casefold().split("\n")
        if 50 in duplicate_sizes:
            assert deduped[row["doc_id"]]["removed_words"] >= 32
        elif not duplicate_sizes and len(set(doc_lines) - seen_lines) == len(doc_lines):
            assert deduped[row["doc_id"]]["text"] == row["text"]
        seen_lines |= set(doc_lines)


def test_job_removed_spans_match_sequential_scan(spark, corpus_dir):
    deduped = collect_by_doc_id(jobs.without_repeated_passages(spark, corpus_dir))
    first_occurrence_ends = {}
    for row in sorted(stored(corpus_dir, "documents"), key=lambda row: row["doc_id"]):
        text, merged_spans = row["text"] or "", []
        words = list(re.finditer(r"\S+", text, re.ASCII))
        units = [
            (*line.span(), "line")
            for line in re.finditer(r"[^\n]+\n?", text)
            if line[0].strip()
        ]
        units += [
            (first.start(), last.end(), "window")
            for first, last in zip(words, words[31:], strict=False)
        ]
        for start, end, kind in sorted(units):
            dedup_key = kind, *text[start:end].casefold().split()
            if first_occurrence_ends.setdefault(dedup_key, (row["doc_id"], end)) <= (
                row["doc_id"],
                start,
            ):
                if merged_spans and not text[merged_spans[-1][1] : start].strip():
                    start, end = merged_spans[-1][0], max(end, merged_spans.pop()[1])
                merged_spans.append((start, end))
        expected_spans = [
            (start, end)
            for start, end in merged_spans
            if len(text[start:end].split()) >= min(32, len(words))
        ]
        assert [
            (span["start"], span["end"]) for span in deduped[row["doc_id"]]["removed"]
        ] == expected_spans


def test_staged_row_counts_are_bounded_for_exact_and_near_duplicates(
    spark, monkeypatch
):
    row_counts = []
    original_stage = substring_dedup.stage

    def stage_and_count(df):
        row_counts.append((staged := original_stage(df)).count())
        return staged

    monkeypatch.setattr(substring_dedup, "stage", stage_and_count)
    words = random_text(0, 200).split()
    near_duplicates = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(3000)
    ]
    for texts, max_rows_per_text in (
        ([" ".join(words)] * 3000, 1),
        (near_duplicates, 25),
    ):
        row_counts.clear()
        deduped = remove_repeated_units(documents(spark, enumerate(texts)))
        assert deduped.where("removed_words >= 135").count() == 2999 and max(
            row_counts
        ) <= max_rows_per_text * len(texts)


def test_job_empties_short_duplicate_documents_but_keeps_short_partial_duplicates(
    spark, tmp_path
):
    short_text = f"{random_text(1, 4)}\n{random_text(2, 25)}"
    rows = [
        (1, short_text),
        (2, short_text),
        (3, f"\n{short_text.upper()}\n\n"),
        (4, f"{short_text}\nnew end"),
        (5, f"new start\n{short_text}"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    deduped = jobs.without_repeated_passages(spark, str(tmp_path))
    assert collect_tuples(deduped, "doc_id", "text") == [
        rows[0],
        (2, ""),
        (3, "\n\n"),
        *rows[3:],
    ]


def test_handles_empty_input_and_rejects_unknown_unit(spark):
    assert remove_repeated_units(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="line or paragraph"):
        remove_repeated_units(documents(spark, []), "page")
