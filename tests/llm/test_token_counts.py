"""Tests comparing the block-wise separator scan with a sequential read of each token file."""

import numpy as np
import pytest

from morada.llm import jobs
from morada.llm.token_counts import count_tokens, list_token_files
from tests.support import make_df, collect_tuples


def reference_document_spans(tokens: list[int], separator: int) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(tokens):
        if token == separator:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 7), (">u4", 64), ("<u2", 1 << 21)]
)
def test_counts_documents_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    files = {
        "mixed 100%.bin": np.random.default_rng(0)
        .choice([1, 256, 257, 5], 600)
        .tolist(),
        "long.bin": [257, *[9] * 5000, 257, 257],
        "open.bin": [256, 1] * 50,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\1" * (name == "open.bin")
        )
    (tmp_path / "notes.txt").write_text("not tokens")

    listing = list_token_files(spark, str(tmp_path))
    dirty_listing = listing.union(listing).union(
        make_df(spark, "path string, length bigint", [(None, 8), ("unknown", None)])
    )
    counts = count_tokens(
        dirty_listing.selectExpr("*", "0 AS document", "0 AS ends"),
        257,
        dtype,
        block_tokens,
    )
    expected = [
        (f"file:{tmp_path / name}", *row)
        for name in sorted(files)
        for row in reference_document_spans(files[name], 257)
    ]
    assert collect_tuples(counts) == expected


def test_handles_no_files_and_rejects_out_of_range_separator(spark, tmp_path):
    files = list_token_files(spark, str(tmp_path))
    assert count_tokens(files, 0).count() == 0
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(files, 70_000)


def test_job_scans_tokens_directory(spark, tmp_path):
    (partition_dir := tmp_path / "tokens" / "day=1").mkdir(parents=True)
    tokens = [4, 5, jobs.END_OF_TEXT, jobs.END_OF_TEXT, 6]
    np.array(tokens, "<u2").tofile(partition_dir / "a.bin")
    assert collect_tuples(
        jobs.token_counts(spark, str(tmp_path)).drop("path")
    ) == reference_document_spans(tokens, jobs.END_OF_TEXT)
