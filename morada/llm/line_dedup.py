"""Deduplicate blocks of lines across documents by aligning each document with earlier ones.

In every sufficiently long range of previously seen lines, the line with the lowest corpus frequency
selects a candidate (`partner`): the document where it first occurs. A document therefore has fewer
candidates than lines, regardless of the number of duplicates, and no frequency cutoff is needed.
Candidates are shuffled as pages of line hashes, never as text.

The first document to contain a line may lack the surrounding lines. Minimal blocks are therefore also
hashed as a whole. Each adds the document where it first occurs as a candidate, with an anchor (`leads`)
where the diff restarts if repeated lines caused a misalignment. Only lines aligned by the diff are removed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.llm.batches import map_rows
from morada.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, rank_to_doc_id, select_with_key
from morada.llm.patience import align_with_moves
from morada.llm.units import Span, remove_spans, digests, merge_spans, split_units
from morada.operators.joins import join_with_key_counts
from morada.sources.tables import stage

PAGE_LINES = 64
PAGE = ("partner_rank", "partner_version", "page")
_REQUESTS = (
    "requests array<struct<partner_rank: bigint, partner_version: bigint, page: int>>"
)
_LEADS = "leads array<struct<partner_rank: bigint, partner_version: bigint, shift: int, line: int, last: int>>"
_HASHED = f"""
    {KEY_SCHEMA}, n_lines int, high array<bigint>, low array<bigint>, line array<int>, last array<int>,
    words array<int>"""


def remove_shared_blocks(
    docs: DataFrame, min_block_words: int = 10, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Remove from each document every block that it shares with a document of lower doc_id.

    A block is a run of lines that are consecutive in both documents and contain at least `min_block_words`
    words; blank lines, case and whitespace are ignored. Moved and repeated blocks are also detected.
    A document is not compared with itself.

    Returns `doc_id`, the remaining `text`, the `removed` spans in code points of the original text,
    `removed_chars`, `removed_words` and the passthrough columns in `carry`; other columns are ignored. Null
    and blank texts are unchanged. Rows with the same id and text count as one document and get the same edits.
    Null ids sort last, and texts that share an id are ordered by hash. Empty input returns no rows.
    """
    if min_block_words < 1:
        raise ValueError("a block has at least one word")

    def plan_page_requests(row: dict) -> dict:
        lines = [entry for entry in row["known"] if entry["line"] == entry["last"]]
        anchors = _find_alignment_anchors(
            [entry for entry in row["known"] if entry["words"] >= min_block_words]
        )
        return {
            "requests": _select_candidate_pages(lines, anchors, min_block_words),
            "leads": anchors,
        }

    hashed_docs = stage(
        map_rows(
            select_with_key(docs, "text"),
            lambda row: _hash_lines_and_blocks(row["text"] or "", min_block_words),
            _HASHED,
        )
    )
    plans = stage(
        map_rows(
            _find_repeated_ranges(hashed_docs),
            plan_page_requests,
            f"{KEY_SCHEMA}, {_REQUESTS}, {_LEADS}",
        )
    )
    requests = plans.selectExpr(*KEY_COLUMNS, "inline(requests)")
    requested_pages = stage(
        _build_digest_pages(hashed_docs).join(
            requests.groupBy(*PAGE).agg(*to_named_columns(readers="count(*)")),
            list(PAGE),
        )
    )
    pages = join_with_key_counts(
        requests, requested_pages, PAGE, KEY_COLUMNS, "readers", width=PAGE_LINES // 8
    )
    pages = pages.groupBy(*KEY_COLUMNS).agg(
        *to_named_columns(
            pages=f"sort_array(collect_list(struct({comma_separated(PAGE)}, high)))"
        )
    )
    alignment_inputs = pages.join(plans, list(KEY_COLUMNS)).selectExpr(
        *KEY_COLUMNS, "struct(pages, leads) AS evidence"
    )
    return remove_spans(
        docs,
        alignment_inputs,
        lambda text, inputs: _find_aligned_blocks(
            text, **inputs, min_words=min_block_words
        ),
        carry,
    )


def _hash_lines_and_blocks(text: str, min_words: int) -> dict:
    """Return the hash, line range and word count of each line, followed by those of each minimal multi-line block.

    Minimal blocks are found in both directions, since a forward scan can miss short lines at the end of a block.
    """
    lines = split_units(text, "line")
    hashes = digests(lines)
    word_counts = [len(line.words) for line in lines]
    last_index = len(lines) - 1
    backward_ranges = (
        (last_index - last, last_index - first)
        for first, last in _find_minimal_ranges(word_counts[::-1], min_words)
    )
    blocks = sorted(
        (first, last)
        for first, last in {
            *_find_minimal_ranges(word_counts, min_words),
            *backward_ranges,
        }
        if first < last
    )
    block_hashes = b"".join(
        xxhash.xxh3_128_digest(hashes[first : last + 1].tobytes())
        for first, last in blocks
    )
    high, low = (
        np.frombuffer(hashes.tobytes() + block_hashes, np.int64)
        .reshape(-1, 2)
        .T.tolist()
    )
    return {
        "n_lines": len(lines),
        "high": high,
        "low": low,
        "line": [*range(len(lines)), *(first for first, _ in blocks)],
        "last": [*range(len(lines)), *(last for _, last in blocks)],
        "words": word_counts
        + [sum(word_counts[first : last + 1]) for first, last in blocks],
    }


def _find_repeated_ranges(hashed_docs: DataFrame) -> DataFrame:
    """Collect each document's lines and blocks that first occur in another document, with their origin and frequency."""
    ranges = hashed_docs.selectExpr(
        *KEY_COLUMNS, "n_lines", "inline(arrays_zip(high, low, line, last, words))"
    )
    origin_aggs = to_named_columns(
        origin=f"min(struct({comma_separated(KEY_COLUMNS)}, line, n_lines))",
        occurrences="count(*)",
    )
    origins = stage(
        ranges.groupBy("high", "low").agg(*origin_aggs).where("occurrences > 1")
    )
    duplicates = join_with_key_counts(
        ranges, origins, ["high", "low"], [*KEY_COLUMNS, "line"], "occurrences"
    )
    cross_doc_duplicates = duplicates.where(
        " OR ".join(f"origin.{name} != {name}" for name in KEY_COLUMNS)
    )
    doc_aggs = to_named_columns(
        known="sort_array(collect_set(struct(line, last, words, occurrences, origin)))"
    )
    return cross_doc_duplicates.groupBy(*KEY_COLUMNS).agg(*doc_aggs)


def _find_alignment_anchors(blocks: list[dict]) -> list[tuple[int, ...]]:
    """Merge adjacent or overlapping blocks into anchors: (candidate rank, version, line offset, first line, last line)."""
    anchors = []
    for block in blocks:
        origin = block["origin"]
        first = block["line"]
        last = block["last"]
        diagonal = origin["doc_rank"], origin["doc_version"], origin["line"] - first
        if anchors and anchors[-1][:3] == diagonal and first <= anchors[-1][4] + 1:
            first = anchors[-1][3]
            last = max(last, anchors.pop()[4])
        anchors.append((*diagonal, first, last))
    return anchors


def _build_digest_pages(hashed_docs: DataFrame) -> DataFrame:
    """Split each document's line hashes into pages. The high 64 bits are enough to compare two documents."""
    page_numbers_expr = f"sequence(0, int((size(high) - 1) div {PAGE_LINES}))"
    pages_expr = f"transform({page_numbers_expr}, page -> slice(high, page * {PAGE_LINES} + 1, {PAGE_LINES}))"
    line_hashes = with_columns(hashed_docs, high="slice(high, 1, n_lines)")
    return line_hashes.selectExpr(
        "doc_rank AS partner_rank",
        "doc_version AS partner_version",
        f"posexplode({pages_expr}) AS (page, high)",
    ).dropDuplicates(list(PAGE))


def _select_candidate_pages(
    known: list[dict], leads: list[tuple], min_words: int
) -> list[tuple[int, int, int]]:
    """Return the pages of earlier documents that overlap an anchor or a possible block around a rarest line."""
    page_ranges = {
        (rank, version, (first + offset) // PAGE_LINES, (last + offset) // PAGE_LINES)
        for rank, version, offset, first, last in leads
    }
    for run in _split_consecutive_runs(known, lambda line: [line["line"]]):
        for line in _find_rarest_lines(run, min_words):
            origin = line["origin"]
            offset = origin["line"] - line["line"]
            first, last = max(run[0]["line"] + offset, 0), min(
                run[-1]["line"] + offset, origin["n_lines"] - 1
            )
            page_ranges.add(
                (
                    origin["doc_rank"],
                    origin["doc_version"],
                    first // PAGE_LINES,
                    last // PAGE_LINES,
                )
            )
    pages = []
    for rank, version, first, last in sorted(page_ranges):
        if pages and pages[-1][:2] == (rank, version):
            first = max(first, pages[-1][2] + 1)
        pages += [(rank, version, page) for page in range(first, last + 1)]
    return pages


def _find_rarest_lines(run: list[dict], min_words: int) -> Iterator[dict]:
    """For each starting line, yield the least frequent line of the shortest range with at least `min_words` words."""
    for first, last in _find_minimal_ranges([line["words"] for line in run], min_words):
        yield min(run[first : last + 1], key=lambda candidate: candidate["occurrences"])


def _find_minimal_ranges(
    sizes: Sequence[int], min_words: int
) -> Iterator[tuple[int, int]]:
    """For each starting line, yield the inclusive bounds of the shortest range with at least `min_words` words."""
    stop = word_count = 0
    for start, size in enumerate(sizes):
        while stop < len(sizes) and word_count < min_words:
            word_count = word_count + sizes[stop]
            stop = stop + 1
        if word_count >= min_words:
            yield start, stop - 1
        word_count -= size


def _find_aligned_blocks(
    text: str, pages: list[dict], leads: list[dict], min_words: int
) -> list[Span]:
    """Return the spans to remove by diffing the shared lines against each candidate, then retrying at uncovered anchors."""
    lines = split_units(text, "line")
    hashes = digests(lines)[:, 0].tolist()
    positions_by_hash = defaultdict(list)
    anchors_by_candidate = defaultdict(list)
    for position, line_hash in enumerate(hashes):
        positions_by_hash[line_hash].append(position)
    for anchor in leads:
        anchors_by_candidate[_get_partner_key(anchor)].append(
            (range(anchor["line"], anchor["last"] + 1), anchor["shift"])
        )

    def find_common_blocks(
        doc_lines: Sequence[int], candidate_hashes: dict[int, int]
    ) -> Iterator[range]:
        candidate_lines = list(candidate_hashes)
        matches = align_with_moves(
            [hashes[line] for line in doc_lines], list(candidate_hashes.values())
        )
        for block in _split_consecutive_runs(
            [(doc_lines[i], candidate_lines[j]) for i, j in matches],
            lambda match: match,
        ):
            if sum(len(lines[line].words) for line, _ in block) >= min_words:
                yield range(block[0][0], block[-1][0] + 1)

    spans = []
    for candidate_key, candidate_pages in groupby(pages, _get_partner_key):
        candidate_hashes = dict(
            line
            for page in candidate_pages
            for line in enumerate(page["high"], page["page"] * PAGE_LINES)
        )
        shared_lines = sorted(
            position
            for line_hash in set(candidate_hashes.values())
            for position in positions_by_hash.get(line_hash, ())
        )
        blocks = list(find_common_blocks(shared_lines, candidate_hashes))
        covered_lines = set().union(*blocks)
        for anchor_lines, offset in anchors_by_candidate[candidate_key]:
            if not covered_lines.issuperset(anchor_lines):
                blocks += find_common_blocks(
                    anchor_lines,
                    {
                        line + offset: candidate_hashes[line + offset]
                        for line in anchor_lines
                    },
                )
        spans += [
            Span(
                lines[block[0]].start,
                lines[block[-1]].end,
                rank_to_doc_id(candidate_key[0]),
            )
            for block in blocks
        ]
    return merge_spans(text, spans)


def _get_partner_key(row: dict) -> tuple[int, int]:
    return row["partner_rank"], row["partner_version"]


def _split_consecutive_runs(items: list, get_indices: Callable) -> Iterator[list]:
    """Split a list into runs in which every index from `get_indices` increases by one from item to item."""
    for _, run in groupby(
        enumerate(items),
        lambda entry: [index - entry[0] for index in get_indices(entry[1])],
    ):
        yield [item for _, item in run]
