"""Deduplicate passages by hashing lines or paragraphs and keeping only the first occurrence of each.

A passage pasted into the middle of a line shares no whole line with its origin, so every window of
words that occurs earlier is removed too. Few windows need their own row. Winnowing (Schleimer et al.,
2003) selects a content-defined seed in each, and adjacent windows with the same seed form a segment, a
second kind of unit. A segment that occurs earlier is removed entirely. Equal windows have equal seeds, so
the remaining segments are compared window by window only if they share a seed, which locates the end of
a repeat. The comparison runs within a task, so windows are shuffled and returned as runs rather than
individual rows. Among identical texts, only the first is hashed.
"""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from morada.functions.sql import with_columns, comma_separated, to_named_columns
from morada.llm.batches import (
    GOLDEN_GAMMA,
    to_code_points,
    map_rows,
    map_slices,
    run_start_mask,
    mix64,
    get_texts,
    hash_words,
)
from morada.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, rank_to_doc_id, select_with_key
from morada.llm.units import (
    UNIT_PATTERNS,
    Span,
    count_words,
    remove_spans,
    digests,
    merge_spans,
    normalize_words,
    split_units,
)
from morada.operators.joins import attach, join_with_key_counts
from morada.sources.tables import stage

WINDOW_WORDS = 32
SEED_WORDS = 14
SEGMENTS_PER_TASK = 2048

_PLACE = (*KEY_COLUMNS, "start")
_RUNS = """runs array<struct<
    seed: bigint, holders: bigint, starts: array<int>, stops: array<int>, digests: array<bigint>>>"""
_INVERSE = pow(GOLDEN_GAMMA, -1, 2**64)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = WINDOW_WORDS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Remove every `unit` ("line" or "paragraph") that occurs earlier, ordered by doc_id and then by position.

    Comparison ignores case, whitespace and the Unicode encoding of accents. Any repeat of at least
    `passage_words` words is removed from its first word to its last, even inside a unit; None compares
    whole units only. Adjacent repeats are merged into one span, and a span shorter than `min_words`
    is kept unless it is the whole text. A repeat that overlaps its own first occurrence is also kept.

    Each output row has `doc_id`, the remaining `text`, the `removed` spans in code points of the original,
    `removed_chars`, `removed_words` and the columns in `carry`; other columns are ignored. Null and blank texts
    are unchanged. Rows with the same id and text count as one document and are edited identically. Rows with a
    null id rank last, and texts that share an id are ranked by hash. Empty input returns no rows.
    """
    if unit not in UNIT_PATTERNS or (
        passage_words is not None and passage_words < WINDOW_WORDS
    ):
        raise ValueError(
            f"units are {' or '.join(UNIT_PATTERNS)}, and passages have at least {WINDOW_WORDS} words"
        )

    def select_spans_to_remove(text: str, repeats: list[dict]) -> list[Span]:
        if repeats[0]["start"] is None:
            return merge_spans(
                text,
                [
                    Span(*text_unit[:2], rank_to_doc_id(repeats[0]["origin"]))
                    for text_unit in split_units(text, unit)
                ],
            )
        spans = merge_spans(
            text,
            [
                Span(repeat["start"], repeat["stop"], rank_to_doc_id(repeat["origin"]))
                for repeat in repeats
            ],
        )
        if not (text[: spans[0].start] + text[spans[0].end :]).encode().strip():
            return spans
        return [
            span
            for span in spans
            if count_words(text[span.start : span.end]) >= min_words
        ]

    texts = select_with_key(docs, "text")
    copies = _find_duplicate_documents(docs)
    originals = attach(
        texts, copies.select(*KEY_COLUMNS), KEY_COLUMNS, KEY_COLUMNS, "left_anti"
    )
    compared = stage(
        _compare_with_first_occurrence(_stage_units(originals, unit, passage_words))
    )
    repeats = compared.where("later").select(*_PLACE, "stop", "origin")
    if passage_words is not None:
        runs = _build_window_runs(
            texts,
            _filter_shared_digest_prefix(compared.where("NOT later")),
            passage_words,
        )
        repeats = repeats.unionByName(stage(_find_repeated_windows(runs)))
    evidence = repeats.groupBy(*KEY_COLUMNS).agg(
        *to_named_columns(
            evidence="sort_array(collect_set(struct(start, stop, origin)))"
        )
    )
    return remove_spans(
        docs,
        evidence.unionByName(_build_duplicate_evidence(copies, repeats)),
        select_spans_to_remove,
        carry,
    )


def _find_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Return the key of each exact duplicate of an earlier document, with the rank of that `original`."""
    hash_columns = ["doc_version", "checksum"]
    rows = stage(
        select_with_key(docs.where("text IS NOT NULL"), "xxhash64(1, text) AS checksum")
    )
    groups = (
        rows.groupBy(*hash_columns)
        .agg(*to_named_columns(original="min(doc_rank)", members="count(*)"))
        .where("members > 1")
    )
    members = join_with_key_counts(
        rows, stage(groups), hash_columns, KEY_COLUMNS, "members"
    )
    return stage(
        members.where("doc_rank > original").select(*KEY_COLUMNS, "original").distinct()
    )


def _build_duplicate_evidence(copies: DataFrame, repeats: DataFrame) -> DataFrame:
    """Build null-bounded evidence for exact duplicates. The origin is the earliest document with any of the text."""
    origins = repeats.groupBy(
        *to_named_columns(original="doc_rank"), "doc_version"
    ).agg(*to_named_columns(origin="min(origin)"))
    with_origins = attach(
        copies, stage(origins), ["original", "doc_version"], KEY_COLUMNS, "left"
    )
    full_text_span = "struct(int(NULL) AS start, int(NULL) AS stop, least(original, origin) AS origin)"
    return with_origins.selectExpr(*KEY_COLUMNS, f"array({full_text_span}) AS evidence")


def _stage_units(texts: DataFrame, unit: str, passage_words: int | None) -> DataFrame:
    """Stage one row per unit and segment of each document, with its start, end and both halves of its digest."""

    def hash_batch(piece: pa.RecordBatch) -> dict:
        units_per_doc = [
            _hash_units(text, unit, passage_words) for text in get_texts(piece)
        ]
        doc_indices = np.repeat(
            np.arange(len(units_per_doc)), list(map(len, units_per_doc))
        )
        columns = dict(
            zip(
                ("start", "stop", "high", "low"),
                np.concatenate(units_per_doc).T.copy(),
                strict=True,
            )
        )
        return {name: piece[name].take(doc_indices) for name in KEY_COLUMNS} | columns

    return stage(
        map_slices(
            texts,
            hash_batch,
            f"{KEY_SCHEMA}, start int, stop int, high bigint, low bigint",
        )
    )


def _compare_with_first_occurrence(units: DataFrame) -> DataFrame:
    """Return candidate repeats with their `origin` document and whether they start after the first occurrence (`later`).

    Most units are unique, so counting by half of the digest filters them out before anything is sorted.
    """
    candidates = stage(_filter_shared_digest_prefix(units).drop("holders"))
    aggregates = to_named_columns(
        earliest=f"min(struct({comma_separated(KEY_COLUMNS)}, stop AS position))",
        occurrences="count(*)",
    )
    first_occurrences = stage(candidates.groupBy("high", "low").agg(*aggregates))
    matched = join_with_key_counts(
        candidates, first_occurrences, ["high", "low"], _PLACE, "occurrences"
    )
    is_later = f"struct({comma_separated(KEY_COLUMNS)}, start AS position) >= earliest"
    return matched.selectExpr(
        *_PLACE, "stop", "high", "earliest.doc_rank AS origin", f"{is_later} AS later"
    )


def _filter_shared_digest_prefix(units: DataFrame) -> DataFrame:
    """Keep units that share the first half of their digest with another, adding the count per prefix as `holders`."""
    shared_prefixes = stage(
        units.groupBy("high")
        .agg(*to_named_columns(holders="count(*)"))
        .where("holders > 1")
    )
    return join_with_key_counts(units, shared_prefixes, ["high"], _PLACE, "holders")


def _build_window_runs(texts: DataFrame, segments: DataFrame, width: int) -> DataFrame:
    """Return each segment with the bounds and digests of its windows, and a salt (`part`) that splits skewed seeds."""
    segments_by_doc = segments.groupBy(*KEY_COLUMNS).agg(
        *to_named_columns(segments="collect_set(array(start, stop, high, holders))")
    )
    hashed = map_rows(
        texts.join(segments_by_doc, list(KEY_COLUMNS)),
        lambda row: {
            "runs": _hash_segment_windows(row["text"], np.array(row["segments"]), width)
        },
        f"{KEY_SCHEMA}, {_RUNS}",
    )
    salt = f"pmod(xxhash64({comma_separated(KEY_COLUMNS)}, starts[0]), ceil(holders / {SEGMENTS_PER_TASK}))"
    return stage(
        with_columns(hashed.selectExpr(*KEY_COLUMNS, "inline(runs)"), part=salt)
    )


def _find_repeated_windows(runs: DataFrame) -> DataFrame:
    """Return the spans of windows that occur earlier, with their `origin` document.

    When a skewed seed is split into parts, each part emits its distinct windows and receives the first
    occurrence of those that appear earlier in another part. This costs one row per part, not per segment.
    """
    window_keys = ["seed", "digest"]
    skewed_windows = runs.where(f"holders > {SEGMENTS_PER_TASK}").selectExpr(
        *KEY_COLUMNS,
        "seed",
        "part",
        "inline(arrays_zip(starts, stops, digests)) AS (start, stop, digest)",
    )
    local_firsts = stage(
        skewed_windows.groupBy(*window_keys, "part").agg(
            *to_named_columns(
                own=f"min(struct({comma_separated(KEY_COLUMNS)}, stop, start))"
            )
        )
    )
    global_firsts = (
        local_firsts.groupBy(*window_keys)
        .agg(*to_named_columns(earliest="min(own)", parts="count(*)"))
        .where("parts > 1")
    )
    replicated = join_with_key_counts(
        local_firsts, stage(global_firsts), window_keys, ["part"], "parts"
    ).where("earliest < own")
    replicated = with_columns(
        replicated.select(*window_keys, "part", "earliest.*"),
        starts="array(start)",
        stops="array(stop)",
        digests="array(digest)",
    )
    run_columns = [*KEY_COLUMNS, "starts", "stops", "digests"]
    all_runs = runs.select("seed", "part", *run_columns).union(
        replicated.select("seed", "part", *run_columns)
    )
    grouped = all_runs.groupBy("seed", "part").agg(
        *to_named_columns(runs=f"collect_list(struct({comma_separated(run_columns)}))")
    )
    return map_slices(
        grouped.select("runs"),
        _find_repeated_ranges,
        f"{KEY_SCHEMA}, start int, stop int, origin bigint",
    )


def _find_repeated_ranges(piece: pa.RecordBatch) -> dict:
    """Compare the windows of each row's runs, and merge adjacent windows that start after their first occurrence."""
    runs = piece["runs"].flatten()
    run_ids = np.repeat(np.arange(len(runs)), runs.field("starts").value_lengths())
    group_ids = np.repeat(np.arange(len(piece)), piece["runs"].value_lengths())[run_ids]
    rank, version = (runs.field(name).to_numpy()[run_ids] for name in KEY_COLUMNS)
    start, stop, digest = (
        runs.field(name).flatten().to_numpy() for name in ("starts", "stops", "digests")
    )

    order = np.lexsort((stop, version, rank, digest, group_ids))
    earliest = np.empty_like(run_ids)
    is_first = run_start_mask(group_ids[order]) | run_start_mask(digest[order])
    earliest[order] = order[is_first][np.cumsum(is_first) - 1]
    repeated = np.flatnonzero(
        (rank != rank[earliest])
        | (version != version[earliest])
        | (start >= stop[earliest])
    )
    range_starts = np.flatnonzero(
        run_start_mask(run_ids[repeated])
        | run_start_mask(repeated - np.arange(len(repeated)))
    )
    return {
        "doc_rank": rank[repeated[range_starts]],
        "doc_version": version[repeated[range_starts]],
        "start": start[repeated[range_starts]],
        "stop": np.maximum.reduceat(stop[repeated], range_starts),
        "origin": np.minimum.reduceat(rank[earliest[repeated]], range_starts),
    }


def _hash_units(text: str, unit: str, passage_words: int | None) -> np.ndarray:
    """Return one row per unit and segment of a text, with its start, end and both halves of its digest."""
    units = split_units(text, unit)
    rows = np.hstack(
        [
            np.array([text_unit[:2] for text_unit in units], np.int64).reshape(-1, 2),
            digests(units),
        ]
    )
    words = list(chain.from_iterable(text_unit.words for text_unit in units))
    if passage_words is None or len(words) < passage_words:
        return rows
    return np.vstack([rows, _split_segments(text, hash_words(words), passage_words)])


def _split_segments(text: str, words: np.ndarray, width: int) -> np.ndarray:
    """Split a text into runs of windows with the same minimum-hash seed.

    Each segment's digest consists of the seed hash and a hash of all its words.
    """
    hash_range = _make_range_hasher(words)
    seeds = hash_range(slice(None, -SEED_WORDS), slice(SEED_WORDS, None))
    window_seeds = sliding_window_view(seeds, width - SEED_WORDS + 1)
    seed_indices = window_seeds.argmin(axis=1) + np.arange(len(window_seeds))
    segment_starts = np.flatnonzero(run_start_mask(seed_indices))
    segment_stops = np.append(segment_starts[1:], len(seed_indices)) + width - 1
    starts, ends = _find_word_bounds(text)
    return np.column_stack(
        [
            starts[segment_starts],
            ends[segment_stops - 1],
            seeds[seed_indices[segment_starts]],
            hash_range(segment_starts, segment_stops),
        ]
    )


def _hash_segment_windows(text: str, segments: np.ndarray, width: int) -> list[tuple]:
    """Hash the windows of `width` words in each segment, given as a row of (start, end, seed, holders)."""
    offset = segments[:, 0].min()
    text = text[offset : segments[:, 1].max()]
    starts, ends = (_find_word_bounds(text) + offset).astype(np.int32)
    hashes = _make_range_hasher(hash_words(normalize_words(text)))(
        slice(None, -width), slice(width, None)
    )
    spans = np.column_stack(
        [starts.searchsorted(segments[:, :2]) - (0, width - 1), segments[:, 2:]]
    ).tolist()
    return [
        (*seed_fields, starts[lo:hi], ends[width - 1 :][lo:hi], hashes[lo:hi])
        for lo, hi, *seed_fields in spans
        if lo < hi
    ]


def _make_range_hasher(
    words: np.ndarray,
) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """Return a function that hashes [start, stop) word ranges using the prefix sums of a polynomial rolling hash."""
    powers, inverses = (
        np.full(len(words) + 1, base, np.uint64).cumprod()
        for base in (GOLDEN_GAMMA, _INVERSE)
    )
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=prefix_sums[1:])
    return lambda starts, stops: mix64(
        (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)


def _find_word_bounds(text: str) -> np.ndarray:
    """Return the start and end offsets of the words, in code points."""
    code_points = to_code_points(f" {text} ")
    is_whitespace = (code_points == 0x20) | (
        (code_points >= 0x09) & (code_points <= 0x0D)
    )
    return np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T
