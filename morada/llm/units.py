"""Split texts into normalised, hashed lines or paragraphs, and remove spans from texts."""

import re
import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from morada.functions.sql import comma_separated, quoted
from morada.llm.batches import map_rows
from morada.llm.corpus import KEY_COLUMNS, select_with_key

# A unit includes its trailing line break.
UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]+\n?"),
    "paragraph": re.compile(r"(?:^[^\S\n]*+\S[^\n]*+\n?)++", re.MULTILINE | re.ASCII),
}

EDITED_SCHEMA = """
    doc_id bigint, text string, removed array<struct<start: bigint, end: bigint, first_doc_id: bigint>>,
    removed_chars bigint, removed_words bigint"""


class Unit(NamedTuple):
    """A line or paragraph, with its code point offsets (end exclusive) and normalised words."""

    start: int
    end: int
    words: list[bytes]


class Span(NamedTuple):
    """A range of text to remove, and the first document in which any part of it occurred."""

    start: int
    end: int
    first_doc_id: int | None


def normalize_words(text: str) -> list[bytes]:
    """Split text into NFC-normalised, case-folded words. Normalisation preserves the word count."""
    return unicodedata.normalize("NFC", text).casefold().encode().split()


def split_units(text: str, unit: str) -> list[Unit]:
    """Return the lines or paragraphs that contain at least one word."""
    matches = UNIT_PATTERNS[unit].finditer(text)
    return [
        Unit(*match.span(), words)
        for match in matches
        if (words := normalize_words(match[0]))
    ]


def digests(units: Sequence[Unit]) -> np.ndarray:
    """Return a 128-bit digest of each unit's words as two int64 values, which Spark groups faster than bytes."""
    digest_bytes = b"".join(
        xxhash.xxh3_128_digest(b" ".join(unit.words)) for unit in units
    )
    return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)


def count_words(text: str) -> int:
    """Count the words separated by ASCII whitespace."""
    return len(text.encode().split())


def merge_spans(text: str, spans: Sequence[Span]) -> list[Span]:
    """Sort spans and merge those that overlap or are separated only by whitespace."""
    merged = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and not text[merged[-1].end : span.start].encode().strip():
            first_doc_ids = {merged[-1].first_doc_id, span.first_doc_id} - {None}
            merged[-1] = Span(
                merged[-1].start,
                max(merged[-1].end, span.end),
                min(first_doc_ids, default=None),
            )
        else:
            merged.append(span)
    return merged


def remove_spans(
    docs: DataFrame,
    evidence_df: DataFrame,
    find_spans: Callable[[str, list], list[Span]],
    extra_cols: Sequence[str],
) -> DataFrame:
    """Remove from each text the sorted spans that `find_spans` returns for the text and its `evidence` list.

    The result has the columns of `EDITED_SCHEMA`, followed by any `extra_cols` not already in that schema.
    """

    def edit_row(row: dict) -> dict:
        text = row["text"]
        spans = find_spans(text, row["evidence"]) if row["evidence"] else []
        retained_ranges = zip(
            [0, *(span.end for span in spans)],
            [*(span.start for span in spans), None],
            strict=True,
        )
        return {
            "text": text and "".join(text[start:end] for start, end in retained_ranges),
            "removed": list(map(tuple, spans)),
            "removed_chars": sum(span.end - span.start for span in spans),
            "removed_words": sum(
                count_words(text[span.start : span.end]) for span in spans
            ),
        }

    schema = StructType.fromDDL(EDITED_SCHEMA)
    output_cols = list(schema.names)
    passthrough_cols = [
        quoted(name) for name in extra_cols if name.lower() not in schema.names
    ]
    keyed_df = select_with_key(
        docs,
        "doc_id",
        "text",
        f"struct({comma_separated(['doc_id', *passthrough_cols])}) AS carried",
    )
    edited_df = map_rows(
        keyed_df.join(evidence_df, list(KEY_COLUMNS), "left"),
        edit_row,
        schema.add(keyed_df.schema["carried"]),
    )
    return edited_df.selectExpr(
        *output_cols, *(f"carried.{name}" for name in passthrough_cols)
    )
