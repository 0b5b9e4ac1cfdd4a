"""Tests for subword tokenization: parity with SentencePiece and a reference BPE encoder, and lossless round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from morada.llm import jobs, pieces
from morada.llm.batches import GOLDEN_GAMMA, mix64
from tests.llm.support import documents, random_text, collect_dicts, stored
from tests.support import collect_tuples

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tand\r\nbreak\0",
    "ﬁ ½ 梦 🦜 é",
    " " * 70,
    "=" * 700,
    "x" + "ab" * 2600,
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def reference_bpe_encode(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode text by repeatedly merging the highest-scoring adjacent pair not skipped by hash-based BPE dropout."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"), 1))
    while True:
        candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:], strict=False)
        ):
            piece_id = processor.piece_to_id(left + right)
            random_value = (
                int(
                    mix64(
                        np.array(
                            [(key + position) * GOLDEN_GAMMA % 2**64 ^ piece_id],
                            np.uint64,
                        )
                    )[0]
                )
                / 2**64
            )
            if piece_id != processor.unk_id() and random_value >= dropout:
                candidates.append(
                    (-processor.get_score(piece_id), index, position, left + right)
                )
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, index, *merged = min(candidates)
        symbols[index : index + 2] = [merged]


def test_encode_without_dropout_matches_sentencepiece(vocabulary, library, tiny_dir):
    texts = EDGE_CASE_TEXTS + [row["text"] for row in stored(tiny_dir, "documents")]
    assert vocabulary.encode(texts, [0] * len(texts), 0).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("widths", [pieces.AGENDA_WIDTHS, (4,)])
@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_encode_with_dropout_matches_reference_bpe(
    vocabulary, library, monkeypatch, dropout, widths
):
    monkeypatch.setattr(pieces, "AGENDA_WIDTHS", widths)
    texts = ["the internationalization of   tokenizers", random_text(1, 9), "a" * 70]
    keys = [7, 2**64 - 3, 2**40]
    expected = [
        reference_bpe_encode(library, text, key, dropout)
        for text, key in zip(texts, keys, strict=True)
    ]
    assert vocabulary.encode(texts, keys, dropout).to_pylist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab ▁\n"), min_size=1), st.floats(0, 1))
def test_arbitrary_text_round_trips(vocabulary, texts, dropout):
    assert (
        vocabulary.decode(vocabulary.encode(texts, range(len(texts)), dropout)) == texts
    )


def test_decode_handles_special_invalid_and_null_ids(vocabulary):
    ids = pa.array(
        [[272], [1, 272, 2], None, [], [0, -4, 10**6, None], [258]],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(ids[1:]) == ["the", None, "", "�" * 4, "�"]


def test_edge_case_rows_round_trip_and_encode_deterministically_per_seed(spark):
    rows = [
        *enumerate([None, "a▁b", random_text(0, 150_000), *EDGE_CASE_TEXTS]),
        (None, "no id"),
        *[(50, random_text(1, 40))] * 2,
    ]
    encoded_df = pieces.encode_pieces(documents(spark, rows))
    assert collect_tuples(pieces.decode_pieces(encoded_df)) == collect_tuples(
        documents(spark, rows), "doc_id", "text"
    )
    result = collect_tuples(encoded_df)
    assert (
        (0, None, 0, True) in result
        and (3, [], 0, True) in result
        and result[-1] == result[-2]
    )
    assert (
        collect_tuples(pieces.encode_pieces(documents(spark, rows[::-1]).coalesce(1)))
        == result
    )
    assert (
        collect_tuples(pieces.encode_pieces(documents(spark, rows), seed=1))[-1]
        != result[-1]
    )


def test_empty_input_returns_no_rows(spark):
    assert pieces.decode_pieces(pieces.encode_pieces(documents(spark, []))).count() == 0


def test_sentencepiece_decodes_job_output(spark, corpus_dir, library):
    texts = {
        row["doc_id"]: row["text"] or "" for row in stored(corpus_dir, "documents")
    }
    rows = collect_dicts(jobs.piece_ids(spark, corpus_dir))
    assert {row["doc_id"]: library.decode(row["ids"] or []) for row in rows} == texts
    assert all(row["lossless"] for row in rows)
    assert (
        1.02
        < sum(row["n_pieces"] for row in rows)
        / sum(map(len, library.encode(list(texts.values()))))
        < 1.3
    )
