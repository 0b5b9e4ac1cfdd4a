"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

A BPE model keeps a priority queue of adjacent symbol pairs that form a piece, and always merges the
best-ranked pair, breaking ties by leftmost position. Dropout (Provilkov et al., "BPE-Dropout", 2020)
skips some of these candidates. Here the decision comes from a hash of seed, document, position and piece
instead of a random generator, so the ids are deterministic across task retries and repartitioning.
"""

import heapq
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from morada.llm.batches import (
    GOLDEN_GAMMA,
    to_code_points,
    from_code_points,
    map_slices,
    mix64,
    mix64_scalar,
    get_texts,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NEVER = 2**19 - 1
AGENDA_WIDTHS = (4, 8, 16, 64, 512, 4096)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model, indexed by piece id. An extra id, `boundary`, separates texts."""

    spellings: pa.Array
    ranks: np.ndarray
    by_character: np.ndarray
    by_byte: np.ndarray
    pairs: pd.Index
    pair_pieces: np.ndarray
    letters: np.ndarray
    may_touch: np.ndarray
    prefix: str

    @property
    def boundary(self) -> int:
        """Sentinel id that is outside the vocabulary and never merges."""
        return len(self.spellings)

    @property
    def pair_table(self) -> dict[int, int]:
        """Mapping from pair key to merged piece id, for scalar lookups."""
        return dict(
            zip(self.pairs.tolist(), self.pair_pieces[:-1].tolist(), strict=True)
        )

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or `boundary` if the pair cannot merge."""
        return self.pair_pieces[
            self.pairs.get_indexer(left * (self.boundary + 1) + right)
        ]

    def symbols(self, texts: Sequence[str]) -> np.ndarray:
        """Map each character to a piece id, with byte fallback, and put `boundary` around every text."""
        texts = [self.prefix + text if text else "" for text in texts]
        code_points = to_code_points(" ".join(["", *texts, ""]))
        symbols = self.by_character.take(code_points, mode="clip").astype(np.int64)
        symbols[np.cumsum([0, *(len(text) + 1 for text in texts)])] = self.boundary
        unknown = np.flatnonzero(symbols < 0)
        if unknown.size:
            widths = np.ones(len(symbols), np.int64)
            widths[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points[unknown], side="right"
            )
            symbols = np.repeat(symbols, widths)
            symbols[symbols < 0] = self.by_byte[
                np.frombuffer(from_code_points(code_points[unknown]).encode(), np.uint8)
            ]
        return symbols

    def encode(
        self, texts: Sequence[str], keys: Sequence[int], dropout: float
    ) -> pa.ListArray:
        """Encode each text to piece ids, using its 64-bit key to seed the dropout."""
        pieces = _Segmentation.of(self, self.symbols(texts), keys, dropout).finish()
        is_boundary = pieces == self.boundary
        offsets = np.flatnonzero(is_boundary) - np.arange(len(texts) + 1)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pieces[~is_boundary].astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. Null or unknown ids and invalid byte sequences become U+FFFD."""
        offsets = ids.offsets.to_numpy()
        flat_ids = ids.values[offsets[0] : offsets[-1]].fill_null(-1).to_numpy()
        known_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.boundary)
        )
        _, piece_offsets, data = (
            self.spellings.take(known_ids).fill_null("�".encode()).buffers()
        )
        text_offsets, data = np.frombuffer(piece_offsets, np.int64, len(flat_ids) + 1)[
            offsets - offsets[0]
        ], bytes(data or b"")
        return [
            (
                data[start:stop].decode(errors="replace").removeprefix(self.prefix)
                if is_valid
                else None
            )
            for (start, stop), is_valid in zip(
                pairwise(text_offsets), ids.is_valid().to_pylist(), strict=True
            )
        ]


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a BPE model with byte fallback. Defaults to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    vocab_size = model.vocab_size()
    by_byte = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if vocab_size >= NEVER or not all(map(model.is_byte, by_byte)):
        raise ValueError(f"the model needs byte fallback and fewer than {NEVER} pieces")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_pieces = [
        piece
        for piece in range(vocab_size)
        if not any(check(piece) for check in special_checks)
    ]
    ids = {
        model.id_to_piece(piece).replace(SPACE_MARK, " "): piece
        for piece in normal_pieces
    }

    piece_bytes = {model.unk_id(): None} | {
        piece: bytes([byte]) for byte, piece in enumerate(by_byte)
    }
    piece_bytes |= {piece: text.encode() for text, piece in ids.items()}
    ranks = np.unique(
        [-model.get_score(piece) for piece in range(vocab_size)], return_inverse=True
    )[1]
    char_to_id = dict(enumerate(by_byte[:128])) | {
        ord(text): piece for text, piece in ids.items() if len(text) == 1
    }
    by_character = np.full(max(char_to_id) + 2, -1, np.int32)
    by_character[list(char_to_id)] = list(char_to_id.values())
    pairs = {
        ids[text[:split]] * (vocab_size + 1) + ids[text[split:]]: piece
        for text, piece in ids.items()
        for split in range(1, len(text))
        if text[:split] in ids and text[split:] in ids
    }
    bigrams = {
        (ids[a], ids[b])
        for text in ids
        for a, b in pairwise(text)
        if a in ids and b in ids
    }
    alphabet, bigram_indices = np.unique(list(bigrams), return_inverse=True)
    char_indices = np.zeros(vocab_size + 1, np.int64)
    char_indices[alphabet] = np.arange(len(alphabet)) + 1
    adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
    adjacency[*(bigram_indices.reshape(-1, 2).T + 1)] = True
    return Vocabulary(
        spellings=pa.array(
            [piece_bytes.get(piece, b"") for piece in range(vocab_size)],
            pa.large_binary(),
        ),
        ranks=np.append(ranks, NEVER).astype(np.int32),
        by_character=by_character,
        by_byte=np.array(by_byte),
        pairs=pd.Index(list(pairs)),
        pair_pieces=np.array([*pairs.values(), vocab_size]),
        letters=char_indices,
        may_touch=adjacency,
        prefix=" " if model.encode("a", out_type=str)[0].startswith(SPACE_MARK) else "",
    )


def encode_pieces(
    docs: DataFrame, model_file: str | None = None, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, `n_pieces` and whether the ids round-trip (`lossless`).

    A different seed, such as the epoch number, gives a different segmentation. Without dropout the ids
    match SentencePiece, except that text is never normalised and a literal U+2581 is encoded as bytes,
    both to avoid losing information. Null text gives null ids and empty text an empty array; both count
    0 pieces. Rows with the same `doc_id` (including null) and text get the same ids. Empty input returns
    no rows, and other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    vocabulary = load_vocabulary(model_file)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        texts = get_texts(batch)
        keys = [
            xxhash.xxh3_64_intdigest(f"{seed}:{doc_id}".encode())
            for doc_id in batch["doc_id"].to_pylist()
        ]
        ids = vocabulary.encode(texts, keys, dropout)
        return {
            "doc_id": batch["doc_id"],
            "ids": pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=batch["text"].is_null()
            ),
            "n_pieces": ids.value_lengths(),
            "lossless": [
                decoded == text
                for decoded, text in zip(vocabulary.decode(ids), texts, strict=True)
            ],
        }

    schema = "doc_id bigint, ids array<int>, n_pieces bigint, lossless boolean"
    return map_slices(docs.select("doc_id", "text"), encode_batch, schema)


def decode_pieces(encoded_df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text`. Null ids give null text, and control pieces are dropped."""
    vocabulary = load_vocabulary(model_file)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "text": vocabulary.decode(batch["ids"])}

    return map_slices(
        encoded_df.select("doc_id", "ids"), decode_batch, "doc_id bigint, text string"
    )


@dataclass(frozen=True)
class _Segmentation:
    """A batch's symbols as a doubly linked list. `proposed` holds the piece each would form with its successor."""

    vocabulary: Vocabulary
    symbols: np.ndarray
    sites: np.ndarray
    skip_below: int
    previous: np.ndarray
    following: np.ndarray
    proposed: np.ndarray

    @classmethod
    def of(
        cls,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        keys: Sequence[int],
        dropout: float,
    ) -> Self:
        positions = np.arange(len(symbols))
        boundaries = np.flatnonzero(symbols == vocabulary.boundary)
        key_offsets = np.repeat(
            np.array(keys, np.uint64) - boundaries[:-1].view(np.uint64),
            np.diff(boundaries),
        )
        position_seeds = (key_offsets + positions[:-1].view(np.uint64)) * np.uint64(
            GOLDEN_GAMMA
        )
        return cls(
            vocabulary,
            symbols,
            position_seeds,
            int(dropout * 2**63),
            positions - 1,
            positions + 1,
            np.empty_like(symbols),
        )

    def finish(self) -> np.ndarray:
        """Apply all merges, splitting the text into independent words at bigrams that occur in no piece."""
        char_indices = self.vocabulary.letters[self.symbols]
        can_merge = self.vocabulary.may_touch[char_indices[:-1], char_indices[1:]]
        ranks = np.full(len(char_indices), NEVER, np.int32)
        candidates = np.flatnonzero(can_merge)
        ranks[candidates] = self._propose(candidates)

        starts = np.flatnonzero(~can_merge) + 1
        lengths = np.diff(starts, append=len(char_indices))
        for prev_width, width in pairwise((1, *AGENDA_WIDTHS)):
            in_bucket = (prev_width < lengths) & (lengths <= width)
            if in_bucket.any():
                self._merge_side_by_side(
                    starts[in_bucket], lengths[in_bucket], width, ranks
                )
        for word in np.flatnonzero(lengths > AGENDA_WIDTHS[-1]):
            self._merge_by_heap(starts[word], lengths[word], ranks)
        return self.symbols[self.symbols >= 0]

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int, ranks: np.ndarray
    ) -> None:
        """Vectorize merges across words: each column is one word's queue, and each step pops from every column."""
        offsets = np.arange(lengths.max(), dtype=np.int32)[:, None]
        queues = (
            np.where(
                offsets < lengths, ranks.take(starts + offsets, mode="clip"), NEVER
            )
            * width
            + offsets
        )
        sentinel = NEVER * width
        while (
            active_words := np.flatnonzero((best := queues.min(axis=0)) < sentinel)
        ).size:
            word_starts = starts[active_words]
            offset = best[active_words] & (width - 1)
            left = word_starts + offset
            queues[self._merge(left) - word_starts, active_words] = sentinel
            queues[offset, active_words] = self._propose(left) * width + offset
            non_initial = np.flatnonzero(offset)
            prev_positions = self.previous[left[non_initial]]
            offset = prev_positions - word_starts[non_initial]
            queues[offset, active_words[non_initial]] = (
                self._propose(prev_positions) * width + offset
            )

    def _merge_by_heap(self, start: int, length: int, ranks: np.ndarray) -> None:
        """Apply merges in the same order using a heap, for a word too long to scan linearly at every step.

        Scalar operations are much faster on Python integers than on arrays, so the word is copied into lists.
        """
        vocabulary = self.vocabulary
        word_slice = slice(start, start + length)
        pair_table = vocabulary.pair_table
        piece_ranks = memoryview(vocabulary.ranks)
        arrays = self.symbols, self.sites, self.proposed, ranks
        symbols, position_seeds, proposed, ranks = (
            array[word_slice].tolist() for array in arrays
        )
        previous = list(range(-1, length))
        following = list(range(1, length + 1))
        width = vocabulary.boundary + 1
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank < NEVER)
        while heap:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = following[left]
            symbols[left], symbols[right], ranks[right] = proposed[left], -1, NEVER
            following[left] = following[right]
            previous[following[left]] = left
            for pos in (previous[left], left) if left else (left,):
                ranks[pos], next_pos = NEVER, following[pos]
                pair_key = (
                    symbols[pos] * width + symbols[next_pos]
                    if next_pos < length
                    else None
                )
                piece = proposed[pos] = pair_table.get(pair_key)
                if (
                    piece is not None
                    and mix64_scalar(position_seeds[pos] ^ piece) >> 1
                    >= self.skip_below
                ):
                    ranks[pos] = piece_ranks[piece]
                    heapq.heappush(heap, (ranks[pos], pos))
        self.symbols[word_slice] = symbols

    def _propose(self, left: np.ndarray) -> np.ndarray:
        """Record each symbol's merge with its successor and return the rank, or `NEVER` if invalid or dropped out."""
        pieces = self.proposed[left] = self.vocabulary.joined(
            self.symbols[left], self.symbols[self.following[left]]
        )
        ranks = self.vocabulary.ranks[pieces]
        ranks[
            mix64(self.sites[left] ^ pieces.view(np.uint64)) >> 1 < self.skip_below
        ] = NEVER
        return ranks

    def _merge(self, left: np.ndarray) -> np.ndarray:
        """Merge each symbol with its successor and return the positions of the removed symbols."""
        right = self.following[left]
        self.symbols[left], self.symbols[right] = self.proposed[left], -1
        next_positions = self.following[left] = self.following[right]
        self.previous[next_positions] = left
        return right
