"""Normalize leetspeak, inserted spacing and repeated characters with a noisy-channel model.

Each observed character decodes to itself, to a letter it resembles, or to nothing. These candidates
form a lattice. The Viterbi algorithm finds the most likely path under the channel costs and a character
language model fitted on the corpus. Most characters have a single candidate, and three of those in a row
determine the model's state, so the ambiguous spans between them are decoded independently and in parallel.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morada.llm.batches import (
    to_code_points,
    from_code_points,
    map_slices,
    run_start_mask,
    slice_batches,
    get_texts,
)

# Leetspeak substitutions: the letters each digit or symbol can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
    "€": "e",
}
# Visible and invisible separators inserted to break up a word.
JOINERS = ".-_*~\u00ad\u200b\u200c\u200d"

# Channel costs, as the negative natural log of the odds of each type of obfuscation.
LOOK_ALIKE_COST = 2.5
SPACING_COST = 0.5
JOINER_COST = 2.0
STRETCH_COST = 0.7
DOUBLING_COST = 7.0

ORDER, BITS = 4, 5
SMOOTHING = 8.0
LONG_STRETCH = 256
STATE_BITS = BITS * (ORDER - 1)
# Symbol ids for everything except the letters a to z, which map to 1 to 26 regardless of accents.
_SPACE = 0
_OTHER_LETTER = 27
_DIGIT = 28
_SIGN = 29
_BETWEEN_TEXTS = "\0" * ORDER
_NOTHING = -1


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables indexed by code point. Characters outside the Basic Multilingual Plane share the last entry."""

    folded: np.ndarray
    symbols: np.ndarray
    resembles: np.ndarray

    @classmethod
    def build(cls) -> Self:
        """Build the lookup tables, folding case and width but preserving accents."""
        characters = [
            unicodedata.normalize("NFKC", chr(code)).lower() for code in range(0x10000)
        ]
        folded = np.array(
            [
                ord(text) if len(text) == 1 else code
                for code, text in enumerate(characters)
            ],
            np.int32,
        )
        substitutions = np.zeros((2, len(folded)), np.uint8)
        for character, letters in LOOK_ALIKES.items():
            substitutions[: len(letters), ord(character)] = list(letters.encode())
        return cls(
            folded,
            np.array([_classify_character(chr(code)) for code in folded], np.uint8),
            substitutions,
        )

    def read(self, texts: Sequence[str]) -> np.ndarray:
        """Return the folded code points of all texts in one array, with zero padding around each text."""
        joined = _BETWEEN_TEXTS.join(
            ["", *(text.replace("\0", " ") for text in texts), ""]
        )
        codes = to_code_points(joined).view(np.int32)
        return np.where(
            codes < len(self.folded), self.folded.take(codes, mode="clip"), codes
        )

    def symbols_of(self, codes: np.ndarray) -> np.ndarray:
        """Map code points to language model symbol ids."""
        return self.symbols.take(codes, mode="clip")

    def is_letter(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that are letters in any script."""
        symbols = self.symbols_of(codes)
        return (symbols > _SPACE) & (symbols <= _OTHER_LETTER)


@dataclass(frozen=True)
class TextRestorer:
    """Character language model and decoder. `costs` has the cost of each `ORDER`-gram's last symbol given the rest."""

    alphabet: Alphabet
    costs: np.ndarray

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        codes, in_word, skip_costs = self._lattice(self.alphabet.read(texts))
        replaceable = in_word & (
            self.alphabet.resembles[0].take(codes, mode="clip") > 0
        )
        ambiguous = np.flatnonzero(replaceable | np.isfinite(skip_costs))
        starts = ambiguous[np.diff(ambiguous, prepend=-ORDER) >= ORDER]
        stops = (
            ambiguous[np.diff(ambiguous, append=len(codes) + ORDER) >= ORDER] + ORDER
        )
        is_long = stops - starts > LONG_STRETCH
        self._viterbi(codes, replaceable, skip_costs, starts[~is_long], stops[~is_long])
        for span in map(slice, starts[is_long], stops[is_long]):
            self._viterbi_alone(codes, replaceable, skip_costs, span)
        return from_code_points(codes[codes != _NOTHING]).split(_BETWEEN_TEXTS)[1:-1]

    def _lattice(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the lattice: the code points, an in-word mask, and the cost of deleting each character.

        A word is a chain of runs of letters and look-alikes with at least one letter, so numbers are unchanged.
        Two runs are chained by one joiner, or by a short gap if both are single characters. A character
        repeated three or more times decodes to one or two, so the run is truncated to two.
        """
        is_letter = self.alphabet.is_letter(codes)
        is_word_char = is_letter | (
            self.alphabet.resembles[0].take(codes, mode="clip") > 0
        )
        skip_costs = np.full(len(codes), np.inf, np.float32)
        if not is_word_char.any():
            return codes, is_word_char, skip_costs
        starts, ends = (
            (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1).reshape(-1, 2).T
        )
        is_single = (ends - starts == 1) | (codes[starts + 1] == ord("!"))
        gaps = starts[1:] - ends[:-1]
        is_spaced = is_single[:-1] & is_single[1:] & (gaps < ORDER)
        is_joined = (gaps == 1) & np.isin(codes[ends[:-1]], to_code_points(JOINERS))
        chain_ids = np.cumsum(np.append(False, ~(is_spaced | is_joined)))
        is_word = (
            np.bincount(chain_ids, np.logical_or.reduceat(is_letter, starts)) > 0
        )[chain_ids]
        in_word = is_word_char & np.repeat(
            np.append(False, is_word), np.diff(starts, prepend=0, append=len(codes))
        )

        skip_costs[ends[:-1][is_joined & is_word[1:]]] = JOINER_COST
        for offset in range(ORDER - 1):
            skip_costs[
                ends[:-1][is_spaced & is_word[1:] & (gaps > offset)] + offset
            ] = SPACING_COST
        is_repeat = in_word & ~run_start_mask(codes)
        excess_repeats = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
        skip_costs[is_repeat] = DOUBLING_COST
        skip_costs[excess_repeats - 1] = STRETCH_COST
        return tuple(
            np.delete(column, excess_repeats) for column in (codes, in_word, skip_costs)
        )

    def _viterbi(
        self,
        codes: np.ndarray,
        replaceable: np.ndarray,
        skip_costs: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        """Decode each span in place in `codes`, vectorized over the active paths of all spans."""
        span_id = np.arange(len(starts))
        cost = np.zeros(len(starts))
        state = self._states_before(codes, starts)
        backpointers = []
        while span_id.size:
            position = starts[span_id] + len(backpointers)
            letters = (
                self.alphabet.resembles.take(codes[position], axis=1, mode="clip")
                * replaceable[position]
            )
            candidates = np.column_stack(
                [codes[position], *letters, np.full(len(position), _NOTHING, np.int32)]
            )
            channel_costs = np.column_stack(
                [
                    0 * cost,
                    *np.where(letters, LOOK_ALIKE_COST, np.inf),
                    skip_costs[position],
                ]
            )
            parent, _ = feasible = np.nonzero(np.isfinite(channel_costs))
            candidate = candidates[feasible]
            span_id = span_id[parent]
            state = state[parent]
            ngram = state << BITS | self.alphabet.symbols_of(candidate)
            is_emitted = candidate != _NOTHING
            cost = (
                cost[parent] + channel_costs[feasible] + is_emitted * self.costs[ngram]
            )
            state = np.where(is_emitted, ngram & ((1 << STATE_BITS) - 1), state)

            best = _argmin_by_key(span_id << STATE_BITS | state, cost)
            is_finished = position[parent[best]] + 1 == stops[span_id[best]]
            active = best[~is_finished]
            finished = best[is_finished]
            survivors = np.append(active, finished)
            backpointers.append(
                (
                    parent[survivors],
                    position[parent[survivors]],
                    candidate[survivors],
                    len(active),
                )
            )
            span_id = span_id[active]
            cost = cost[active]
            state = state[active]

        selected = np.empty(0, np.int64)
        for parent, position, candidate, num_active in reversed(backpointers):
            selected = np.append(selected, np.arange(num_active, len(parent)))
            codes[position[selected]] = candidate[selected]
            selected = parent[selected]

    def _viterbi_alone(
        self,
        codes: np.ndarray,
        replaceable: np.ndarray,
        skip_costs: np.ndarray,
        span: slice,
    ) -> None:
        """Scalar equivalent of `_viterbi` for one long span, which has too few active paths to be worth vectorizing.

        Each path is a (cost, backpointer) pair, and each backpointer a (candidate, previous backpointer) pair.
        """
        columns = [column[span].tolist() for column in (codes, replaceable, skip_costs)]
        candidates_by_node = {
            node: self._readings(*node) for node in set(zip(*columns, strict=True))
        }
        ngram_costs = memoryview(self.costs)
        state_mask = (1 << STATE_BITS) - 1
        paths = {int(self._states_before(codes, np.array(span.start))): (0.0, None)}
        for node in zip(*columns, strict=True):
            next_paths = {}
            candidates = candidates_by_node[node]
            for state in sorted(paths):
                path_cost, backpointer = paths[state]
                for candidate, symbol, channel_cost in candidates:
                    if candidate == _NOTHING:
                        next_state, cost = state, path_cost + channel_cost
                    else:
                        ngram = state << BITS | symbol
                        next_state = ngram & state_mask
                        cost = path_cost + channel_cost + ngram_costs[ngram]
                    if next_state not in next_paths or cost < next_paths[next_state][0]:
                        next_paths[next_state] = cost, (candidate, backpointer)
            paths = next_paths
        [(_, backpointer)] = paths.values()
        for position in reversed(range(span.start, span.stop)):
            codes[position], backpointer = backpointer

    def _readings(
        self, code: int, is_replaceable: bool, skip_cost: float
    ) -> list[tuple[int, int, float]]:
        """Return a character's candidate decodings as (code point, symbol id, channel cost) tuples."""
        letters = self.alphabet.resembles[:, code].tolist() if is_replaceable else []
        candidates = [
            (code, 0.0),
            *((letter, LOOK_ALIKE_COST) for letter in letters if letter),
            (_NOTHING, skip_cost),
        ]
        return [
            (candidate, int(self.alphabet.symbols_of(candidate)), cost)
            for candidate, cost in candidates
            if cost < math.inf
        ]

    def _states_before(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        state = np.zeros_like(starts)
        for lag in range(ORDER - 1, 0, -1):
            state = state << BITS | self.alphabet.symbols_of(codes[starts - lag])
        return state


def fit_restorer(docs: DataFrame) -> TextRestorer:
    """Fit the character n-gram model on all texts. Each task pre-aggregates its counts, at most 2 ** 20 of them."""
    alphabet = Alphabet.build()
    num_ngrams = 1 << (BITS * ORDER)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_ngrams, np.int64)
        for batch in slice_batches(batches):
            symbols = alphabet.symbols_of(alphabet.read(get_texts(batch)))
            ngrams = np.zeros(len(symbols) - ORDER + 1, np.int32)
            for offset in range(ORDER):
                ngrams = ngrams << BITS | symbols[offset : offset + len(ngrams)]
            np.add.at(totals, ngrams, 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(totals), "seen": totals[totals > 0]}
        )

    observed = (
        docs.select("text")
        .mapInArrow(count_ngrams, "gram bigint, seen bigint")
        .groupBy("gram")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros(num_ngrams)
    counts[observed[0].to_numpy()] = observed[1].to_numpy()
    probs = np.full(1 << BITS, 2.0**-BITS)
    for num_dropped_axes in reversed(range(ORDER)):
        marginal_counts = counts.reshape((1 << BITS,) * ORDER).sum(
            axis=tuple(range(num_dropped_axes))
        )
        probs = (marginal_counts + SMOOTHING * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + SMOOTHING
        )
    return TextRestorer(alphabet, -np.log(probs).astype(np.float32).ravel())


def restore_texts(docs: DataFrame, restorer: TextRestorer) -> DataFrame:
    """Replace `text` with its deobfuscated form. Nulls become empty strings, and other columns pass through."""

    def restore_batch(batch: pa.RecordBatch) -> dict:
        return dict(zip(batch.schema.names, batch.columns, strict=True)) | {
            "text": restorer.restore(get_texts(batch))
        }

    return map_slices(docs, restore_batch, docs.schema)


def _classify_character(character: str) -> int:
    base = unicodedata.normalize("NFD", character)[0]
    if "a" <= base <= "z":
        return ord(base) - ord("a") + 1
    if character.isspace() or character == "\0":
        return _SPACE
    return {"L": _OTHER_LETTER, "M": _OTHER_LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SIGN
    )


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, in ascending key order. Ties go to the first index."""
    order = np.argsort(keys, kind="stable")
    is_group_start = run_start_mask(keys[order])
    group_ids = np.cumsum(is_group_start) - 1
    min_indices = np.flatnonzero(
        costs[order]
        == np.minimum.reduceat(costs[order], np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_indices[run_start_mask(group_ids[min_indices])]]
