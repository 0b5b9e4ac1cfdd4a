"""Score texts for toxicity after deobfuscating them.

The classifier is a logistic regression on word prefixes and character n-grams. Features are binary and
weights are non-negative, so an insult is not diluted by a long text around it. The higher an n-gram's
log-likelihood ratio, the weaker its L2 penalty. Selected n-grams are hashed into a fixed-width weight
vector, so the model size is bounded regardless of the vocabulary size.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morada.functions.sql import with_columns, literal, to_named_columns
from morada.llm.batches import (
    map_slices,
    run_start_mask,
    mix64,
    sorted_unique,
    get_texts,
    hash_windows,
)
from morada.llm.char_cnn import sigmoid
from morada.llm.deobfuscation import (
    ORDER,
    Alphabet,
    TextRestorer,
    fit_restorer,
    restore_texts,
)
from morada.operators.joins import attach
from morada.sources.tables import stage

RUN_CHARS, STEM_CHARS = 5, range(3, 13)
GRAM_BITS, SLOT_BITS = 40, 20
# The high bits of an n-gram's hash select its slot. The six bits at each shift select a bit of the slot's Bloom filter.
FINGERPRINT_SHIFTS = (0, 6, 12)
MIN_EVIDENCE = 5.0
L2_PENALTY = 0.5
TRAINING_STEPS = 400


class NgramTable(NamedTuple):
    """Sorted hash slots of the selected n-grams, each with a 64-bit Bloom filter (`marks`) to reject collisions."""

    slots: np.ndarray
    marks: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted text restorer and a logistic regression with one weight per hash slot."""

    restorer: TextRestorer
    grams: NgramTable
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns = _find_ngram_occurrences(
            self.restorer.restore(texts), self.restorer.alphabet, self.grams
        )
        return sigmoid(self.bias + np.bincount(rows, self.weights[columns], len(texts)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_labels: int = 100_000,
) -> ToxicityModel:
    """Fit the language model on all texts, and the classifier on those whose `toxic` label is 0 or 1.

    Features are selected on at most `max_labels` labelled documents, and their weights are fitted on at most
    `max_examples` of those; both samples are hash-based. Null labels and ids are ignored, and a document is
    toxic if any of its labels is 1. Without toxic examples, every text scores below 0.5.
    """
    restorer = fit_restorer(docs)
    alphabet = restorer.alphabet
    sampled_labels = sample_labels(docs, labels, max_labels)
    labelled_df = attach(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], ["doc_id"]
    )
    restored_df = stage(restore_texts(labelled_df.select("text", "toxic"), restorer))
    ngrams, llr = _select_informative_ngrams(restored_df, alphabet)

    def extract_features(batch: pa.RecordBatch) -> dict:
        rows, columns = _find_ngram_occurrences(get_texts(batch), alphabet, ngrams)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        feature_indices = pa.ListArray.from_arrays(offsets, columns.astype(np.int32))
        return {"draw": batch["draw"], "toxic": batch["toxic"], "held": feature_indices}

    hashed_df = with_columns(restored_df, draw="xxhash64(text, toxic)")
    examples_df = map_slices(
        hashed_df, extract_features, "draw bigint, toxic boolean, held array<int>"
    )
    sample = examples_df.distinct().orderBy("draw").limit(max_examples).toArrow()
    feature_indices = sample["held"].combine_chunks()
    rows = feature_indices.value_parent_indices().to_numpy()
    columns = feature_indices.flatten().to_numpy()
    weights, bias = _fit_logistic(
        rows,
        columns,
        sample["toxic"].to_numpy(),
        L2_PENALTY * (MIN_EVIDENCE / llr) ** 2,
    )
    return ToxicityModel(
        restorer,
        NgramTable(*(column[weights > 0] for column in ngrams)),
        weights[weights > 0],
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on its full text.

    Null and empty texts get the model's minimum score. There is one output row per input row, including
    duplicates and rows with a null id. Empty input gives empty output, and other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": model.score(get_texts(batch))}

    return map_slices(
        docs.select("doc_id", "text"), score_batch, "doc_id bigint, score double"
    )


def sample_labels(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Return `doc_id` and `toxic` for up to `sample_size` labelled documents, sampled by id to avoid shuffling text."""
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_named_columns(toxic="max(toxic) = 1"))
    )
    doc_labels = stage(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Pre-filter to about twice the sample size, so the task that runs the final sort and limit stays small.
    candidates = with_columns(
        doc_labels, draw=f"pmod(xxhash64(doc_id), {max(doc_labels.count(), 1)})"
    ).where(f"draw < {2 * sample_size}")
    return stage(candidates.orderBy("draw", "doc_id").limit(sample_size).drop("draw"))


def _hash_ngrams(texts: list[str], alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word prefix and within-word character n-gram."""
    codes = alphabet.read(texts)
    is_letter = alphabet.is_letter(codes)
    codes = (codes * is_letter).astype(np.uint64)
    window_hashes = hash_windows(codes, RUN_CHARS)
    positions = [
        np.flatnonzero(
            np.logical_and.reduce(
                [is_letter[n : n + len(window_hashes)] for n in range(RUN_CHARS - 1)]
            )
        )
    ]
    hashes = [window_hashes[positions[0]]]

    cursors = np.flatnonzero(is_letter & run_start_mask(is_letter))
    prefix_hashes = np.zeros(len(cursors), np.uint64)
    for length in range(1, STEM_CHARS.stop):
        prefix_hashes = mix64(prefix_hashes + codes[cursors])
        if length in STEM_CHARS:
            positions.append(cursors)
            hashes.append(prefix_hashes)
        active = np.flatnonzero(is_letter[cursors])
        prefix_hashes = prefix_hashes[active]
        cursors = cursors[active] + 1
    rows = np.repeat(np.arange(len(texts)), [len(text) + ORDER for text in texts])
    return rows[np.concatenate(positions) - ORDER], (
        np.concatenate(hashes) >> (64 - GRAM_BITS)
    ).view(np.int64)


def _find_ngram_occurrences(
    texts: list[str], alphabet: Alphabet, ngrams: NgramTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, index into `ngrams`) pairs for the selected n-grams found in each text."""
    rows, hashes = _hash_ngrams(texts, alphabet)
    is_occupied = np.zeros(1 << SLOT_BITS, bool)
    slots = hashes >> (GRAM_BITS - SLOT_BITS)
    is_occupied[ngrams.slots] = True
    candidates = np.flatnonzero(is_occupied[slots])
    rows, hashes, columns = (
        rows[candidates],
        hashes[candidates],
        np.searchsorted(ngrams.slots, slots[candidates]),
    )
    is_match = np.logical_and.reduce(
        [
            ngrams.marks[columns] >> (hashes >> shift & 63) & 1
            for shift in FINGERPRINT_SHIFTS
        ]
    )
    return np.divmod(
        sorted_unique((rows << GRAM_BITS | columns)[is_match]), 1 << GRAM_BITS
    )


def _select_informative_ngrams(
    restored_df: DataFrame, alphabet: Alphabet
) -> tuple[NgramTable, np.ndarray]:
    """Select significant n-grams that at least quadruple the odds of a toxic label.

    Returns the n-gram table and the maximum log-likelihood ratio (LLR) in each slot.
    """
    num_toxic, num_clean = restored_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not num_toxic or not num_clean:
        return NgramTable(*np.empty((2, 0), np.int64)), np.empty(0)

    def count_ngrams(batch: pa.RecordBatch) -> dict:
        rows, hashes = _hash_ngrams(get_texts(batch), alphabet)
        rows, hashes = np.divmod(
            sorted_unique(rows << GRAM_BITS | hashes), 1 << GRAM_BITS
        )
        keys, doc_counts = np.unique(
            hashes << 1 | batch["toxic"].to_numpy(zero_copy_only=False)[rows],
            return_counts=True,
        )
        return {
            "gram": keys >> 1,
            "toxic": doc_counts * (keys & 1),
            "texts": doc_counts,
        }

    counts = map_slices(
        restored_df, count_ngrams, "gram bigint, toxic bigint, texts bigint"
    ).groupBy("gram")
    counts = counts.agg(
        *to_named_columns(toxic="sum(toxic)", clean="sum(texts - toxic)")
    )
    llr_expr = " + ".join(
        f"{label} * ln(greatest({label}, 1) / (toxic + clean) / {literal(total / (num_toxic + num_clean))})"
        for label, total in (("toxic", num_toxic), ("clean", num_clean))
    )
    candidates = with_columns(
        counts.where(f"toxic / {num_toxic} >= 4 * clean / {num_clean}"),
        evidence=llr_expr,
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))"
        for shift in FINGERPRINT_SHIFTS
    )
    by_slot = candidates.where(f"evidence >= {MIN_EVIDENCE}").groupBy(
        *to_named_columns(slot=f"gram >> {GRAM_BITS - SLOT_BITS}")
    )
    slot_table = (
        by_slot.agg(
            *to_named_columns(marks=f"bit_or({bitmask_expr})", evidence="max(evidence)")
        )
        .toArrow()
        .sort_by("slot")
    )
    return (
        NgramTable(slot_table["slot"].to_numpy(), slot_table["marks"].to_numpy()),
        slot_table["evidence"].to_numpy(),
    )


def _fit_logistic(
    rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights and per-weight L2 penalties, using projected Adam.

    A featureless pseudo-example with a soft label of 0.25 keeps the bias finite and conservative.
    """
    labels = np.append(labels, 0.25)
    weights = np.append(
        np.zeros(len(penalties)), np.log(labels.mean() / (1 - labels.mean()))
    )
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(TRAINING_STEPS):
        errors = (
            sigmoid(weights[-1] + np.bincount(rows, weights[columns], len(labels)))
            - labels
        )
        gradient = (
            np.bincount(columns, errors[rows], len(penalties))
            + penalties * weights[:-1]
        )
        gradient = np.append(gradient, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights -= (
            0.1
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        weights[:-1] = weights[:-1].clip(min=0)
    return weights[:-1], float(weights[-1])
