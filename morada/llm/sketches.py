"""MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash sample. Samples that two sets share cancel in the XOR of
their sketches, so the remaining bits count the samples that differ. Similar sets differ in few samples,
so the estimate is most precise at high similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from morada.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    sorted_unique,
    hash_windows,
    hash_words,
)

NUM_SAMPLES = 240
SKETCH_BITS = 1024
SHINGLE_BATCH_SIZE = 256
MAX_MISS_RATE = 1e-5
SCREEN_DEVIATIONS = 5

SKETCH_SCHEMA = (
    "set_digest binary, n_shingles bigint, bands array<bigint>, parity array<bigint>"
)


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches for finding sets of `shingle_words`-grams with a Jaccard similarity of at least `percent`."""

    percent: int = 75
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 5 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the similarity lies between 5 and 100 percent, and a shingle has a word or more"
            )

    @property
    def band_rows(self) -> int:
        """The most rows per band that keep the false negative rate at the threshold within `MAX_MISS_RATE`."""
        divisors = (
            rows for rows in range(1, NUM_SAMPLES + 1) if NUM_SAMPLES % rows == 0
        )
        return max(
            rows
            for rows in divisors
            if (1 - (self.percent / 100) ** rows) ** (NUM_SAMPLES // rows)
            <= MAX_MISS_RATE
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimate for a candidate pair: the threshold minus a margin for sampling and sketch noise."""
        similarity = self.percent / 100
        variance = (
            similarity * (1 - similarity) / NUM_SAMPLES
            + 4 * (1 - similarity) ** 2 / SKETCH_BITS
        )
        return similarity - SCREEN_DEVIATIONS * math.sqrt(variance) - 1 / NUM_SAMPLES

    def shingles(self, text: str | None) -> np.ndarray:
        """Return the sorted, distinct shingle hashes, with A-Z lowercased. A short text forms a single shingle."""
        hashes = hash_words((text or "").encode().lower().split())
        return (
            sorted_unique(hash_windows(hashes, min(self.shingle_words, len(hashes))))
            if len(hashes)
            else hashes
        )

    def sketch(self, texts: list[str]) -> dict:
        """Compute the `SKETCH_SCHEMA` columns for a batch of texts."""
        salts = mix64(
            (np.arange(1, NUM_SAMPLES + 1) + self.seed * NUM_SAMPLES).astype(np.uint64)
            * np.uint64(GOLDEN_GAMMA)
        )
        multipliers = salts.astype(np.uint32) | 1
        shingle_sets = list(map(self.shingles, texts))
        signatures = np.full((len(shingle_sets), NUM_SAMPLES), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            for offset in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                odd_hashes = (
                    shingles[offset : offset + SHINGLE_BATCH_SIZE, None].astype(
                        np.uint32
                    )
                    | 1
                )
                np.minimum(
                    signature, (odd_hashes * multipliers).min(axis=0), out=signature
                )

        samples = mix64(signatures + salts)
        bit_indices = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
            len(shingle_sets)
        )[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(shingle_sets) * SKETCH_BITS
        )
        return {
            "set_digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "n_shingles": list(map(len, shingle_sets)),
            "bands": _to_list_array(
                samples.reshape(len(shingle_sets), -1, self.band_rows).sum(axis=2)
            ),
            "parity": _to_list_array(
                np.packbits(flip_counts & 1).reshape(len(shingle_sets), -1)
            ),
        }


def estimate_similarity(a: str, b: str) -> str:
    """Return a SQL expression that estimates Jaccard similarity from the popcount of two sketches' XOR."""
    hamming_distance = " + ".join(
        f"bit_count({a}[{word}] ^ {b}[{word}])" for word in range(SKETCH_BITS // 64)
    )
    parity_bias = f"greatest(1 - 2 * ({hamming_distance}) / {SKETCH_BITS}, 1e-9)"
    return f"greatest(1 + {SKETCH_BITS} / {4 * NUM_SAMPLES} * ln({parity_bias}), 0D)"


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    rows = rows.view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )
