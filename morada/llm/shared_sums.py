"""Compute many sums over the same addends using common subexpression elimination.

Addends that occur in exactly the same sums form a set with a single accumulator. Then, in each round,
the accumulator pairs shared by the most sums are replaced by their subtotals (Paar, 1997). The result is a
directed acyclic graph from the sets, through increasingly large shared subtotals, to the sums.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np

_NODE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SharedSumGraph:
    """A DAG of shared subtotals. Nodes are numbered from 0: first the addend `sets`, then the subtotals by level.

    `set_of` maps each addend to its set. Each entry of `levels` holds the two child nodes of every subtotal in
    that level, and `parts` lists the nodes that make up each sum.
    """

    sets: int
    set_of: np.ndarray
    levels: list[np.ndarray]
    parts: list[np.ndarray]

    @classmethod
    def mine(cls, sums: np.ndarray, addends: np.ndarray) -> Self:
        """Build the graph from distinct (sum, addend) pairs. Both must be numbered contiguously from 0."""
        sums_by_addend, set_ids = defaultdict(list), {}
        for addend, sum_id in sorted(zip(addends.tolist(), sums.tolist(), strict=True)):
            sums_by_addend[addend].append(sum_id)
        set_of = np.array(
            [
                set_ids.setdefault(tuple(sum_ids), len(set_ids))
                for sum_ids in sums_by_addend.values()
            ]
        )
        incidence = np.zeros((len(set_ids), sums.max() + 1), bool)
        incidence[set_of[addends], sums] = True

        levels = []
        while pairs := _find_most_shared_pairs(incidence):
            level, subtotal_rows = [], []
            for a, b in pairs:
                if (shared_sums := incidence[a] & incidence[b]).sum() > 1:
                    incidence[[a, b]] &= ~shared_sums
                    level.append((a, b))
                    subtotal_rows.append(shared_sums)
            levels.append(np.array(level).T)
            incidence = np.vstack([incidence, *subtotal_rows])
        return cls(
            len(set_ids),
            set_of,
            levels,
            [np.flatnonzero(column) for column in incidence.T],
        )

    @property
    def nodes(self) -> int:
        """The number of accumulators an evaluation needs per case."""
        return self.sets + sum(level.shape[1] for level in self.levels)

    @property
    def additions(self) -> int:
        """The number of accumulator additions an evaluation performs."""
        return self.nodes - self.sets + sum(len(part) - 1 for part in self.parts)

    def evaluate(
        self, addends: np.ndarray, cases: np.ndarray, values: np.ndarray, num_cases: int
    ) -> np.ndarray:
        """Compute every sum for each case from sparse (addend, case, value) entries. Missing entries are 0."""
        totals = np.zeros((self.nodes, num_cases), values.dtype)
        np.add.at(totals.reshape(-1), self.set_of[addends] * num_cases + cases, values)
        offset = self.sets
        for left, right in self.levels:
            np.add(totals[left], totals[right], out=totals[offset : offset + len(left)])
            offset += len(left)
        return np.stack([totals[part].sum(axis=0) for part in self.parts])


def _find_most_shared_pairs(incidence: np.ndarray) -> list[tuple[int, int]]:
    """Pair each node with the node it shares the most sums with (at least two), in descending order of overlap."""
    candidates = np.flatnonzero(incidence.sum(axis=1) > 1)
    indicators, scored_pairs = incidence[candidates].astype(np.float32), []
    for offset in range(0, len(candidates), _NODE_BATCH_SIZE):
        batch = np.arange(offset, min(offset + _NODE_BATCH_SIZE, len(candidates)))
        overlaps = indicators[batch] @ indicators.T
        overlaps[batch - offset, batch] = 0
        scored_pairs += zip(
            -overlaps.max(axis=1),
            candidates[batch],
            candidates[overlaps.argmax(axis=1)],
            strict=True,
        )
    return [(a, b) for neg_overlap, a, b in sorted(scored_pairs) if neg_overlap < -1]
