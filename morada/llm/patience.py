"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return the index pairs of matching items, in ascending order in both sequences.

    Unique items that appear in the same order are the anchors, and the gaps between them are aligned
    recursively. A gap without anchors is matched on its common prefix and suffix.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        unique_a, unique_b = _unique_positions(a, a_start, a_end), _unique_positions(
            b, b_start, b_end
        )
        anchors = _longest_increasing_subsequence(
            [(i, unique_b[item]) for item, i in unique_a.items() if item in unique_b]
        )
        prev_match_count = len(matches)
        while (
            not anchors
            and a_start < a_end
            and b_start < b_end
            and a[a_start] == b[b_start]
        ):
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        matches += anchors
        for a_stop, b_stop in anchors or [(a_end, b_end)]:
            i, j = a_stop, b_stop
            while i > a_start and j > b_start and a[i - 1] == b[j - 1]:
                i, j = i - 1, j - 1
                matches.append((i, j))
            if len(matches) > prev_match_count and i > a_start and j > b_start:
                gaps.append((a_start, i, b_start, j))
            a_start, b_start = a_stop + 1, b_stop + 1
        if a_start < a_end and b_start < b_end:
            gaps.append((a_start, a_end, b_start, b_end))
    return sorted(matches)


def align_with_moves(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Like `align`, but also match moved or repeated blocks of `a`. The pairs are ordered by index in `a` only.

    Each such block is extended in both directions from an unmatched item that occurs once in `b`.
    """
    matches = dict(align(a, b))
    unique_b = _unique_positions(b, 0, len(b))
    for seed, item in enumerate(a):
        if seed in matches or item not in unique_b:
            continue
        for i, j, step in (
            (seed, unique_b[item], 1),
            (seed - 1, unique_b[item] - 1, -1),
        ):
            while (
                0 <= i < len(a)
                and 0 <= j < len(b)
                and i not in matches
                and a[i] == b[j]
            ):
                matches[i] = j
                i, j = i + step, j + step
    return sorted(matches.items())


def _unique_positions(
    items: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    positions = {}
    for position in range(start, stop):
        positions[items[position]] = None if items[position] in positions else position
    return {
        item: position for item, position in positions.items() if position is not None
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, predecessors = [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
