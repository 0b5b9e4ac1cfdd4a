"""Find the minimum-cost edits that make turns alternate, in linear space using Hirschberg's algorithm (1975).

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs.
A four-state automaton accepts exactly these, and every edit is a transition in it. Edit scripts use the
initials of Delete, Insert, Keep and Rerole; cost ties go to the lexicographically smallest script.

A single turn and a sequence of turns are both represented as a `Step`: for each state, the minimum-cost move to
each reachable state, ordered by edit script. The same divide-and-conquer search therefore works on either.
"""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ROLE_INITIALS = ("s", "u", "a")

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_CLOSING_EDITS = ("", "II", "I", "")


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Move(NamedTuple):
    """A transition through a step to `state`. Moves of combined steps leave `edits` empty."""

    state: int
    cost: int
    edits: str = ""


type Step = Sequence[Sequence[Move]]


def expected_role(state: int) -> str:
    """Return the role assigned to a turn that is inserted or reroled in `state`."""
    return "assistant" if state == AFTER_USER else "user"


def next_expected_state(state: int) -> int:
    """Return the state reached after a turn with the expected role."""
    return _TRANSITIONS[state, expected_role(state)[0]]


def build_turn_steps(costs: EditCosts) -> dict[tuple[str | None, str | None], Step]:
    """Build the step for each turn type, keyed by role initial (None if unrecognised) and defect (None if absent)."""

    def get_best_moves(
        state: int, role_initial: str | None, defect: str | None
    ) -> list[Move]:
        candidates = [Move(state, costs.delete, "D")]
        if defect in (None, "truncated"):
            penalty = costs.truncated if defect else 0
            for source, base_cost, prefix in (
                Move(state, penalty),
                Move(next_expected_state(state), penalty + costs.insert, "I"),
            ):
                candidates.append(
                    Move(
                        next_expected_state(source),
                        base_cost + costs.rerole,
                        f"{prefix}R",
                    )
                )
                if (source, role_initial) in _TRANSITIONS:
                    candidates.append(
                        Move(
                            _TRANSITIONS[source, role_initial], base_cost, f"{prefix}K"
                        )
                    )
        by_cost_desc = sorted(
            candidates, key=lambda move: (move.cost, move.edits), reverse=True
        )
        return sorted(
            {move.state: move for move in by_cost_desc}.values(),
            key=lambda move: move.edits,
        )

    turn_types = product(
        (*ROLE_INITIALS, None), (None, "blank", "duplicate", "truncated")
    )
    return {
        turn_type: [get_best_moves(state, *turn_type) for state in STATES]
        for turn_type in turn_types
    }


def build_closing_step(costs: EditCosts) -> Step:
    """Build the step after the last turn, which completes any unfinished pair and returns to `START`."""
    return [[Move(START, costs.insert * len(edits), edits)] for edits in _CLOSING_EDITS]


def combine_steps(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into a single step."""
    return [_forward(steps, state) for state in STATES]


def find_min_cost_path(
    steps: Sequence[Step], start_state: int, end_state: int
) -> list[Move]:
    """Return one move per step on the minimum-cost path between two states, breaking ties by edit script.

    `steps` must not be empty. Forward and backward costs meet at the midpoint. Edit scripts covering the same
    number of turns are never prefixes of one another, so ties can be broken on the first half alone.
    """
    if len(steps) == 1:
        return [move for move in steps[0][start_state] if move.state == end_state]
    head = steps[: len(steps) // 2]
    tail = steps[len(steps) // 2 :]
    backward_costs = _compute_backward_costs(tail, end_state)
    mid_state = min(
        _forward(head, start_state),
        key=lambda move: move.cost + backward_costs[move.state],
    ).state
    return find_min_cost_path(head, start_state, mid_state) + find_min_cost_path(
        tail, mid_state, end_state
    )


def _forward(steps: Sequence[Step], start_state: int) -> list[Move]:
    """Return the minimum cost of each reachable state, ordered by the edit script that achieves it."""
    costs = {start_state: 0}
    for step in steps:
        next_costs = {}
        for source, path_cost in costs.items():
            for target, move_cost, _ in step[source]:
                if path_cost + move_cost < next_costs.get(target, math.inf):
                    # Paths are visited in edit-script order; reinsert the key so the dict preserves that order.
                    next_costs.pop(target, None)
                    next_costs[target] = path_cost + move_cost
        costs = next_costs
    return [Move(*item) for item in costs.items()]


def _compute_backward_costs(steps: Sequence[Step], end_state: int) -> list[float]:
    """Return the minimum cost from each state to `end_state`."""
    costs = [0 if state == end_state else math.inf for state in STATES]
    for step in reversed(steps):
        costs = [
            min([cost + costs[state] for state, cost, _ in moves]) for moves in step
        ]
    return costs
