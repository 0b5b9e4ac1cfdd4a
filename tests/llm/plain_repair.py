"""Reference implementation of conversation repair.

Keeps full edit scripts and validates role order with a regex, with no state machine, divide and conquer or chunking.
"""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

from morada.llm.turn_order import EditCosts


def repair(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the minimum cost, its edit script and the repaired turns for ordered `(role, text, fault)` rows."""

    def prune(paths: list[tuple]) -> list[tuple]:
        """Keep the best path per last role, among those that can still form a valid conversation."""
        best_by_role = {}
        for path in sorted(paths, key=lambda path: path[:2]):
            if re.fullmatch("s?(ua)*u?", path[2]):
                best_by_role.setdefault(path[2][-1:], path)
        return list(best_by_role.values())

    def extend_path(path: tuple, cost: int, edit: str, role: str, text: str) -> tuple:
        return (
            path[0] + cost,
            path[1] + edit,
            path[2] + (role[:1] or "?"),
            [*path[3], (role, text)],
        )

    def with_insertions(paths: list[tuple]) -> list[tuple]:
        for _ in range(2):
            paths = paths + [
                extend_path(path, costs.insert, "I", role, "")
                for path in paths
                for role in ("user", "assistant")
            ]
        return paths

    paths = [(0, "", "", [])]
    for role, text, fault in turns:
        penalty, prefixes = costs.truncated * (fault == "truncated"), with_insertions(
            paths
        )
        choices = [
            (penalty, "K", role),
            (penalty + costs.rerole, "R", "user"),
            (penalty + costs.rerole, "R", "assistant"),
        ]
        paths = [
            (cost + costs.delete, f"{edit_script}D", *rest)
            for cost, edit_script, *rest in prefixes
        ]
        paths += [
            extend_path(path, *choice, text)
            for path in prefixes
            for choice in choices
            if fault in (None, "truncated")
        ]
        paths = prune(paths)
    cost, edit_script, _, repaired = min(
        path for path in with_insertions(paths) if re.fullmatch("(s?(ua)+)?", path[2])
    )
    return cost, edit_script, repaired


def report(
    rows: list[tuple], costs: EditCosts | None = None
) -> dict[int | None, tuple]:
    """Return each conversation's missing turn count, three fault counts, invalid transitions, cost, edit script and digest."""
    conversations, reports = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        messages, faults = [row[2:] for row in sorted(conv_rows)], []
        for index, (role, text) in enumerate(messages):
            non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
            checks = {
                "blank": not non_whitespace,
                "duplicate": (role, text) in messages[:index],
                "truncated": non_whitespace[-1:] not in ".!?",
            }
            faults.append(
                next((fault for fault, detected in checks.items() if detected), None)
            )
        turn_numbers = {row[1] for row in conv_rows} - {None}
        turns = [
            (*message, fault) for message, fault in zip(messages, faults, strict=True)
        ]
        cost, edit_script, repaired = repair(turns, costs or EditCosts())
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                f"{a[0][:1]}{b[0][:1]}" not in ("su", "ua", "au")
                for a, b in pairwise(messages)
            ),
            cost,
            edit_script,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return reports
