"""Tests for conversation repair. All chat turns in this module are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest

from morada.llm import conversations, jobs
from morada.llm.conversations import (
    repair_conversations,
    build_repair_report,
    repaired_turns,
)
from morada.llm.corpus import CONVERSATIONS_SCHEMA, read_conversations
from morada.llm.turn_order import (
    START,
    EditCosts,
    find_min_cost_path,
    build_closing_step,
    build_turn_steps,
)
from morada.operators import joins
from tests.llm import plain_repair
from tests.llm.support import CONFLICTING_COLUMNS, stored
from tests.support import make_df, collect_tuples


def make_conversations(spark, rows: list[tuple]):
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, CONVERSATIONS_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def collect_repair_report(repaired) -> dict:
    return {row[0]: row[1:] for row in collect_tuples(build_repair_report(repaired))}


def solve(turn_types: tuple, costs: EditCosts) -> tuple[int, str]:
    steps = build_turn_steps(costs)
    path = find_min_cost_path(
        [*(steps[turn_type] for turn_type in turn_types), build_closing_step(costs)],
        START,
        START,
    )
    return sum(transition.cost for transition in path), "".join(
        transition.edits for transition in path
    )


def random_malformed_turns(
    conv_id: int, num_turns: int, rng: random.Random
) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", None]
    texts = [
        None,
        " ",
        *(f"Line {n}{rng.choice(['.', '?', '! ', ''])}" for n in range(2 * num_turns)),
    ]
    turn_numbers = [None, *range(2 * num_turns)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(num_turns)
    ]


def test_short_conversations_match_brute_force_minimum():
    insertions = [("I" * len(roles), roles) for roles in ("", "u", "a", "ua", "au")]
    for initials in (
        sequence for length in range(3) for sequence in product("suat", repeat=length)
    ):
        edit_options = [insertions]
        for initial in initials:
            edit_options += [
                [("D", ""), ("K", initial), ("R", "u"), ("R", "a")],
                insertions,
            ]
        candidates = (
            map("".join, zip(*candidate, strict=True))
            for candidate in product(*edit_options)
        )
        valid_scripts = [
            script for script, roles in candidates if re.fullmatch("(s?(ua)+)?", roles)
        ]
        expected = min(
            (sum({"D": 3, "I": 2, "K": 0, "R": 2}[edit] for edit in script), script)
            for script in valid_scripts
        )
        assert (
            solve(
                [(initial.replace("t", "") or None, None) for initial in initials],
                EditCosts(),
            )
            == expected
        )


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 1, 2), EditCosts(0, 0, 3, 1)],
)
def test_divide_and_conquer_matches_reference_edit_script(costs):
    rng = random.Random(0)
    for _ in range(300):
        faults = rng.choices(
            [None, "truncated", "blank"], [5, 3, 1], k=rng.randint(1, 25)
        )
        turn_types = [
            (rng.choice(["s", "u", "u", "a", "a", None]), fault) for fault in faults
        ]
        turns = [(role or "t", "", fault) for role, fault in turn_types]
        assert solve(turn_types, costs) == plain_repair.repair(turns, costs)[:2]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 4, "user", "Is it far?"),
        (1, 5, "user", "Is it far?"),
        (1, 6, "user", "Two miles"),
        (1, 7, "assistant", "\n"),
    ]
    repaired = repair_conversations(make_conversations(spark, rows))
    assert collect_repair_report(repaired)[1][:-1] == (2, 1, 1, 1, 3, 11, "KIKKDRD")
    assert collect_tuples(repaired_turns(repaired)) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "", "I", None),
        (1, 2, "assistant", "Hello!", "K", 1),
        (1, 3, "user", "Is it far?", "K", 4),
        (1, 4, "assistant", "Two miles", "R", 6),
    ]


def test_multilevel_chunking_does_not_change_results(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in range(150)
        for row in random_malformed_turns(conv_id, rng.randint(1, 12), rng)
    ]
    rows += (
        random_malformed_turns(None, 500, rng)
        + [(7, 3, "user", "Again.")] * 300
        + [(200, n, "user", " ") for n in range(20)]
    )
    expected = plain_repair.report(rows)
    unchunked = repair_conversations(make_conversations(spark, rows))
    assert collect_repair_report(unchunked) == expected
    expected_turns = collect_tuples(repaired_turns(unchunked))

    monkeypatch.setattr(conversations, "PIECE_BYTES", 1000)
    monkeypatch.setattr(conversations, "STEPS_PER_TASK", 6)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    chunked = repair_conversations(make_conversations(spark, rows))
    assert (
        chunked.where("conv_id IS NULL").count() > 100
        and chunked.where("size(turns) > 10").isEmpty()
    )
    assert (
        collect_repair_report(chunked) == expected
        and collect_tuples(repaired_turns(chunked)) == expected_turns
    )


def test_handles_nulls_and_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, None, "", "No role."),
        (1, None, "user", "No number?"),
        (2, -5, "user", "word " * 500_000),
        (2, 2**40, "assistant", "Olá 🦜. "),
        (3, 0, "system", "Alone."),
    ]
    assert collect_repair_report(
        repair_conversations(make_conversations(spark, rows))
    ) == plain_repair.report(rows)


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    repaired = repair_conversations(make_conversations(spark, []))
    assert (
        build_repair_report(repaired).count() == repaired_turns(repaired).count() == 0
    )
    with pytest.raises(ValueError, match="inserting"):
        repair_conversations(make_conversations(spark, []), EditCosts(insert=0))


def test_corpus_conversations_match_reference(spark, corpus_dir):
    rows = [tuple(row.values()) for row in stored(corpus_dir, "conversations")]
    assert collect_repair_report(
        repair_conversations(read_conversations(spark, corpus_dir))
    ) == plain_repair.report(rows)


def test_job_writes_alternating_turns_matching_reported_digests(spark, tmp_path, out):
    rng = random.Random(2)
    rows = [
        row
        for conv_id in range(60)
        for row in random_malformed_turns(conv_id, rng.randint(1, 9), rng)
    ]
    make_conversations(spark, rows).write.parquet(f"{tmp_path}/conversations.parquet")
    report = {
        row[0]: row[1:]
        for row in collect_tuples(
            jobs.repaired_conversations(spark, str(tmp_path), out)
        )
    }
    assert report == plain_repair.report(rows)
    written_turns = collect_tuples(spark.read.parquet(f"{out}/repaired_turns.parquet"))
    for conv_id, (*_, digest) in report.items():
        turns = [turn[2:4] for turn in written_turns if turn[0] == conv_id]
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns))
        assert (
            hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
            == digest
        )
