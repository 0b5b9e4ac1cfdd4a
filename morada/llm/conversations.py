"""Repair conversations so that their roles alternate, using minimum-cost edits (see `turn_order`).

A normal-sized conversation is processed as a single piece, with one shuffle of its turns. A larger one is split into
pieces, each reduced to one transition step over the four states. The minimum-cost path through those steps gives
the state at every piece boundary, so the pieces can be repaired in parallel. The result is the same either way.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby, pairwise, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morada.functions.sql import with_columns, to_named_columns
from morada.llm.batches import map_rows
from morada.llm.corpus import null_safe_key
from morada.llm.turn_order import (
    ROLE_INITIALS,
    START,
    EditCosts,
    Move,
    Step,
    next_expected_state,
    find_min_cost_path,
    build_closing_step,
    combine_steps,
    expected_role,
    build_turn_steps,
)
from morada.operators.joins import attach, join_with_key_counts
from morada.operators.sequences import OrderedGroups
from morada.sources.tables import stage

PIECE_BYTES = 1 << 20
# Per-turn overhead added to the text size, which also caps the number of turns in a piece.
TURN_BYTES = 256
STEPS_PER_TASK = 1024

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
SENTENCE_ENDS = ".!?"

_WHITE_SPACE = " \t\n\v\f\r"
_PIECE = ["conversation", "piece"]
_COUNTED = ", ".join(f"{name} bigint" for name in COUNTS)
_STEPS = "conversation string, piece bigint, step array<array<struct<state: int, cost: bigint>>>"
_REPAIRED = f"""
    conv_id bigint, piece bigint, is_whole boolean, {_COUNTED}, audit string,
    turns array<struct<turn: bigint, role: string, text: string, edit: string>>"""
_REPORT = f"conv_id bigint, {_COUNTED}, audit string, repaired_sha256 string"
_REMEMBERED_PATHS = 50_000
_REMEMBERED_TURNS = 16
_REPORT_ROWS_AT_ONCE = 1000


def repair_conversations(turns: DataFrame, costs: EditCosts | None = None) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`, returning one row per conversation piece.

    Turns are ordered by number (nulls first), then by role and text. A turn is `blank` if empty or all whitespace,
    otherwise a `duplicate` if its role and text occurred earlier, otherwise `truncated` unless it ends a sentence.
    Blank and duplicate turns are always deleted. Roles are compared by initial, and `illegal` counts adjacent pairs
    other than system-user, user-assistant or assistant-user. `gaps` counts skipped turn numbers.

    Each output row has these counts, the `cost` and `audit` of the edits, and the repaired `turns`, each with its
    `edit` and original number. Pieces are ordered by `piece`; most conversations have only one, flagged `is_whole`.

    A null role or text is treated as empty. Repeated rows are duplicates, and rows with a null conv_id form one
    conversation. A text is never split, regardless of length. Empty input returns no rows; other columns are ignored.
    """
    costs = costs or EditCosts()
    if min(costs) < 0 or not costs.insert:
        raise ValueError("no cost may be negative, and inserting must cost something")
    editor = _ConversationEditor(costs)
    rows = turns.selectExpr(
        f"{null_safe_key('string(conv_id)')} AS conversation",
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    size_expr = f"octet_length(text) + octet_length(role) + {TURN_BYTES}L"
    oversized = stage(
        rows.groupBy("conversation")
        .agg(*to_named_columns(size=f"sum({size_expr})"))
        .where(f"size > {PIECE_BYTES}")
    )
    [max_size] = oversized.selectExpr("max(size)").first()
    if max_size is None:
        return map_rows(_to_single_pieces(rows), editor.repair, _REPAIRED)

    regular_rows, oversized_rows = (
        attach(
            rows,
            oversized.select("conversation"),
            ["conversation"],
            ["turn", "text"],
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    pieces = stage(_split_into_pieces(oversized_rows, size_expr))
    boundary_states = _compute_boundary_states(
        map_rows(pieces, editor.sum_up, _STEPS), max_size // PIECE_BYTES
    )
    return map_rows(
        _to_single_pieces(regular_rows).unionByName(
            pieces.join(boundary_states, _PIECE)
        ),
        editor.repair,
        _REPAIRED,
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode repaired pieces into rows of `conv_id`, `turn` (0-based), `role`, `text`, `edit` and `original_turn`."""
    pieces = OrderedGroups.of(
        with_columns(repaired, conversation=null_safe_key("string(conv_id)")),
        ["conversation"],
        ["piece"],
    )
    turns = (
        pieces.with_offset("size(turns)", "before")
        .rows()
        .selectExpr("conv_id", "before", "posexplode(turns)")
    )
    return turns.selectExpr(
        "conv_id",
        "before + pos AS turn",
        "col.role",
        "col.text",
        "col.edit",
        "col.turn AS original_turn",
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return each conversation's counts, `cost`, `audit` and the SHA-256 of its repaired `role:text` lines.

    Partial digests cannot be merged, so the pieces of a large conversation are streamed through one task, a
    batch at a time. Single-piece conversations are hashed map-side, so their texts are not shuffled.
    """
    lines_expr = "if(size(turns) > 0, array_join(transform(turns, it -> it.role || ':' || it.text), '\\n'), NULL)"
    pieces = repaired.selectExpr(
        "* EXCEPT (turns, is_whole)",
        f"if(is_whole, sha2(coalesce({lines_expr}, ''), 256), NULL) AS digest",
        f"if(is_whole, NULL, binary({lines_expr})) AS lines",
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_REPORT))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["conv_id"],
        )
        for rows in batched(
            (_build_report_row(*conversation) for conversation in conversations),
            _REPORT_ROWS_AT_ONCE,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return (
        pieces.repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(aggregate_partition, _REPORT)
    )


class _ConversationEditor:
    """Repairs one piece at a time. Short conversations have few distinct patterns, so their edit paths are cached."""

    def __init__(self, costs: EditCosts) -> None:
        self.costs = costs
        self.steps = build_turn_steps(costs) | {None: build_closing_step(costs)}
        self.paths = {}

    def sum_up(self, piece: dict) -> dict:
        """Reduce the piece to a single transition step."""
        return {
            "step": _serialize_step(
                combine_steps([self.steps[kind] for kind in _classify_turns(piece)])
            )
        }

    def repair(self, piece: dict) -> dict:
        """Apply the minimum-cost edits from the piece's `first` to `last` state; return its counts, audit and turns."""
        kinds = _classify_turns(piece)
        state = piece["first"]
        counts = Counter(_count_order_violations(piece))
        audit = []
        turns = []
        for kind, turn, move in zip_longest(
            kinds, piece["turns"], self._path(kinds, state, piece["last"])
        ):
            for edit in move.edits.replace("D", ""):
                role = turn["role"] if edit == "K" else expected_role(state)
                turns.append(
                    (None, role, "", edit)
                    if edit == "I"
                    else (turn["turn"], role, turn["text"], edit)
                )
                state = next_expected_state(state)
            state = move.state
            extra_copies = turn["copies"] - 1 if turn else 0
            audit.append(move.edits + "D" * extra_copies)
            counts["cost"] += move.cost + self.costs.delete * extra_copies
            if turn:
                counts[kind[1]] += 1
                counts["blank" if kind[1] == "blank" else "duplicate"] += extra_copies
        is_whole = piece["is_last"] and not piece["piece"]
        return {name: counts[name] for name in COUNTS} | {
            "is_whole": is_whole,
            "audit": "".join(audit),
            "turns": turns,
        }

    def _path(self, kinds: tuple, first: int, last: int) -> list[Move]:
        path = self.paths.get((kinds, first, last)) or find_min_cost_path(
            [self.steps[kind] for kind in kinds], first, last
        )
        if len(kinds) <= _REMEMBERED_TURNS and len(self.paths) < _REMEMBERED_PATHS:
            self.paths[kinds, first, last] = path
        return path


def _classify_turns(piece: dict) -> tuple[tuple[str | None, str | None] | None, ...]:
    """Return each turn's role initial and first defect, followed by None if this is the conversation's last piece."""
    kinds, seen = [], set()
    for turn in piece["turns"]:
        dedup_key = (turn["role"], turn["text"])
        last_char = turn["text"].rstrip(_WHITE_SPACE)[-1:]
        if not last_char:
            defect = "blank"
        elif turn["seen"] or dedup_key in seen:
            defect = "duplicate"
        else:
            defect = None if last_char in SENTENCE_ENDS else "truncated"
        seen.add(dedup_key)
        kinds.append(
            (turn["role"][:1] if turn["role"][:1] in ROLE_INITIALS else None, defect)
        )
    return (*kinds, None) if piece["is_last"] else tuple(kinds)


def _count_order_violations(piece: dict) -> dict[str, int]:
    """Count skipped turn numbers and illegal adjacent role pairs, starting from the turn preceding the piece."""
    adjacent_pairs = list(pairwise(filter(None, [piece["previous"], *piece["turns"]])))
    extra_copies = sum(turn["copies"] - 1 for turn in piece["turns"])
    return {
        "gaps": sum(
            max(b["turn"] - a["turn"] - 1, 0)
            for a, b in adjacent_pairs
            if a["turn"] is not None
        ),
        "illegal": extra_copies
        + sum(
            (a["role"][:1], b["role"][:1]) not in LEGAL_PAIRS for a, b in adjacent_pairs
        ),
    }


def _to_single_pieces(rows: DataFrame) -> DataFrame:
    """Collect each conversation into a single piece. Expects conversations of at most `PIECE_BYTES`."""
    turns_expr = "sort_array(collect_list(struct(turn, role, text, 1L AS copies, false AS seen)))"
    return with_columns(
        rows.groupBy("conversation", "conv_id").agg(
            *to_named_columns(turns=turns_expr)
        ),
        piece="0L",
        previous="CAST(NULL AS STRUCT<turn: BIGINT, role: STRING>)",
        is_last="true",
        first=str(START),
        last=str(START),
    )


def _split_into_pieces(rows: DataFrame, size: str) -> DataFrame:
    """Split into pieces of about `PIECE_BYTES`. `copies` counts identical rows; `seen` flags repeated role and text."""
    deduplicated = rows.groupBy(*rows.columns).agg(*to_named_columns(copies="count(*)"))
    ordered = OrderedGroups.of(deduplicated, ["conversation"], ["turn", "role", "text"])
    with_offsets = (
        ordered.with_offset(size, "place")
        .with_previous("struct(turn, role)", "previous")
        .rows()
    )
    with_offsets = stage(
        with_columns(
            with_offsets, said="unhex(sha2(concat(length(role), ':', role, text), 256))"
        )
    )

    first_seen = with_offsets.groupBy("conversation", "said").agg(
        *to_named_columns(earliest="min(place)", times="count(*)")
    )
    with_first_seen = join_with_key_counts(
        with_offsets, stage(first_seen), ["conversation", "said"], ["place"], "times"
    )
    pieces = with_first_seen.groupBy(
        "conversation", "conv_id", *to_named_columns(piece=f"place div {PIECE_BYTES}")
    ).agg(
        *to_named_columns(
            turns="sort_array(collect_list(struct(turn, role, text, copies, earliest < place AS seen)))",
            previous="min_by(previous, place)",
        )
    )
    last_pieces = stage(
        with_offsets.groupBy("conversation").agg(
            *to_named_columns(ending=f"max(place) div {PIECE_BYTES}")
        )
    )
    return with_columns(
        attach(pieces, last_pieces, ["conversation"], ["piece"]),
        is_last="piece = ending",
    ).drop("ending")


def _compute_boundary_states(steps: DataFrame, max_piece_index: int) -> DataFrame:
    """Compute each piece's `first` and `last` state. Steps are combined recursively if one task cannot hold them."""
    runs = steps.groupBy(
        "conversation", *to_named_columns(run=f"piece div {STEPS_PER_TASK}")
    )
    runs = runs.agg(
        *to_named_columns(parts="sort_array(collect_list(struct(piece, step)))")
    ).withColumnRenamed("run", "piece")
    if max_piece_index < STEPS_PER_TASK:
        runs = with_columns(runs, first=str(START), last=str(START))
    else:
        runs = stage(runs)
        combined = map_rows(
            runs,
            lambda run: {
                "step": _serialize_step(combine_steps(_deserialize_steps(run)))
            },
            _STEPS,
        )
        runs = runs.join(
            _compute_boundary_states(combined, max_piece_index // STEPS_PER_TASK),
            _PIECE,
        )

    def resolve_boundaries(run: dict) -> dict:
        states = [
            run["first"],
            *(
                move.state
                for move in find_min_cost_path(
                    _deserialize_steps(run), run["first"], run["last"]
                )
            ),
        ]
        return {
            "cuts": [
                (part["piece"], *state_pair)
                for part, state_pair in zip(run["parts"], pairwise(states), strict=True)
            ]
        }

    boundaries = map_rows(
        runs,
        resolve_boundaries,
        "conversation string, cuts array<struct<piece: bigint, first: int, last: int>>",
    )
    return boundaries.selectExpr("conversation", "inline(cuts)")


def _serialize_step(step: Step) -> list[list[tuple[int, int]]]:
    return [[(move.state, move.cost) for move in moves] for moves in step]


def _deserialize_steps(run: dict) -> list[Step]:
    return [
        [[Move(**move) for move in moves] for moves in part["step"]]
        for part in run["parts"]
    ]


def _build_report_row(conv_id: int | None, pieces: Iterator[dict]) -> dict:
    counts = Counter()
    audit = []
    hasher = hashlib.sha256()
    separator = b""
    for piece in pieces:
        counts.update({name: piece[name] for name in COUNTS})
        audit.append(piece["audit"])
        if piece["lines"] is not None:
            hasher.update(separator + piece["lines"])
            separator = b"\n"
    digest = piece["digest"] or hasher.hexdigest()
    return {
        "conv_id": conv_id,
        **counts,
        "audit": "".join(audit),
        "repaired_sha256": digest,
    }
