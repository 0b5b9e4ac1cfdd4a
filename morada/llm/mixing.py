"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks, using only DataFrame functions.

The mix is a sequence of blocks of `block_tokens` words. A source's successive blocks have the quotients
target / 1, target / 3, target / 5, ..., and blocks are allocated in descending quotient order. Every prefix
of that order is itself a Sainte-Laguë apportionment, so splitting it into shards gives each shard integer
quotas that follow the weights. The seed only determines which blocks are sampled to fill the quotas.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    literal_array,
    to_named_columns,
)
from morada.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    count_matches,
    null_safe_key,
    select_with_key,
)
from morada.operators.joins import attach
from morada.operators.partitioning import repartition_by_keys
from morada.operators.sequences import OrderedGroups
from morada.sources.tables import stage

BIDS_PER_ROW = 1024
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    `documents` has one row per input row: its key, `doc_id`, `source`, `size`, `source_size`, `target`
    and `taken`, the number of words sampled from it, including repeats. `quotas` has the number of `blocks`
    per `shard` and `source`. `spans` maps `tokens` words, starting at `first_token` of a document,
    to `offset` in `block` of `shard`.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame
    stretches: DataFrame
    seed: int

    def repeat_whole(self, docs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return `columns` of each row of the planned table once per time it is sampled, rounded to whole documents.

        The repeat count is constant over a few ranges of each source's hash ring, listed in `stretches`. Each
        row's ring position is computed from its key, which avoids shuffling the text.
        """
        keyed_docs = select_with_key(
            docs.where(docs["text"].rlike(WORD_PATTERN)),
            f"{null_safe_key('source')} AS source_key",
            *columns,
        )
        positioned_docs = _with_ring_positions(
            attach(keyed_docs, stage(self.stretches), ["source_key"], KEY_COLUMNS),
            self.seed,
        )
        repeat_count_expr = "array_max(filter(stretches, it -> struct(arc, draw) BETWEEN it.low AND it.high).times)"
        return with_columns(
            positioned_docs, _copy=f"explode(array_repeat(0, {repeat_count_expr}))"
        ).select(*columns)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_tokens: int = 128,
    blocks_per_shard: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, given a table of `source` and `weight`.

    No word is sampled more than `max_repeats` times; a source's shortfall is redistributed among the
    others by weight. A null source is treated as a regular source. Sources without a positive, finite
    weight are not sampled, and multiple weights for a source are summed. Null and blank texts have size 0
    and are never sampled. Duplicate rows and rows with a null id each count. Quotient ties are broken by
    source sort order. Empty input returns an empty mix, and other columns are ignored.
    """
    if min(max_repeats, block_tokens, blocks_per_shard) < 1 or share < 0:
        raise ValueError(
            "repeats, block size and shard size must be positive, and the share not negative"
        )
    word_count_expr = count_matches("text", WORD_PATTERN)
    doc_sizes = stage(
        select_with_key(
            docs,
            "doc_id",
            "source",
            f"{null_safe_key('source')} AS source_key",
            f"{word_count_expr} AS size",
        )
    )
    sources = _with_targets(
        _join_source_weights(doc_sizes, weights, max_repeats), share
    )

    block_assignments = with_columns(
        _apportion_blocks(sources, block_tokens), shard=f"block div {blocks_per_shard}"
    )
    quotas = stage(
        block_assignments.groupBy("shard", "source_key", "source").agg(
            *to_named_columns(blocks="count(*)")
        )
    )
    source_block_counts = sources.join(
        quotas.groupBy("source_key").agg(*to_named_columns(blocks="sum(blocks)")),
        "source_key",
        "left",
    )
    allocations = with_columns(
        source_block_counts,
        allotted=f"least(coalesce(blocks, 0) * {block_tokens}, supply)",
    )

    selected = _select_blocks(
        doc_sizes,
        stage(allocations.drop("source", "blocks")),
        block_tokens,
        max_repeats,
        seed,
    )
    selected = with_columns(
        selected,
        taken="aggregate(passes, 0L, (words, pass) -> words + pass.stop - pass.start)",
    )
    documents = selected.select(
        *KEY_COLUMNS, "doc_id", "source", "size", "source_size", "target", "taken"
    )
    return MixPlan(
        documents,
        quotas.drop("source_key"),
        _build_block_spans(selected, block_assignments, block_tokens),
        _build_selected_ranges(selected),
        seed,
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code-point order with the null source last."""
    sources = docs.selectExpr(
        "0 AS corpus", "source", f"{null_safe_key('source')} AS source_key"
    ).distinct()
    ranked = (
        OrderedGroups.of(sources, ["corpus"], ["source_key"])
        .with_position("turn")
        .rows()
    )
    return ranked.selectExpr(
        "source",
        f"{literal_array(map(float, cycle))}[int(turn % {len(cycle)})] AS weight",
    )


def _join_source_weights(
    doc_sizes: DataFrame, weights: DataFrame, max_repeats: int
) -> DataFrame:
    valid_weights = weights.where("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy(
        *to_named_columns(source_key=null_safe_key("source"))
    ).agg(*to_named_columns(weight="sum(double(weight))"))
    sources = doc_sizes.groupBy("source_key", "source").agg(
        *to_named_columns(source_size="sum(size)", source_rows="count(*)")
    )
    weighted_sources = sources.join(source_weights, "source_key", "left")
    return stage(
        with_columns(
            weighted_sources,
            weight="coalesce(weight, 0D)",
            supply=f"source_size * {max_repeats}",
        )
    )


def _with_targets(sources: DataFrame, share: float) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until no further source is exhausted."""
    words_per_weight, prev_exhausted_count = 0.0, None
    while True:
        is_exhausted_expr = f"supply <= weight * {literal(words_per_weight)}"
        exhausted_count, remaining_words, remaining_weight = sources.selectExpr(
            f"count_if({is_exhausted_expr})",
            f"{literal(float(share))} * sum(source_size) - sum(if({is_exhausted_expr}, supply, 0))",
            f"sum(if({is_exhausted_expr}, 0, weight))",
        ).first()
        if exhausted_count == prev_exhausted_count or not remaining_weight:
            return with_columns(
                sources,
                target=f"least(double(supply), weight * {literal(words_per_weight)})",
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_exhausted_count = exhausted_count


def _apportion_blocks(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each `block` of the mix to a source; `turn` is its zero-based index among that source's blocks."""
    active_sources = sources.where("target > 0")
    total_words, source_count = active_sources.selectExpr(
        "round(coalesce(sum(target), 0), 3)", "count(*)"
    ).first()
    total_blocks = int(total_words / block_tokens + 0.5)
    # Each source loses at most half a block to rounding, which bounds the allocation of any other source.
    max_blocks_expr = f"ceil(target * {literal((total_blocks + source_count / 2) / max(total_words, 1.0))}) + 1"
    active_sources = with_columns(
        active_sources, bids=f"least({max_blocks_expr}, ceil(supply / {block_tokens}))"
    )
    batches = with_columns(
        active_sources, first_turn=f"explode(sequence(0L, bids - 1, {BIDS_PER_ROW}L))"
    )
    block_index_expr = (
        f"explode(sequence(first_turn, least(first_turn + {BIDS_PER_ROW}, bids) - 1))"
    )
    quotients = with_columns(
        repartition_by_keys(batches, ["source_key", "first_turn"]),
        turn=block_index_expr,
    ).selectExpr(
        "0 AS corpus",
        "source_key",
        "source",
        "turn",
        "-target / (2 * turn + 1) AS falling_quotient",
    )
    ranked = OrderedGroups.of(
        quotients, ["corpus"], ["falling_quotient", "source_key", "turn"]
    ).with_position("block")
    return (
        ranked.rows()
        .where(f"block < {total_blocks}")
        .select("source_key", "source", "turn", "block")
    )


def _select_blocks(
    doc_sizes: DataFrame,
    sources: DataFrame,
    block_tokens: int,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Add `passes`: the ranges that each document occupies in the blocks sampled from its source.

    A source's documents form a seeded hash ring. Blocks are read sequentially from a seeded start block,
    so no word repeats until every word has been read, and at most two documents are truncated.
    """
    docs = attach(doc_sizes, sources, ["source_key"], KEY_COLUMNS)
    first_block_expr = f"pmod(xxhash64({literal(seed)}, source_key), greatest(source_size div {block_tokens}, 1))"
    origin_expr = (
        f"ring_offset - {first_block_expr} * {block_tokens} + lap * source_size"
    )
    range_expr = f"struct({origin_expr} AS origin, greatest({origin_expr}, 0) AS start, least({origin_expr} + size, allotted) AS stop)"
    passes_expr = f"filter(transform(sequence(0, {max_repeats}), lap -> {range_expr}), pass -> pass.start < pass.stop)"
    wraps_expr = f"ring_offset + size / 2 < {first_block_expr} * {block_tokens}"
    return with_columns(
        _with_ring_offsets(_with_ring_positions(docs, seed)),
        passes=passes_expr,
        wraps=wraps_expr,
    )


def _with_ring_positions(docs: DataFrame, seed: int) -> DataFrame:
    hashed_docs = with_columns(
        docs, draw=f"xxhash64({literal(seed)}, {comma_separated(KEY_COLUMNS)})"
    )
    return with_columns(hashed_docs, arc="pmod(draw, ceil(sqrt(source_rows)))")


def _with_ring_offsets(positioned_docs: DataFrame) -> DataFrame:
    """Add `ring_offset` using a two-level prefix sum.

    A source of n rows has sqrt(n) buckets (`arc`) of about sqrt(n) rows, so no window partition holds all of it.
    """
    bucket_sizes = positioned_docs.groupBy("source_key", "arc").agg(
        *to_named_columns(size="sum(size)")
    )
    bucket_offset_expr = f"sum(size) OVER (PARTITION BY source_key ORDER BY arc {_PRECEDING_ROWS_FRAME}) AS before_arc"
    local_offset_expr = f"sum(size) OVER (PARTITION BY source_key, arc ORDER BY draw, {comma_separated(KEY_COLUMNS)} {_PRECEDING_ROWS_FRAME})"
    joined = positioned_docs.join(
        bucket_sizes.selectExpr("source_key", "arc", bucket_offset_expr),
        ["source_key", "arc"],
    )
    return with_columns(
        joined,
        ring_offset=f"coalesce(before_arc, 0) + coalesce({local_offset_expr}, 0)",
    )


def _build_selected_ranges(selected: DataFrame) -> DataFrame:
    """Collect each source's hash ring ranges with a constant repeat count, split at its start block."""
    ranges = with_columns(selected.where("size > 0"), times="int(round(taken / size))")
    bound_aggs = to_named_columns(
        low="min(struct(arc, draw))", high="max(struct(arc, draw))"
    )
    ranges = ranges.groupBy("source_key", "source_rows", "wraps", "times").agg(
        *bound_aggs
    )
    return ranges.groupBy("source_key", "source_rows").agg(
        *to_named_columns(stretches="collect_list(struct(low, high, times))")
    )


def _build_block_spans(
    selected: DataFrame, block_assignments: DataFrame, block_tokens: int
) -> DataFrame:
    passes = selected.selectExpr(*KEY_COLUMNS, "doc_id", "source_key", "inline(passes)")
    spans = with_columns(
        passes,
        turn=f"explode(sequence(start div {block_tokens}, (stop - 1) div {block_tokens}))",
    )
    spans = with_columns(
        spans,
        start=f"greatest(start, turn * {block_tokens})",
        stop=f"least(stop, (turn + 1) * {block_tokens})",
    )
    return spans.join(block_assignments, ["source_key", "turn"]).selectExpr(
        "shard",
        "block",
        f"start % {block_tokens} AS offset",
        "source",
        *KEY_COLUMNS,
        "doc_id",
        "start - origin AS first_token",
        "stop - start AS tokens",
    )
