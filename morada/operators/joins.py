"""Skew-resistant joins that use salting or broadcasting to handle hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from morada.functions.sql import with_columns, comma_separated, literal
from morada.operators.partitioning import repartition_by_keys
from morada.session import get_fixed_partition_count

MAX_BROADCAST_ROWS = 100_000
MIN_HOT_KEY_ROWS = 5_000
HOT_KEY_SAMPLE = 0.01
SALTS_PER_PARTITION = 4


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join on `keys`, salting each hot key in proportion to its share of the fact rows.

    Hot keys are detected by sampling `facts`, or `sample` if a cheaper DataFrame has the same keys.
    Sampling only determines which keys are salted; every row is joined. The salt is a hash of the
    `spread_by` columns, such as a row id, so it is deterministic across task retries. Only the lookup
    rows for hot keys are replicated. The join type must be inner, left, left semi or left anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat unmatched lookup rows"
        )
    key_hash = f"xxhash64({comma_separated(f'CAST({key} AS {facts.schema[key].dataType.simpleString()})' for key in keys)})"
    hot_key_salts = _salts_of_hot_keys(
        facts if sample is None else sample, key_hash, spread_by
    )
    if not hot_key_salts:
        return facts.join(lookup, list(keys), how)
    map_entries = comma_separated(
        f"{literal(hash_value)}, {count}" for hash_value, count in hot_key_salts.items()
    )
    num_salts = f"if({key_hash} IN ({comma_separated(map(literal, hot_key_salts))}), map({map_entries})[{key_hash}], 1)"
    salted_facts = with_columns(
        facts, _salt=f"int(pmod(xxhash64({comma_separated(spread_by)}), {num_salts}))"
    )
    salted_lookup = with_columns(lookup, _salt=f"explode(sequence(0, {num_salts} - 1))")
    # Repartition so the replicated lookup rows are spread across tasks even if Spark broadcasts the facts.
    return salted_facts.join(
        repartition_by_keys(salted_lookup, [*keys, "_salt"]), [*keys, "_salt"], how
    ).drop("_salt")


def _salts_of_hot_keys(
    facts: DataFrame, key_hash: str, spread_by: Sequence[str]
) -> dict[int, int]:
    """Return the salt count per hot key hash. Buckets are allocated by frequency; a hot key needs more than one."""
    num_buckets = SALTS_PER_PARTITION * get_fixed_partition_count(facts.sparkSession)
    # Unlike `DataFrame.sample`, a filter is pushed down, so keys are only computed for the sampled rows.
    sampled = facts.where(
        f"xxhash64({comma_separated(spread_by)}) > {literal((1 - 2 * HOT_KEY_SAMPLE) * 2**63)}"
    )
    key_counts = (
        sampled.selectExpr(f"{key_hash} AS key_hash").rollup("key_hash").count()
    )
    top_key_counts = dict(
        key_counts.orderBy(desc("count"), "key_hash").limit(num_buckets + 1).collect()
    )
    total = top_key_counts.pop(None, 0)
    return {
        hash_value: math.ceil(num_buckets * count / total)
        for hash_value, count in top_key_counts.items()
        if num_buckets * count > total and count >= MIN_HOT_KEY_ROWS * HOT_KEY_SAMPLE
    }


def join_summary(
    facts: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join per-group aggregates back to the rows of each group.

    The summary is evaluated eagerly. If it is small enough, it is broadcast to avoid shuffling
    the facts; otherwise a salted join is used.
    """
    arrow_table = summary.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_ROWS:
        return salted_join(facts, summary, keys, spread_by, how)
    return facts.join(
        broadcast(facts.sparkSession.createDataFrame(arrow_table, summary.schema)),
        list(keys),
        how,
    )


def attach(
    facts: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with a materialized table, which is cheap to count. Broadcast it if small; otherwise use a salted join."""
    if stored.count() <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(stored), list(keys), how)
    return salted_join(facts, stored, keys, spread_by, how)


def join_with_key_counts(
    facts: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows: str,
    width: int = 1,
) -> DataFrame:
    """Like `attach`, but take the fact count per key from the column named by `rows`, so the facts are scanned only once.

    `width` is the maximum size of a `stored` row, as a multiple of a typical row, for the broadcast threshold.
    """
    stored_count, fact_count = stored.selectExpr("count(*)", f"sum({rows})").first()
    if stored_count * width <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(stored), list(keys))
    num_buckets = SALTS_PER_PARTITION * get_fixed_partition_count(facts.sparkSession)
    num_salts = f"ceil({rows} / {literal(fact_count / num_buckets)})"
    # Safe to broadcast: there are always fewer hot keys than buckets.
    hot_keys = stored.selectExpr(*keys, f"{num_salts} AS _salts").where("_salts > 1")
    salt_expr = f"pmod(xxhash64({comma_separated(spread_by)}), coalesce(_salts, 1))"
    salted_facts = with_columns(
        facts.join(broadcast(hot_keys), list(keys), "left"), _salt=salt_expr
    ).drop("_salts")
    salted_lookup = with_columns(
        stored, _salt=f"explode(sequence(0L, {num_salts} - 1))"
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"]).drop("_salt")
