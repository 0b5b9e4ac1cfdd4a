"""Tests that skew-resistant operators return the same results as their naive equivalents."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from morada.operators import joins, quantiles
from morada.operators.latest import keep_latest, keep_latest_with_aggregates
from morada.operators.quantiles import Quantile, exact_quantiles
from morada.operators.sequences import OrderedGroups
from tests.support import INF, make_df, physical_plan, collect_tuples


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and adaptive partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def skewed_facts(spark):
    """Return a fact table in which 40% of the rows share one hot key and 20% have a null key."""
    return spark.range(60_000).selectExpr(
        "id", "CASE WHEN id % 5 < 2 THEN 7 WHEN id % 5 < 4 THEN id END AS key"
    )


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling, how):
    facts_df = skewed_facts(shuffling)
    lookup_df = shuffling.range(40_000).selectExpr(
        "int(id DIV 2) AS key", "id AS value"
    )
    assert collect_tuples(
        joins.salted_join(facts_df, lookup_df, ["key"], ["id"], how)
    ) == collect_tuples(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(shuffling):
    facts_df = skewed_facts(shuffling)
    lookup_df = shuffling.range(60_000).selectExpr("id AS key")
    assert largest_partition_share(facts_df.join(lookup_df, "key", "left")) > 0.4
    assert (
        largest_partition_share(joins.salted_join(facts_df, lookup_df, ["key"], ["id"]))
        < 0.22
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be 'full'"):
        joins.salted_join(spark.range(1), spark.range(1), ["id"], ["id"], "full")


@pytest.mark.parametrize(("groups", "broadcast"), [(10, True), (11, False)])
def test_summary_is_broadcast_only_within_row_limit(
    shuffling, monkeypatch, groups, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    facts_df = skewed_facts(shuffling)
    summary_df = shuffling.range(groups).selectExpr("id AS key", "id / 2 AS half")
    joined_df = joins.join_summary(facts_df, summary_df, ["key"], ["id"])
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast
    assert collect_tuples(joined_df) == collect_tuples(
        facts_df.join(summary_df, "key", "left")
    )


def test_keep_latest_reduces_before_shuffle(spark):
    df = make_df(
        spark,
        "key string, time int, id int",
        [("a", 1, 9), ("a", 2, 1), ("a", 2, 3), (None, 5, 4), (None, 4, 5)],
    )
    latest_df = keep_latest(df, ["key"], ["time", "id"])
    assert collect_tuples(latest_df) == [(None, 5, 4), ("a", 2, 3)]
    assert "1, Partial" in physical_plan(latest_df).partition("Exchange")[2]
    assert collect_tuples(
        keep_latest_with_aggregates(df, ["key"], ["time", "id"], n="count(*)")
    ) == [(None, 5, 4, 2), ("a", 2, 3, 3)]


@pytest.mark.parametrize("limit", [50_000, 40])
def test_quantiles_are_exact_with_and_without_histogram_refinement(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(quantiles, "MAX_DISTINCT_VALUES", limit)
    monkeypatch.setattr(quantiles, "HISTOGRAM_BINS", 16)
    rng = np.random.default_rng(0)
    groups = {
        "long tail": np.append(rng.lognormal(8, 2, 3000), [1e300, INF]),
        "narrow": 1000 + rng.random(2001) * 1e-9,
        "tied": np.append(np.full(1500, 5.0), rng.normal(5, 1, 1000)),
        "two humps": np.append(rng.normal(-1e6, 1, 500), rng.normal(1e6, 1, 500)),
        "unbounded": np.append(rng.normal(0, 1, 998), [-INF, INF]),
        "single": np.array([3.0]),
        None: rng.random(400),
    }
    rows = [
        (name, value, -value) for name, values in groups.items() for value in values
    ] + [("narrow", None, None)]
    quantile_specs = {
        "q1": Quantile("x", 0.25),
        "q2": Quantile("x", 0.5),
        "mirrored": Quantile("y", 0.9),
    }
    actual = exact_quantiles(
        make_df(spark, "name string, x double, y double", rows),
        ["name"],
        quantile_specs,
        n="count(x)",
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.name]
        assert row.n == len(values)
        expected = (*np.quantile(values, [0.25, 0.5]), np.quantile(-values, 0.9))
        assert (row.q1, row.q2, row.mirrored) == pytest.approx(
            expected, rel=1e-15, abs=1e-9 * (row.name == "two humps")
        )


def test_ordered_scans_carry_group_state_across_segments(spark):
    rng = np.random.default_rng(1)
    keys = ["hot" if n % 2 else f"cold {n % 37}" for n in range(900)]
    rows = [(key, n, [None, 1, 2][rng.integers(3)]) for n, key in enumerate(keys)]
    groups = OrderedGroups.of(
        make_df(spark, "key string, n int, value int", rows), ["key"], ["n"], segments=9
    )
    assert (
        groups.segments.where("key = 'hot'").select("_segment").distinct().count() > 3
    )

    scanned = (
        groups.with_previous("value", "before")
        .where("n NOT BETWEEN 200 AND 700")
        .with_position("position")
    )
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group)
        lagged = [
            (*row, group_rows[i - 1][2] if i else None)
            for i, row in enumerate(group_rows)
        ]
        expected += [
            (*row, i)
            for i, row in enumerate(row for row in lagged if not 200 <= row[1] <= 700)
        ]
    assert (
        collect_tuples(scanned.rows(), "key", "n", "value", "before", "position")
        == expected
    )
