"""Tests for comparable listings, checked against a brute-force all-pairs search."""

import re

import numpy as np
import pytest

from morada.functions.geometry import EARTH_RADIUS_M
from morada.operators import comparables
from morada.plans.preparation_sql import MODELLING_ROWS
from morada.plans.studies import comparable_listings
from tests.support import physical_plan, run_sql, table, collect_tuples, write_inputs


def brute_force_comparables(rows, count=10, radius_m=1000):
    """Return each listing's comparables as (id, distance) pairs, keyed by listing id."""
    ids, area = (
        np.array([row[name] for row in rows]) for name in ("listing_id", "area")
    )
    x, y = (
        np.radians([row[name] for row in rows]) for name in ("longitude", "latitude")
    )
    group_keys = np.array(
        [repr([row.get(name) for name in comparables.ALIKE]) for row in rows]
    )
    comparables_by_id = {}
    for n, listing_id in enumerate(ids):
        haversine = (
            np.sin((y - y[n]) / 2) ** 2
            + np.cos(y) * np.cos(y[n]) * np.sin((x - x[n]) / 2) ** 2
        )
        distances_m = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(max=1)))
        candidates = np.flatnonzero(
            (group_keys == group_keys[n])
            & (distances_m <= radius_m)
            & (ids != listing_id)
        )
        nearest = candidates[
            np.lexsort(
                [
                    ids[candidates],
                    abs(area[candidates] - area[n]),
                    distances_m[candidates],
                ]
            )
        ][:count]
        comparables_by_id[listing_id] = list(
            zip(ids[nearest], distances_m[nearest], strict=True)
        )
    return comparables_by_id


def test_job_result_and_written_comparables_match_brute_force(spark, data_dir, out):
    rows = {
        row["listing_id"]: row for row in run_sql(data_dir, MODELLING_ROWS).to_pylist()
    }
    expected = brute_force_comparables(list(rows.values()))
    actual = collect_tuples(comparable_listings(spark, data_dir, out))
    assert [row[0] for row in actual] == sorted(rows)
    for listing_id, _, price, count, closest_id, estimate, ratio in actual:
        comparable_rows = [
            rows[comparable_id] for comparable_id, _ in expected[listing_id]
        ]
        assert count == len(comparable_rows)
        if comparable_rows:
            expected_estimate = rows[listing_id]["area"] * np.median(
                [row["preco"] / row["area"] for row in comparable_rows]
            )
            assert closest_id == comparable_rows[0]["listing_id"] and (
                estimate,
                ratio,
            ) == pytest.approx((expected_estimate, price / expected_estimate))
        else:
            assert closest_id is estimate is ratio is None
    written_df = spark.read.parquet(f"{out}/comparables.parquet")
    assert collect_tuples(
        written_df, "listing_id", "rank", "comparable_id", "distance_m"
    ) == [
        (listing_id, rank, comparable_id, pytest.approx(distance_m, abs=1e-3))
        for listing_id in sorted(expected)
        for rank, (comparable_id, distance_m) in enumerate(expected[listing_id], 1)
    ]


def test_dense_clusters_and_duplicate_coordinates_are_exact_without_cross_join(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    joined_dfs = []
    original_join = comparables.salted_join
    spreads = [0.0] * 1500 + [1e-5] * 1200 + [1e-2] * 300
    points = [rng.normal((-43, -22), spread) for spread in spreads]
    points += [(179.9999, 0.0), (-179.9998, 0.0), (10.0, 89.9999), (-170.0, 89.9998)]
    rows = [
        {
            "listing_id": n,
            "longitude": x,
            "latitude": y,
            "preco": 9.0,
            "area": float(rng.geometric(0.02)),
        }
        for n, (x, y) in enumerate(points)
    ]
    monkeypatch.setattr(
        comparables,
        "salted_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    result_df = comparables.add_comparables(
        table(spark, "located_listings", rows), count=3
    )
    expected = {
        listing_id: [comparable_id for comparable_id, _ in nearest]
        for listing_id, nearest in brute_force_comparables(rows, 3).items()
    }
    assert (
        dict(collect_tuples(result_df, "listing_id", "comparables.comparable_id"))
        == expected
    )
    assert max(df.count() for df in joined_dfs) < 200 * len(rows)


def test_each_location_probes_few_cells_and_comparables_are_shuffled_once(
    spark, monkeypatch
):
    lookup_dfs = []
    original_join = comparables.salted_join
    points = np.random.default_rng(1).normal((-43, -22), 0.03, (400, 2))
    rows = [
        {"listing_id": n, "longitude": x, "latitude": y, "preco": 9.0, "area": 50.0}
        for n, (x, y) in enumerate(points)
    ]
    monkeypatch.setattr(
        comparables,
        "salted_join",
        lambda *args: lookup_dfs.append(args[1]) or original_join(*args),
    )
    result_df = comparables.add_comparables(table(spark, "located_listings", rows))
    expected = {
        listing_id: [comparable_id for comparable_id, _ in nearest]
        for listing_id, nearest in brute_force_comparables(rows).items()
    }
    assert (
        dict(collect_tuples(result_df, "listing_id", "comparables.comparable_id"))
        == expected
    )
    [probes_df] = (df for df in lookup_dfs if "origin" in df.columns)
    assert probes_df.count() <= 5 * len(rows)
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\bspot#", physical_plan(result_df)))
        == 1
    )


@pytest.mark.parametrize(("spread", "radius_m"), [(0.02, 1000), (90, 3e6), (90, 1e9)])
def test_grid_cells_cover_poles_antimeridian_and_any_radius(spark, spread, radius_m):
    samples = np.random.default_rng(2).uniform(-1, 1, (60, 2))
    points = [(180 * x, np.sign(y) * 90 - spread * y) for x, y in samples[:40]]
    points += [(np.sign(x) * 180 - spread * x, spread * y) for x, y in samples[40:]]
    rows = [
        {"listing_id": n, "longitude": x, "latitude": y, "preco": 9.0, "area": 50.0}
        for n, (x, y) in enumerate(points)
    ]
    result_df = comparables.add_comparables(
        table(spark, "located_listings", rows), len(rows), radius_m
    )
    expected = {
        listing_id: [comparable_id for comparable_id, _ in nearest]
        for listing_id, nearest in brute_force_comparables(
            rows, len(rows), radius_m
        ).items()
    }
    assert (
        dict(collect_tuples(result_df, "listing_id", "comparables.comparable_id"))
        == expected
    )


def test_handles_duplicate_ids_null_areas_and_equidistant_locations(spark):
    listings = [(1, 0.0, 50.0), (3, -0.001, 60.0), (4, -0.001, 70.0), (2, 0.001, 50.0)]
    listings += [
        (5, 9.0, 50.0),
        (5, 9.0, 50.0),
        (6, 9.0, 55.0),
        (1, 20.0, 50.0),
        (7, 20.0, None),
    ]
    rows = [
        {"listing_id": n, "longitude": x, "latitude": 0.0, "preco": 9.0, "area": area}
        for n, x, area in listings
    ]
    result_df = comparables.add_comparables(
        table(spark, "located_listings", rows).repartition(3), count=2
    )
    assert collect_tuples(result_df, "listing_id", "comparables.comparable_id") == [
        (1, [3, 4]),
        (1, [7]),
        (2, [1, 3]),
        (3, [4, 1]),
        (4, [3, 1]),
        (5, [6]),
        (5, [6]),
        (6, [5, 5]),
    ]
    assert comparables.add_comparables(table(spark, "located_listings", [])).isEmpty()


def test_breaks_ties_by_area_then_id_and_matches_only_within_group(spark, tmp_path):
    listings = [
        (50.0, 100.0, None),
        (60.0, 180.0, None),
        (40.0, 160.0, None),
        (50.0, 100.0, None),
        (60.0, 150.0, 2),
    ]
    rows = [
        {
            "url": f"/{n}",
            "area": area,
            "preco": price,
            "quartos": rooms,
            "longitude": 1.0,
            "latitude": 1.0,
        }
        for n, (area, price, rooms) in enumerate(listings)
    ]
    result_df = comparable_listings(
        spark, write_inputs(tmp_path, located_listings=rows), count=2
    )
    assert collect_tuples(
        result_df, "listing_id", "comparables", "closest_id", "estimate"
    ) == [
        (1, 2, 4, 125.0),
        (2, 2, 1, 120.0),
        (3, 2, 1, 80.0),
        (4, 2, 1, 125.0),
        (5, 0, None, None),
    ]
