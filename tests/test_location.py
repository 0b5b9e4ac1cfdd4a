"""Tests comparing spatial joins with brute-force results on edge-case geometries."""

import numpy as np
import pytest

from morada.operators import proximity
from morada.plans import location, location_sql
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    physical_plan,
    polygon,
    run_sql,
    collect_tuples,
    write_inputs,
)


def listings_at(points) -> list[dict]:
    return [{"longitude": x, "latitude": y} for x, y in points]


def services_at(layer: str, points) -> list[dict]:
    return [{"layer": layer, "point": {"x": x, "y": y}} for x, y in points]


def random_star_polygon(rng, centre, radius, num_vertices):
    angles = np.sort(rng.uniform(0, 2 * np.pi, num_vertices))
    return centre + radius * rng.uniform(0.4, 1, (num_vertices, 1)) * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )


def random_points(rng, count: int) -> np.ndarray:
    """Sample `count` points each from the globe, a town, a dense block in it, the antimeridian and the North Pole."""
    town_centre = np.array([-43.2, -22.9])
    antimeridian_points = rng.normal([180, 10], 0.01, (count, 2))
    antimeridian_points[:, 0] = (antimeridian_points[:, 0] + 180) % 360 - 180
    return np.concatenate(
        [
            rng.uniform([-180, -90], [180, 90], (count, 2)),
            rng.normal(town_centre, 0.02, (count, 2)),
            rng.normal(town_centre, 0.002, (count, 2)),
            antimeridian_points,
            rng.uniform([-180, 89.98], [180, 90], (count, 2)),
        ]
    )


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    rng = np.random.default_rng(0)
    schools = random_points(rng, 150)
    features = services_at("escolas", [*schools, *schools[::7]]) + services_at(
        "metro", rng.normal([-43.2, -22.9], 0.1, (5, 2))
    )
    features += [
        *services_at("hospitais", [(NAN, 1.0), (1.0, None), (INF, 0.0)]),
        {"layer": "hospitais"},
    ]
    for radius in [0.001, 0.01] * 8 + [0.3, 5.0, 40.0]:
        centre = rng.normal([-43.2, -22.9], 0.01)
        features.append(
            polygon(
                "bairros",
                random_star_polygon(rng, centre, radius, 40),
                random_star_polygon(rng, centre, radius / 4, 5),
                name=f"{radius}",
            )
        )
        if radius < 0.1:
            features += [
                polygon(
                    "favelas",
                    random_star_polygon(rng, centre, radius / 3, 90),
                    random_star_polygon(rng, centre + 0.01, 0.001, 4),
                )
            ] * 2
    features += [
        polygon("favelas", [(-43.2, -22.9), (-43.21, -22.91)], []),
        polygon("favelas"),
    ]
    points = [
        *random_points(rng, 80),
        *schools[:3],
        *schools[:3],
        (180, 90),
        (-180, -90),
        (0, 0),
        (NAN, 0),
        (None, 0),
        (200, 0),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("world"),
        geo_features=features,
        located_listings=listings_at(points),
    )


@pytest.mark.parametrize(
    "name",
    [
        "points_in_polygons",
        "nearest_service",
        "services_within_radius",
        "enrich_listings",
        "reproject_layers",
    ],
)
def test_spatial_jobs_match_brute_force_worldwide(spark, world, name):
    assert_same_rows(
        getattr(location, name)(spark, world).toArrow(),
        run_sql(world, getattr(location_sql, name.upper())),
    )


@pytest.mark.parametrize(
    "name", ["nearest_service", "services_within_radius", "enrich_listings"]
)
def test_subdividing_dense_cells_preserves_results(spark, world, monkeypatch, name):
    monkeypatch.setattr(proximity, "MAX_POINTS_PER_CELL", 4)
    monkeypatch.setattr(proximity, "MAX_TOP_CELLS", 2)
    assert_same_rows(
        getattr(location, name)(spark, world).toArrow(),
        run_sql(world, getattr(location_sql, name.upper())),
    )


@pytest.mark.parametrize("capacity", [4096, 16])
def test_favela_distance_matches_brute_force(spark, world, monkeypatch, capacity):
    monkeypatch.setattr(proximity, "MAX_EDGES_PER_CELL", capacity)
    actual = location.favela_distance(spark, world).toArrow().sort_by("listing_id")
    expected = run_sql(world, location_sql.FAVELA_DISTANCE).sort_by("listing_id")
    assert actual["in_favela"].to_pylist() == expected["in_favela"].to_pylist()
    np.testing.assert_allclose(actual["distance_m"], expected["distance_m"], atol=0.02)


def test_favela_distance_handles_long_edges_and_holes(spark, tmp_path):
    outer = [(0, 40), (0, 42), (2, 42), (2, 40)]
    hole = [(1, 41), (1.1, 41), (1.1, 41.1), (1, 41.1)]
    points = [(0.7003, 39.999), (1.05, 41.002), (0.5, 41.0), (1.05, 41.05)]
    input_dir = write_inputs(
        tmp_path,
        geo_features=[polygon("favelas", outer, hole)],
        located_listings=listings_at(points),
    )
    assert collect_tuples(location.favela_distance(spark, input_dir)) == [
        (1, False, pytest.approx(111.195, abs=0.02)),
        (2, False, pytest.approx(222.39, abs=0.02)),
        (3, True, 0.0),
        (4, False, 1000.0),
    ]


def test_favela_distance_prunes_candidate_edges_of_detailed_boundary(
    spark, tmp_path, monkeypatch
):
    angles = np.linspace(0, 2 * np.pi, 2000, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    favela = polygon("favelas", 0.005 + 0.002 * circle)
    points = 0.005 + 0.003 * circle[::20]
    input_dir = write_inputs(
        tmp_path, geo_features=[favela], located_listings=listings_at(points)
    )
    original_join = proximity._pieces_near
    candidate_dfs = []
    monkeypatch.setattr(
        proximity,
        "_pieces_near",
        lambda *args: candidate_dfs.append(original_join(*args)) or candidate_dfs[-1],
    )
    assert (
        collect_tuples(location.favela_distance(spark, input_dir), "distance_m")
        == [(pytest.approx(111.195, abs=0.02),)] * 100
    )
    assert candidate_dfs[0].count() < len(points) * len(circle) / 50


def test_search_radius_is_configurable(spark, tmp_path):
    stations = services_at(
        "metro", [(0.0, 0.0), (0.0, 0.005), (0.0, 0.3), (180.0, 0.0)]
    )
    input_dir = write_inputs(
        tmp_path, geo_features=stations, located_listings=listings_at([(0.0, 0.0)])
    )
    assert [
        location.services_within_radius(spark, input_dir, radius).first().metro
        for radius in (0, 50_000, 3e7)
    ] == [1, 3, 4]


def test_rejected_features_include_reason(spark, tmp_path, out):
    features = [
        {"layer": "metro", "srid": None},
        {"layer": "metro"},
        {"layer": "bairros", "rings": [None]},
        {"layer": "rios"},
    ]
    assert location.reproject_layers(
        spark, write_inputs(tmp_path, geo_features=features), out
    ).isEmpty()
    assert collect_tuples(
        spark.read.parquet(f"{out}/rejected_features.parquet"), "feature_id", "reason"
    ) == [
        (1, "unsupported coordinate system"),
        (2, "no geometry"),
        (3, "missing or non-finite coordinates"),
    ]


@pytest.mark.parametrize(
    "job",
    [location.points_in_polygons, location.nearest_service, location.favela_distance],
)
def test_spatial_joins_are_equi_joins_without_python_udfs(spark, tiny_dir, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "Python", "Arrow")
    )


def test_large_radius_uses_cell_counts_instead_of_pairwise_join(
    spark, tmp_path, monkeypatch
):
    points, schools = np.random.default_rng(0).normal([-43.2, -22.9], 0.2, (2, 1000, 2))
    input_dir = write_inputs(
        tmp_path,
        geo_features=services_at("escolas", schools),
        located_listings=listings_at(points),
    )
    original_search = proximity._search
    candidate_dfs = []
    monkeypatch.setattr(
        proximity,
        "_search",
        lambda *args: candidate_dfs.append(original_search(*args)) or candidate_dfs[-1],
    )
    counts = [
        count
        for _, count in collect_tuples(
            location.services_within_radius(spark, input_dir, 50_000),
            "listing_id",
            "escolas",
        )
    ]

    (x, y), (sx, sy) = np.radians(points).T[:, :, None], np.radians(schools).T
    haversines = (
        np.sin((y - sy) / 2) ** 2 + np.cos(y) * np.cos(sy) * np.sin((x - sx) / 2) ** 2
    )
    assert (
        counts
        == (2 * 6_371_008.8 * np.arcsin(haversines**0.5) <= 50_000).sum(axis=1).tolist()
    )
    assert candidate_dfs[0].count() < sum(counts) / 20
