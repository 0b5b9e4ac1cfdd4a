"""Tests for neighbourhood areas and favela coverage, checked against closed-form areas and scanline integration."""

import math
import random

import numpy as np
import pytest

from morada.functions.geometry import EARTH_RADIUS_M
from morada.operators import overlay, trapezoids
from morada.operators.layers import load_valid_features
from morada.plans.location import favela_coverage
from morada.sources.tables import read_table
from tests.support import polygon, collect_tuples, write_inputs


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return [(west, south), (west, north), (east, north), (east, south)]


def box_area(west: float, south: float, east: float, north: float) -> float:
    height = math.sin(math.radians(north)) - math.sin(math.radians(south))
    return EARTH_RADIUS_M**2 * math.radians(east - west) * height


def scanline_areas(
    region: list, covers: list[list], num_strips: int = 1500
) -> tuple[float, float]:
    """Approximate a region's total and covered areas with evenly spaced scanlines. Each shape is a list of rings."""
    shape_edges = [
        np.vstack([np.hstack([ring, np.roll(ring, 1, axis=0)]) for ring in shape])
        for shape in (region, *covers)
    ]
    latitudes, height = np.linspace(
        shape_edges[0][:, 1].min(),
        shape_edges[0][:, 1].max(),
        num_strips,
        False,
        retstep=True,
    )
    totals = np.zeros(2)
    for y in latitudes + height / 2:
        crossing_edges = (
            edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T for edges in shape_edges
        )
        xs = [
            np.sort(x1 + (x2 - x1) * (y - y1) / (y2 - y1))
            for x1, y1, x2, y2 in crossing_edges
        ]
        breakpoints = np.sort(np.concatenate(xs))
        in_region, *in_covers = (
            shape_xs.searchsorted((breakpoints[1:] + breakpoints[:-1]) / 2) % 2 == 1
            for shape_xs in xs
        )
        segment_areas = np.diff(breakpoints) * box_area(
            0, y - height / 2, 1, y + height / 2
        )
        totals += (
            segment_areas[in_region].sum(),
            segment_areas[in_region & np.any(in_covers, axis=0)].sum(),
        )
    return tuple(totals)


def test_coverage_handles_holes_overlaps_borders_and_invalid_features(spark, tmp_path):
    features = [
        polygon("bairros", box(-1, 59, 3, 63), box(0, 60, 1, 61), name="with a hole"),
        polygon("bairros", box(3, 59, 4, 63)[::-1], name="next door"),
        polygon("bairros", box(3, 59, 4, 63)[::-1]),
        polygon("bairros", [(0, 0), (1, 1)], [(5, 5), (6, 7), (7, 9)], name="no land"),
        polygon("bairros", box(170, 0, 181, 1), name="off the map"),
        polygon("bairros", box(-100, -80, -40, -20), name="huge"),
        *[polygon("favelas", box(0.5, 60.5, 3.5, 62))] * 300,
        polygon("favelas", box(2, 61, 3.25, 62.5)),
        polygon("favelas", box(-50.001, -30.001, -50, -30)),
        polygon("favelas", box(-200, -80, 0, 80)),
    ]
    coverage_df = favela_coverage(spark, write_inputs(tmp_path, geo_features=features))
    adjacent_areas = box_area(3, 59, 4, 63), box_area(3, 60.5, 3.5, 62) + box_area(
        3, 62, 3.25, 62.5
    )
    expected = {
        (1, "with a hole"): (
            box_area(-1, 59, 3, 63) - box_area(0, 60, 1, 61),
            box_area(0.5, 60.5, 3, 62)
            - box_area(0.5, 60.5, 1, 61)
            + box_area(2, 62, 3, 62.5),
        ),
        (2, "next door"): adjacent_areas,
        (3, None): adjacent_areas,
        (4, "no land"): (0, 0),
        (6, "huge"): (
            box_area(-100, -80, -40, -20),
            box_area(-50.001, -30.001, -50, -30),
        ),
    }
    assert {row[:2]: row[2:] for row in collect_tuples(coverage_df)} == {
        key: (
            pytest.approx((area, covered, covered / area), rel=1e-9)
            if area
            else (0, 0, None)
        )
        for key, (area, covered) in expected.items()
    }


def test_coverage_handles_self_intersecting_rings_in_dense_cells(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)

    def make_random_rings(max_offset: float) -> list[list[tuple]]:
        x = rng.uniform(-44.2, -43.8)
        y = rng.uniform(-22.2, -21.8)
        return [
            [
                (
                    x + rng.uniform(-max_offset, max_offset),
                    y + rng.uniform(-max_offset, max_offset),
                )
                for _ in range(n)
            ]
            for n in (9, 3)
        ]

    regions = [make_random_rings(0.2) for _ in range(4)]
    covers = [make_random_rings(0.05) for _ in range(25)]
    rows = [
        *(polygon("bairros", *rings) for rings in regions),
        *(polygon("favelas", *rings) for rings in covers),
    ]
    input_dir = write_inputs(tmp_path, geo_features=rows)
    baseline_areas = [
        row[2:4] for row in collect_tuples(favela_coverage(spark, input_dir))
    ]
    assert baseline_areas == [
        pytest.approx(scanline_areas(region, covers), rel=1e-3) for region in regions
    ]

    monkeypatch.setattr(overlay, "MAX_COVER_EDGES", 25)
    monkeypatch.setattr(overlay, "REGIONS_PER_PART", 2)
    monkeypatch.setattr(trapezoids, "MAX_SIDES_AT_ONCE", 40)
    subdivided_areas = [
        row[2:4] for row in collect_tuples(favela_coverage(spark, input_dir))
    ]
    assert subdivided_areas == [pytest.approx(row, rel=1e-9) for row in baseline_areas]


def test_coverage_of_stored_layers_matches_scanline_areas(spark, data_dir):
    features = load_valid_features(
        read_table(spark, data_dir, "geo_features"), ["bairros", "favelas"]
    ).collect()
    shapes = {
        row.feature_id: [np.array(ring) for ring in row.geometry] for row in features
    }
    favelas = [shapes[row.feature_id] for row in features if row.layer == "favelas"]
    coverage_rows = favela_coverage(spark, data_dir).collect()
    bairro_ids = [row.feature_id for row in features if row.layer == "bairros"]
    assert sorted(row.bairro_id for row in coverage_rows) == sorted(bairro_ids)
    for row in coverage_rows:
        bbox_min, bbox_max = (
            agg_fn(np.vstack(shapes[row.bairro_id]), axis=0)
            for agg_fn in (np.min, np.max)
        )
        candidates = [
            rings
            for rings in favelas
            if (np.vstack(rings).min(axis=0) < bbox_max).all()
        ]
        candidates = [
            rings
            for rings in candidates
            if (np.vstack(rings).max(axis=0) > bbox_min).all()
        ]
        assert row[2:4] == pytest.approx(
            scanline_areas(shapes[row.bairro_id], candidates), rel=2e-3, abs=100
        )
