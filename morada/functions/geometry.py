"""Geospatial expressions over plain structs and arrays.

A vertex is `struct<x, y>`, a ring is an array of vertices and a geometry is an array of rings. A
point is a geometry of one ring with one vertex, so the same functions handle points and polygons.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from morada.functions.numbers import is_finite
from morada.functions.sql import literal

GEOMETRY_TYPE = "array<array<struct<x: double, y: double>>>"
EARTH_RADIUS_M = 6_371_008.8
DEGREES_SRID = 4326
UTM_23S_SRID = 31983


@dataclass(frozen=True)
class TransverseMercator:
    """Parameters of a transverse Mercator projection in metres, such as a UTM zone."""

    semi_major_axis: float
    inverse_flattening: float
    central_meridian: float
    scale: float
    false_easting: float
    false_northing: float


# SIRGAS 2000 / UTM zone 23S, the CRS in which the municipal layers are published.
UTM_23S = TransverseMercator(
    6_378_137.0, 298.257222101, -45.0, 0.9996, 500_000.0, 10_000_000.0
)


def is_valid_coordinate(
    longitude: str = "longitude", latitude: str = "latitude"
) -> str:
    """Check that both coordinates are non-null and in range, which also excludes NaN."""
    return f"({longitude} >= -180 AND {longitude} <= 180 AND {latitude} >= -90 AND {latitude} <= 90)"


def is_complete_geometry(geometry: str) -> str:
    """Check that no ring, vertex or coordinate is null, NaN or infinite."""
    return f"coalesce(forall(flatten({geometry}), v -> {is_finite('v.x')} AND {is_finite('v.y')}), false)"


def vertex_count(geometry: str) -> str:
    """Count the stored vertices across all rings."""
    return f"bigint(array_size(flatten({geometry})))"


def first_vertex(geometry: str) -> str:
    """Return the first stored vertex, or null if there is none."""
    return f"get(flatten({geometry}), 0)"


def unproject(geometry: str, projection: TransverseMercator = UTM_23S) -> str:
    """Convert projected coordinates in metres to longitude and latitude, with sub-millimetre accuracy.

    Uses Krüger's series to fourth order (Karney, "Transverse Mercator with an accuracy of a few
    nanometers", 2011). Each step is a separate `transform` over the ring, so no term is evaluated twice.
    """
    n = 1 / (2 * projection.inverse_flattening - 1)
    radius = literal(
        projection.scale
        * projection.semi_major_axis
        / (1 + n)
        * (1 + n**2 / 4 + n**4 / 64)
    )
    to_sphere_coeffs = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    )
    to_ellipsoid_coeffs = (
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    )
    steps = (
        (
            f"(v.x - {literal(projection.false_easting)}) / {radius}",
            f"(v.y - {literal(projection.false_northing)}) / {radius}",
        ),
        (
            f"v.x - {_harmonic_series(to_sphere_coeffs, 'cos({k} * v.y) * sinh({k} * v.x)')}",
            f"v.y - {_harmonic_series(to_sphere_coeffs, 'sin({k} * v.y) * cosh({k} * v.x)')}",
        ),
        ("atan2(sinh(v.x), cos(v.y))", "asin(sin(v.y) / cosh(v.x))"),
        (
            f"degrees(v.x) + {literal(projection.central_meridian)}",
            f"degrees(v.y + {_harmonic_series(to_ellipsoid_coeffs, 'sin({k} * v.y)')})",
        ),
    )
    ring_expr = "ring"
    for x, y in steps:
        ring_expr = f"transform({ring_expr}, v -> struct({x} AS x, {y} AS y))"
    return f"transform({geometry}, ring -> {ring_expr})"


def _harmonic_series(coefficients: Sequence[float], term_template: str) -> str:
    return (
        "("
        + " + ".join(
            f"{literal(c)} * {term_template.format(k=2 * j)}"
            for j, c in enumerate(coefficients, 1)
        )
        + ")"
    )


def boundary_edges(geometry: str) -> str:
    """Return all edges as `struct<x1, y1, x2, y2>`, treating rings as closed and skipping those under three vertices."""
    next_vertex = "ring[(i + 1) % size(ring)]"
    edges = f"transform(ring, (v, i) -> struct(v.x AS x1, v.y AS y1, {next_vertex}.x AS x2, {next_vertex}.y AS y2))"
    return f"flatten(transform(filter({geometry}, ring -> size(ring) >= 3), ring -> {edges}))"


def close_rings(geometry: str) -> str:
    """Close open rings by appending their first vertex, and drop rings too short to enclose an area."""
    closed_ring = "if(get(ring, 0) <=> get(ring, size(ring) - 1), ring, concat(ring, slice(ring, 1, 1)))"
    return (
        f"filter(transform({geometry}, ring -> {closed_ring}), ring -> size(ring) >= 4)"
    )


def is_clockwise(ring: str) -> str:
    """Check a closed ring's winding order by its signed area, with y relative to the first vertex for precision."""
    area_term = f"(get({ring}, i + 1).x - v.x) * ((get({ring}, i + 1).y - {ring}[0].y) + (v.y - {ring}[0].y))"
    return f"(aggregate(transform({ring}, (v, i) -> coalesce({area_term}, 0D)), 0D, (total, strip) -> total + strip) > 0)"


def to_cartesian(longitude: str, latitude: str) -> str:
    """Convert a point to Earth-centred `struct<x, y, z>` in metres, avoiding edge cases at the poles and antimeridian."""
    radius = literal(EARTH_RADIUS_M)
    parallel_radius = f"{radius} * cos(radians({latitude}))"
    return (
        f"struct({parallel_radius} * cos(radians({longitude})) AS x, {parallel_radius} * sin(radians({longitude})) AS y, "
        f"{radius} * sin(radians({latitude})) AS z)"
    )


def chord_to_arc(chord: str) -> str:
    """Convert a chord length (straight-line distance) to a great-circle distance."""
    diameter = literal(2 * EARTH_RADIUS_M)
    return f"({diameter} * asin(if({chord} > {diameter}, 1D, {chord} / {diameter})))"


def haversine_distance_m(
    longitude: str, latitude: str, other_longitude: str, other_latitude: str
) -> str:
    """Compute the great-circle distance in metres between two points with the haversine formula."""
    cos_product = f"cos(radians({latitude})) * cos(radians({other_latitude}))"
    lat_term = f"pow(sin(radians({latitude} - {other_latitude}) / 2), 2)"
    lon_term = f"pow(sin(radians({longitude} - {other_longitude}) / 2), 2)"
    return chord_to_arc(
        f"({literal(2 * EARTH_RADIUS_M)} * sqrt({lat_term} + {cos_product} * {lon_term}))"
    )


def arc_to_chord(arc: str) -> str:
    """Convert a great-circle distance to a chord length (straight-line distance)."""
    diameter = literal(2 * EARTH_RADIUS_M)
    return f"if({arc} < pi() / 2 * {diameter}, {diameter} * sin({arc} / {diameter}), double('inf'))"


def mercator_tile(longitude: str, latitude: str, zoom: int) -> tuple[str, str]:
    """Return the x and y indices of the Web Mercator tile that contains a point."""
    mercator_y = f"ln(tan(radians({latitude})) + sec(radians({latitude})))"
    return (
        f"floor({2**zoom} * ({longitude} + 180) / 360)",
        f"floor({2**zoom} * (1 - {mercator_y} / pi()) / 2)",
    )
