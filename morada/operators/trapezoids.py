"""Polygon clipping and area calculation by trapezoidal decomposition, within a single task.

An edge is a row `x1, y1, x2, y2` in degrees with `y1 < y2`. Regions follow the even-odd rule: a point is inside
if an odd number of edges lie to its west. Each slab, the band between two consecutive latitudes at which edges
end or intersect, decomposes into trapezoids.
"""

import numpy as np

from morada.functions.geometry import EARTH_RADIUS_M

MAX_SIDES_AT_ONCE = 200_000

# Intersection tolerance in degrees (about a micrometre). Edges that cross by less are treated as touching.
_TOUCHING = 1e-11


def orient_edges_upward(edges: np.ndarray) -> np.ndarray:
    """Orient edges so that `y1 < y2`. Horizontal edges are dropped because they do not define any trapezoid."""
    edges = edges[edges[:, 1] != edges[:, 3]]
    return np.where(edges[:, [1]] < edges[:, [3]], edges, np.roll(edges, 2, axis=1))


def clip(
    edges: np.ndarray, west: float, south: float, east: float, north: float
) -> np.ndarray:
    """Clip a region to a bounding box. Edges west or east of it are projected onto its sides, where pairs cancel."""
    edges = edges[(edges[:, 3] > south) & (edges[:, 1] < north)]
    x1, y1, x2, y2 = edges.T
    y_min = np.maximum(y1, south)
    y_max = np.minimum(y2, north)
    side_ys = [
        y1
        + (y2 - y1) * np.divide(x - x1, x2 - x1, where=(x1 < x) != (x2 < x), out=0 * x1)
        for x in (west, east)
    ]
    ys = np.sort([y_min, *np.clip(side_ys, y_min, y_max), y_max], axis=0)
    xs = _interpolate_x(edges, ys)
    segments = np.stack([xs[:-1], ys[:-1], xs[1:], ys[1:]], axis=-1).reshape(-1, 4)
    mid_xs = (segments[:, 0] + segments[:, 2]) / 2

    clipped = [
        segments[(west < mid_xs) & (mid_xs < east) & (segments[:, 1] < segments[:, 3])]
    ]
    for x, is_outside in ((west, mid_xs <= west), (east, mid_xs >= east)):
        endpoints, counts = np.unique(segments[is_outside, 1::2], return_counts=True)
        clipped.append(
            np.insert(endpoints[counts % 2 == 1].reshape(-1, 2), [0, 1], x, axis=1)
        )
    return np.vstack(clipped)


def compute_coverage_per_region(
    regions: list[np.ndarray], covers: list[np.ndarray]
) -> np.ndarray:
    """Return each region's spherical area and its overlap with the union of `covers`, in square metres."""
    cover_bboxes = np.array(list(map(_bounding_box, covers))).reshape(-1, 4)
    areas = []
    for region in regions:
        bbox = _bounding_box(region)
        candidates = np.flatnonzero(
            ((cover_bboxes[:, :2] < bbox[2:]) & (cover_bboxes[:, 2:] > bbox[:2])).all(
                axis=1
            )
        )
        areas.append(
            _compute_covered_area(
                [region, *(clip(covers[i], *bbox) for i in candidates)]
            )
        )
    return np.array(areas)


def _bounding_box(edges: np.ndarray) -> np.ndarray:
    vertices = edges.reshape(-1, 2)
    return np.append(vertices.min(axis=0), vertices.max(axis=0))


def _compute_covered_area(polygons: list[np.ndarray]) -> np.ndarray:
    """Return the area of the first polygon and how much of it the other polygons cover.

    Slabs are processed in bounded batches and subdivided until no edges intersect within a slab.
    """
    edges = np.vstack(polygons)
    polygon_ids = np.repeat(np.arange(len(polygons)), list(map(len, polygons)))
    totals = np.zeros(2)
    pending = [np.unique(edges[:, 1::2])]
    while pending:
        levels = pending.pop()
        starts, stops = (
            levels.searchsorted(edges[:, y_col]).clip(max=len(levels) - 1)
            for y_col in (1, 3)
        )
        counts = stops - starts
        if counts.sum() > MAX_SIDES_AT_ONCE and len(levels) > 2:
            pending += [levels[: len(levels) // 2 + 1], levels[len(levels) // 2 :]]
            continue
        edge_ids = np.repeat(np.arange(len(edges)), counts)
        slab_ids = (
            np.arange(len(edge_ids)) + (starts + counts - np.cumsum(counts))[edge_ids]
        )
        xs = _interpolate_x(edges[edge_ids], levels[[slab_ids, slab_ids + 1]])
        order = np.lexsort((xs.sum(axis=0), slab_ids))
        edge_ids = edge_ids[order]
        slab_ids = slab_ids[order]
        xs = xs[:, order]
        refined_levels = np.union1d(levels, _find_edge_crossings(levels, slab_ids, xs))
        if len(refined_levels) > len(levels):
            pending.append(refined_levels)
        else:
            totals += _sum_trapezoid_areas(levels, slab_ids, xs, polygon_ids[edge_ids])
    return totals


def _interpolate_x(edges: np.ndarray, y: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = edges.T
    return np.where(y == y2, x2, x1 + (x2 - x1) * ((y - y1) / (y2 - y1)))


def _find_edge_crossings(
    levels: np.ndarray, slab_ids: np.ndarray, xs: np.ndarray
) -> np.ndarray:
    """Return the intersection latitudes of edges that are adjacent at the midline of their slab."""
    gaps = np.diff(xs)
    crossings = np.flatnonzero(
        (np.diff(slab_ids) == 0) & (gaps.min(axis=0) < -_TOUCHING)
    )
    bottom_gap, top_gap = gaps[:, crossings]
    return levels[slab_ids[crossings]] + np.diff(levels)[slab_ids[crossings]] * (
        bottom_gap / (bottom_gap - top_gap)
    )


def _sum_trapezoid_areas(
    levels: np.ndarray, slab_ids: np.ndarray, xs: np.ndarray, polygon_ids: np.ndarray
) -> np.ndarray:
    """Sum the trapezoids between adjacent edges into the total and covered area of polygon 0.

    Every polygon must have an even number of edges in each slab.
    """
    signs = np.empty(len(polygon_ids), np.int64)
    signs[np.argsort(polygon_ids, kind="stable")] = np.resize([1, -1], len(polygon_ids))
    in_region, is_covered = (
        np.cumsum(signs * mask)[:-1] > 0 for mask in (polygon_ids == 0, polygon_ids > 0)
    )

    bottom_width, top_width = np.radians(np.diff(xs)[:, in_region])
    south, north = np.radians(levels[[slab_ids, slab_ids + 1]][:, :-1][:, in_region])
    mid_lat = (south + north) / 2
    half_height = (north - south) / 2
    # Integrate the linearly varying width times the cosine of the latitude.
    mean_width_term = (bottom_width + top_width) * np.cos(mid_lat) * np.sin(half_height)
    areas = EARTH_RADIUS_M**2 * (
        mean_width_term
        - (top_width - bottom_width)
        * np.sin(mid_lat)
        * (np.sinc(half_height / np.pi) - np.cos(half_height))
    )
    return np.array([areas.sum(), areas[is_covered[in_region]].sum()])
