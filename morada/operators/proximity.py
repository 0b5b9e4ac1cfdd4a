"""Exact nearest-neighbour and radius joins between query points (places) and targets, at any distance and density.

Targets (points or short edges) are indexed in a hierarchical grid, where each cell stores the
bounding box of its members. Places are grouped into query blocks about a kilometre wide. Each block
is joined with the index one level at a time, from coarsest to finest, pruning cells that are provably
too far away. Only then are individual places joined with the few candidate targets left for their
block. A cell at any level that lies entirely within the radius is counted without being expanded.
Where targets are dense, both cells and blocks are subdivided further.

Bounding boxes use Earth-centred Cartesian coordinates in metres, where Euclidean distance gives the
same ordering as great-circle distance. The grid only affects how rows are grouped, never the results.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from morada.functions.geometry import (
    chord_to_arc,
    boundary_edges,
    to_cartesian,
    arc_to_chord,
    is_valid_coordinate,
)
from morada.functions.numbers import is_finite
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    literal_array,
    to_named_columns,
)
from morada.operators.containment import COORDINATE_COLUMNS
from morada.operators.joins import MAX_BROADCAST_ROWS, salted_join
from morada.operators.partitioning import repartition_by_keys
from morada.session import materialize

# A cell at level n is 360 / 8**n degrees wide: about 1.2 km at level 5, and a few nanometres at level 17.
SUBDIVISION = 8
BLOCK_LEVEL = 5
FINEST_LEVEL = 17
MAX_TOP_CELLS = 256
MAX_POINTS_PER_CELL = 256
MAX_EDGES_PER_CELL = 4096
EDGES_PER_STRETCH = 8

# Maximum segment length in degrees. At this length, a chord is within a centimetre of the edge it approximates.
_EDGE_PIECE_DEGREES = 0.005
_ROUNDING_SLACK_M = 1e-7
_TARGET_LEVEL = -1
_NODE_KEY = ["layer", "node"]
_ENTRY = "struct(node, low, high, anchor, copies)"


class _GridLevel(NamedTuple):
    """The non-empty cells of one index level.

    Each cell lists its subcells or targets in `children`; `entries` is the total number of children.
    """

    number: int
    cells: DataFrame
    occupied: int
    entries: int


def find_nearby_points(
    places: DataFrame,
    points: DataFrame,
    layers: Sequence[str],
    radius_m: float = 0.0,
    nearest: bool = True,
) -> DataFrame:
    """Find the points near each distinct place, per layer. Places with no candidates in any layer are omitted.

    `<layer>_count` is the number of points within `radius_m`. With `nearest`, `<layer>_id` and
    `<layer>_m` are the closest point and its distance; co-located points resolve to the lowest ID.
    """
    valid_points_df = points.where(
        f"{is_finite('longitude')} AND {is_finite('latitude')}"
    )
    locations = with_columns(
        valid_points_df,
        layer=f"int(array_position({literal_array(layers)}, layer)) - 1",
    ).groupBy("layer", *COORDINATE_COLUMNS)
    locations = with_columns(
        locations.agg(*to_named_columns(id="min(feature_id)", copies="count(*)")),
        anchor=to_cartesian(*COORDINATE_COLUMNS),
    )
    targets = locations.selectExpr(
        "layer",
        f"{_cell_id_struct(_TARGET_LEVEL, 'id', '0L')} AS node",
        "anchor AS low",
        "anchor AS high",
        "anchor",
        "copies",
    )
    limit_m = math.inf if nearest else 0.0
    pairs_df = _search(
        places,
        materialize(targets),
        len(layers),
        radius_m,
        limit_m,
        MAX_POINTS_PER_CELL,
    )
    layer_aggs = {}
    for layer_index, layer in enumerate(layers):
        chord = f"if(layer = {layer_index}, chord, NULL)"
        layer_aggs[f"{layer}_count"] = (
            f"sum(if({chord} <= {arc_to_chord(literal(float(radius_m)))}, copies, 0))"
        )
        if nearest:
            layer_aggs |= {
                f"{layer}_id": f"min_by(node.x, {chord})",
                f"{layer}_m": chord_to_arc(f"min({chord})"),
            }
    return (
        with_columns(pairs_df, chord=_euclidean_norm("position.{0} - anchor.{0}"))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(*to_named_columns(**layer_aggs))
    )


def compute_boundary_distances(
    places: DataFrame, polygons: DataFrame, limit_m: float
) -> DataFrame:
    """Compute `distance_m` from each distinct place to the nearest polygon boundary, omitting places beyond `limit_m`."""
    pairs_df = _pieces_near(places, materialize(_split_boundaries(polygons)), limit_m)
    # Each segment runs from its anchor to the opposite corner of its bounding box.
    segment_distance = _distance_to_segment(
        "position", "(low.{0} + high.{0} - 2 * anchor.{0})"
    )
    nearest_df = pairs_df.groupBy(*COORDINATE_COLUMNS).agg(
        *to_named_columns(chord=f"min({segment_distance})")
    )
    distances_df = nearest_df.selectExpr(
        *COORDINATE_COLUMNS, f"{chord_to_arc('chord')} AS distance_m"
    )
    return distances_df.where(f"distance_m <= {literal(limit_m)}")


def _pieces_near(places: DataFrame, stretches: DataFrame, limit_m: float) -> DataFrame:
    """Join each place with the segments of only those polylines (`stretches`) that could contain its nearest point."""
    capacity = math.ceil(MAX_EDGES_PER_CELL / EDGES_PER_STRETCH)
    bounds_df = _search(
        places, stretches.drop("pieces", "tip", "bulge"), 1, 0.0, limit_m, capacity
    ).selectExpr(
        *COORDINATE_COLUMNS,
        "node",
        f"{_euclidean_norm('greatest(low.{0} - position.{0}, position.{0} - high.{0}, 0D)')} AS to_box",
        f"{_euclidean_norm('position.{0} - anchor.{0}')} AS to_anchor",
    )
    in_range_df = bounds_df.where(f"to_box <= {arc_to_chord(literal(float(limit_m)))}")
    candidates_df = with_columns(
        in_range_df,
        reach=f"min(to_anchor) OVER (PARTITION BY {comma_separated(COORDINATE_COLUMNS)})",
    ).where("to_box <= reach")
    candidates_df = materialize(
        with_columns(
            candidates_df.select(*COORDINATE_COLUMNS, "node", "reach"),
            position=to_cartesian(*COORDINATE_COLUMNS),
        )
    )
    joined_df = salted_join(
        candidates_df,
        stretches.select("node", "anchor", "tip", "bulge", "pieces"),
        ["node"],
        COORDINATE_COLUMNS,
        "inner",
    )
    # A diagonal polyline's bounding box is mostly empty, so its anchor-to-tip line gives a much tighter bound.
    pruned_df = joined_df.where(
        f"{_distance_to_segment('position')} <= reach + bulge + {literal(_ROUNDING_SLACK_M)}"
    )
    return pruned_df.selectExpr(*COORDINATE_COLUMNS, "position", "inline(pieces)")


def _split_boundaries(polygons: DataFrame) -> DataFrame:
    """Split polygon boundaries into short polylines to use as search targets.

    Each polyline spans a few consecutive edges, or part of a long one, and lists its straight segments in
    `pieces`. No segment is further than `bulge` from the line between the polyline's `anchor` and `tip`.
    """
    chunk_indices = f"sequence(0, int(size(edges) div {EDGES_PER_STRETCH}))"
    edge_chunks = f"transform({chunk_indices}, run -> slice(edges, run * {EDGES_PER_STRETCH} + 1, {EDGES_PER_STRETCH}))"
    edges_df = polygons.selectExpr(f"{boundary_edges('geometry')} AS edges").selectExpr(
        f"explode({edge_chunks}) AS edges"
    )
    edges_df = edges_df.distinct().selectExpr("xxhash64(edges) AS run", "inline(edges)")
    edges_df = edges_df.where(
        f"{is_valid_coordinate('x1', 'y1')} AND {is_valid_coordinate('x2', 'y2')}"
    )
    edges_df = with_columns(
        edges_df,
        pieces=f"1 + floor(greatest(abs(x2 - x1), abs(y2 - y1)) / {literal(_EDGE_PIECE_DEGREES)})",
    )
    start, end = (
        to_cartesian(
            f"x1 + (x2 - x1) * {step} / pieces", f"y1 + (y2 - y1) * {step} / pieces"
        )
        for step in ("(piece - 1)", "piece")
    )
    segments_df = with_columns(
        with_columns(edges_df, piece="explode(sequence(1L, pieces))"),
        anchor=start,
        tip=end,
    )
    segment_boxes_df = with_columns(
        segments_df,
        layer="0",
        node=_cell_id_struct(_TARGET_LEVEL, "run", f"piece div {EDGES_PER_STRETCH}"),
        low=_vector_struct("least(anchor.{0}, tip.{0})"),
        high=_vector_struct("greatest(anchor.{0}, tip.{0})"),
    )
    polylines_df = segment_boxes_df.groupBy(*_NODE_KEY).agg(
        *to_named_columns(
            low=_vector_struct("min(low.{0})"),
            high=_vector_struct("max(high.{0})"),
            anchor="min(least(anchor, tip))",
            tip="max(greatest(anchor, tip))",
            corners="flatten(collect_list(array(anchor, tip)))",
            copies="1L",
            pieces="collect_list(struct(low, high, anchor))",
        )
    )
    return with_columns(
        polylines_df,
        bulge=f"array_max(transform(corners, it -> {_distance_to_segment('it')}))",
    ).drop("corners")


def _distance_to_segment(point: str, direction: str = "(tip.{0} - anchor.{0})") -> str:
    """Build a SQL expression for the distance from `point` to the segment from `anchor` to `anchor + direction`."""
    offset = f"({point}.{{0}} - anchor.{{0}})"
    projection = f"try_divide({_sum_over_axes(f'{offset} * {direction}')}, {_sum_over_axes(f'{direction} * {direction}')})"
    return _euclidean_norm(
        f"{offset} - least(greatest({projection}, 0D), 1D) * {direction}"
    )


def _search(
    places: DataFrame,
    targets: DataFrame,
    layers: int,
    radius_m: float,
    limit_m: float,
    capacity: int,
) -> DataFrame:
    """Return candidate pairs covering at least all targets within `radius_m` and each layer's nearest within `limit_m`."""
    root, *levels = _build_grid_index(targets, capacity)
    radius, limit = (
        arc_to_chord(literal(float(metres))) for metres in (radius_m, limit_m)
    )
    places = with_columns(places, position=to_cartesian(*COORDINATE_COLUMNS))
    blocks_df = with_columns(
        _build_query_blocks(places, BLOCK_LEVEL),
        layer=f"explode(sequence(0, {layers - 1}))",
        reach=limit,
    )
    # Safe to broadcast: the root level lists at most `MAX_TOP_CELLS` cells, or else the few cells of level 1.
    frontier = _expand_cells(
        blocks_df.join(broadcast(root.cells.select("layer", "children")), "layer"),
        radius,
    )

    pair_dfs = []
    for level in levels:
        if level.number > BLOCK_LEVEL:
            frontier = materialize(frontier)
            pair_dfs.append(
                _join_points_to_candidates(
                    places,
                    frontier.where(_is_terminal(radius)),
                    level.number - 1,
                    radius,
                )
            )
            frontier = _subdivide_blocks(
                frontier.where(f"NOT {_is_terminal(radius)}"), places, level.number
            )
        frontier = _expand_cells(
            _join_children(_propagate_distance_bound(frontier, radius), level, radius),
            radius,
        )
    return reduce(
        DataFrame.unionByName,
        pair_dfs,
        _join_points_to_candidates(places, frontier, levels[-1].number, radius),
    )


def _build_query_blocks(places: DataFrame, level: int) -> DataFrame:
    """Group places by grid cell at the given level and compute each block's bounding box."""
    return places.groupBy(
        *to_named_columns(block=_cell_id(level, *COORDINATE_COLUMNS))
    ).agg(
        *to_named_columns(
            block_low=_vector_struct("min(position.{0})"),
            block_high=_vector_struct("max(position.{0})"),
        )
    )


def _subdivide_blocks(frontier: DataFrame, places: DataFrame, level: int) -> DataFrame:
    """Propagate each block's candidate cells to its sub-blocks, whose smaller bounding boxes give tighter bounds."""
    sub_blocks_df = with_columns(
        _build_query_blocks(places, level), whole=_parent_cell_id("block", level - 1)
    )
    parent_candidates_df = frontier.drop("block_low", "block_high").withColumnRenamed(
        "block", "whole"
    )
    joined_df = sub_blocks_df.join(parent_candidates_df, "whole").drop("whole")
    return with_columns(
        joined_df, reach=f"least(reach, {_max_box_distance('anchor', 'anchor')})"
    )


def _join_children(frontier: DataFrame, level: _GridLevel, radius: str) -> DataFrame:
    """Look up each cell's children; a terminal entry becomes its own only child.

    The join key is skewed because all blocks in a city look up the same cells.
    """
    cells_df = level.cells.select(*_NODE_KEY, "children")
    if level.entries <= MAX_BROADCAST_ROWS:
        joined_df = frontier.join(broadcast(cells_df), _NODE_KEY, "left")
    else:
        joined_df = salted_join(materialize(frontier), cells_df, _NODE_KEY, ["block"])
    return with_columns(
        joined_df,
        children=f"if(children IS NULL OR {_is_terminal(radius)}, array({_ENTRY}), children)",
    )


def _join_points_to_candidates(
    places: DataFrame, frontier: DataFrame, level: int, radius: str
) -> DataFrame:
    """Join each place with its block's remaining candidates, pre-aggregating count-only entries into one per layer."""
    grouped = frontier.groupBy(
        "block",
        "layer",
        *to_named_columns(single=f"if({_is_count_only(radius)}, NULL, node)"),
    )
    candidates_df = grouped.agg(
        *to_named_columns(
            entry="first(struct(node, low, high, anchor))", copies="sum(copies)"
        )
    )
    candidates_df = candidates_df.select("block", "layer", "entry.*", "copies")
    pairs_df = salted_join(
        with_columns(places, block=_cell_id(level, *COORDINATE_COLUMNS)),
        candidates_df,
        ["block"],
        COORDINATE_COLUMNS,
        "inner",
    )
    return pairs_df.select(
        *COORDINATE_COLUMNS,
        "position",
        "layer",
        "node",
        "low",
        "high",
        "anchor",
        "copies",
    )


def _expand_cells(frontier: DataFrame, radius: str) -> DataFrame:
    """Replace each cell with its `children`, pruning those that are out of range for the block.

    `reach` is an upper bound on the distance from any place in the block to its nearest target. Each
    child's anchor is an actual target, so the anchor closest to the block's centre tightens that bound.
    """
    extents_df = with_columns(
        frontier,
        **{
            f"centre_{axis}": f"(block_low.{axis} + block_high.{axis}) / 2"
            for axis in "xyz"
        },
        extent=f"{_euclidean_norm('block_high.{0} - block_low.{0}')} / 2 + {literal(_ROUNDING_SLACK_M)}",
    )
    anchor_distances = f"transform(children.anchor, anchor -> {_euclidean_norm('anchor.{0} - centre_{0}')})"
    distance_bound = f"if(reach > {radius}, least(reach, extent + array_min({anchor_distances})), reach)"
    children_df = with_columns(extents_df, reach=distance_bound).selectExpr(
        "block", "layer", "block_low", "block_high", "reach", "inline(children)"
    )
    return children_df.where(_is_in_range(radius))


def _propagate_distance_bound(frontier: DataFrame, radius: str) -> DataFrame:
    """Prune candidate cells using the tightest distance bound found for their block and layer."""
    tightest_bound = "min(reach) OVER (PARTITION BY block, layer)"
    return with_columns(
        repartition_by_keys(frontier, ["block"]), reach=tightest_bound
    ).where(_is_in_range(radius))


def _build_grid_index(targets: DataFrame, capacity: int) -> list[_GridLevel]:
    """Build the index levels, ordered from one root cell per layer down to cells of at most `capacity` targets."""
    midpoints_df = with_columns(targets, middle=_vector_struct("low.{0} + high.{0}"))
    coordinates_df = with_columns(
        midpoints_df,
        longitude="degrees(atan2(middle.y, middle.x))",
        latitude="degrees(atan2(middle.z, hypot(middle.x, middle.y)))",
        targets="1L",
    )
    level = BLOCK_LEVEL
    while level < FINEST_LEVEL and _exceeds_capacity(coordinates_df, level, capacity):
        level += 1
    levels = [
        _build_grid_level(
            level,
            coordinates_df,
            _cell_id(level, *COORDINATE_COLUMNS),
            f"collect_list({_ENTRY})",
        )
    ]
    while level > 0:
        cells_df = levels[-1].cells
        parent_is_root = level == 1 or (
            level <= BLOCK_LEVEL and levels[-1].occupied <= MAX_TOP_CELLS
        )
        level = 0 if parent_is_root else level - 1
        parent_id = (
            _cell_id_struct(0, "0L", "0L")
            if parent_is_root
            else _parent_cell_id("node", level)
        )
        children = f"collect_list({_ENTRY})"
        if level >= BLOCK_LEVEL:
            children = f"if(sum(targets) <= {capacity}, flatten(collect_list(children)), {children})"
        levels.append(_build_grid_level(level, cells_df, parent_id, children))
    return levels[::-1]


def _exceeds_capacity(targets: DataFrame, level: int, capacity: int) -> bool:
    cell_counts_df = targets.groupBy(
        "layer", *to_named_columns(cell=_cell_id(level, *COORDINATE_COLUMNS))
    ).count()
    return not cell_counts_df.where(f"count > {capacity}").isEmpty()


def _build_grid_level(
    number: int, members: DataFrame, cell: str, children: str
) -> _GridLevel:
    aggregated_df = members.groupBy("layer", *to_named_columns(cell=cell)).agg(
        *to_named_columns(
            low=_vector_struct("min(low.{0})"),
            high=_vector_struct("max(high.{0})"),
            anchor="min_by(anchor, xxhash64(node))",
            copies="sum(copies)",
            targets="sum(targets)",
            children=children,
        )
    )
    cells_df = materialize(aggregated_df.withColumnRenamed("cell", "node"))
    return _GridLevel(
        number,
        cells_df,
        *cells_df.selectExpr("count(*)", "coalesce(sum(size(children)), 0)").first(),
    )


def _is_terminal(radius: str) -> str:
    """Build a SQL predicate for entries that need no expansion: targets and count-only cells."""
    return f"(node.level = {_TARGET_LEVEL} OR {_is_count_only(radius)})"


def _is_count_only(radius: str) -> str:
    """Build a SQL predicate for entries within the radius of the entire block that cannot contain a nearest target."""
    return f"({_max_box_distance('low', 'high')} < {radius} AND {_min_box_distance()} > reach)"


def _is_in_range(radius: str) -> str:
    return f"{_min_box_distance()} <= greatest(reach, {radius})"


def _min_box_distance() -> str:
    """Build a SQL expression for the minimum distance between the bounding boxes of the block and the entry."""
    return _euclidean_norm(
        "greatest(low.{0} - block_high.{0}, block_low.{0} - high.{0}, 0D)"
    )


def _max_box_distance(low: str, high: str) -> str:
    """Build a SQL expression for the maximum distance between the block's bounding box and the box `low`..`high`."""
    return _euclidean_norm(
        f"greatest({high}.{{0}} - block_low.{{0}}, block_high.{{0}} - {low}.{{0}})"
    )


def _cell_id(level: int, longitude: str, latitude: str) -> str:
    cell_size = literal(360 / SUBDIVISION**level)
    return _cell_id_struct(
        level,
        f"floor(({longitude} + 180) / {cell_size})",
        f"floor(({latitude} + 90) / {cell_size})",
    )


def _parent_cell_id(cell: str, level: int) -> str:
    return _cell_id_struct(
        level, f"{cell}.x DIV {SUBDIVISION}", f"{cell}.y DIV {SUBDIVISION}"
    )


def _cell_id_struct(level: int, x: str, y: str) -> str:
    return f"struct({level} AS level, {x} AS x, {y} AS y)"


def _vector_struct(axis_template: str) -> str:
    return f"struct({comma_separated(f'{axis_template.format(axis)} AS {axis}' for axis in 'xyz')})"


def _sum_over_axes(axis_template: str) -> str:
    return "(" + " + ".join(axis_template.format(axis) for axis in "xyz") + ")"


def _euclidean_norm(axis_template: str) -> str:
    return f"sqrt{_sum_over_axes(f'pow({axis_template}, 2)')}"
