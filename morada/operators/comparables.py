"""Exact k-nearest-neighbour search for comparable listings, without an all-pairs join.

Listings with the same match columns and coordinates form a location (`spot`), and those in a location
with the same area form an area group (`size`). Each location searches for its nearest locations within a
radius that halves as density increases, which bounds the number of locations probing any grid cell.
Each area group then checks only the few groups closest in area at each of those locations. The cost
is linear in the number of listings, even when many share the same coordinates.

Locations get surrogate keys first, so candidate pairs carry two ids instead of match columns and coordinates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from morada.functions.geometry import EARTH_RADIUS_M, chord_to_arc, to_cartesian
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
)
from morada.operators.joins import join_with_key_counts, salted_join
from morada.operators.sequences import OrderedGroups
from morada.sources.tables import stage

ALIKE = ("transacao", "tipo", "quartos")

# Distances smaller than this are below coordinate precision.
_FINEST_REACH_M = 1e-8
# Normalize longitude so every point has one representation, including at the poles and on the antimeridian.
_LONGITUDE = "CASE WHEN abs(latitude) = 90 THEN 0D WHEN longitude = -180 THEN 180D ELSE longitude + 0D END"
# Cast area losslessly to a string. With a floating-point key, Spark reshuffles for each window, aggregate and join.
_SIZE = "string(area + 0D)"
_CELL = ["sector", "band", "level", "kind"]


def add_comparables(
    listings: DataFrame,
    count: int = 10,
    radius_m: float = 1000.0,
    match_columns: Sequence[str] = ALIKE,
) -> DataFrame:
    """Add `comparables`: up to `count` other listings within `radius_m` with null-safe equal `match_columns`.

    Comparables are ordered by distance, area difference and id, and each has `distance_m`, `area_gap`,
    `comparable_id` and `preco_m2`. The input must be geocoded, priced and unique by `listing_id`, and is
    scanned more than once. All input columns are staged, so select only the ones needed.
    """
    if count < 1 or not radius_m > 0:
        raise ValueError(
            "the number of comparables and their radius must be above zero"
        )
    location_expr = f"struct({_LONGITUDE} AS longitude, latitude + 0D AS latitude, to_json(struct({comma_separated(match_columns)})) AS kind)"
    keyed_df = with_columns(listings, _place=location_expr)
    locations_df = (
        keyed_df.groupBy("_place")
        .agg(*to_named_columns(offered="count(*)"))
        .orderBy("_place")
    )
    # Ids follow the sort order of the locations, so tie-breaking does not depend on partitioning.
    position_expr = to_cartesian("_place.longitude", "_place.latitude")
    locations_df = stage(
        with_columns(
            locations_df,
            spot="monotonically_increasing_id()",
            kind="_place.kind",
            position=position_expr,
        )
    )
    location_ids_df = locations_df.selectExpr(
        "_place", "spot AS _spot", "offered AS _offered"
    )
    keyed_df = salted_join(
        keyed_df, location_ids_df, ["_place"], ["listing_id"], "inner"
    )
    keyed_df = stage(with_columns(keyed_df.drop("_place"), _size=_SIZE))

    # Each listing matches itself, so search for one extra neighbour.
    k = count + 1
    members_expr = (
        "collect_list(struct(listing_id AS comparable_id, preco / area AS preco_m2))"
    )
    candidates_df = keyed_df.selectExpr(
        "_spot AS spot",
        "_size AS size",
        "_offered AS offered",
        "listing_id",
        "preco",
        "area",
    )
    area_groups = _top_n_per_group(
        candidates_df, k, "spot, size", "listing_id"
    ).groupBy("spot", "size")
    area_groups = stage(
        area_groups.agg(
            *to_named_columns(
                area="max(area)", offered="max(offered)", members=members_expr
            )
        ).drop("size")
    )

    neighbours_df = _find_nearest_locations(
        locations_df.drop("_place"), k, min(float(radius_m), 4 * EARTH_RADIUS_M)
    )
    queries_df = stage(
        salted_join(
            area_groups.select("spot", "area"),
            neighbours_df,
            ["spot"],
            ["spot", "area"],
            "inner",
        )
    )
    order = "distance_m, area_gap, comparable_id"
    top_matches = _top_n_per_group(
        _find_closest_by_area(queries_df, area_groups, k), k, "spot, size", order
    ).groupBy("spot", "size")
    top_matches = top_matches.agg(
        *to_named_columns(
            comparables=f"sort_array(collect_list(struct({order}, preco_m2)))"
        )
    )
    matched_df = salted_join(
        keyed_df,
        top_matches.toDF("_spot", "_size", "comparables"),
        ["_spot", "_size"],
        ["listing_id"],
        "inner",
    )
    exclude_self_expr = (
        f"slice(filter(comparables, it -> it.comparable_id != listing_id), 1, {count})"
    )
    return with_columns(matched_df, comparables=exclude_self_expr).select(
        *listings.columns, "comparables"
    )


def _find_nearest_locations(
    locations_df: DataFrame, k: int, radius_m: float
) -> DataFrame:
    """Pair each location (`spot`) with itself and its nearest neighbours (`other`) until they cover `k` listings."""
    levels_df, max_level = _assign_search_levels(locations_df, k, radius_m)
    search_radius = f"({literal(radius_m)} / pow(2, level))"
    # Add a tolerance so rounding does not exclude a location exactly on the boundary.
    angular_radius = f"({chord_to_arc(f'({search_radius} + {literal(_FINEST_REACH_M)})')} / {literal(EARTH_RADIUS_M)})"
    # A location is replicated to each cell it probes: about 9 in dense areas, 4 elsewhere, where wider cells add few pairs.
    cell_width = f"(if(level = 0, 2, 1) * {angular_radius})"
    probes_df = _explode_to_grid_cells(
        levels_df.where(f"offered < {k}"), cell_width, angular_radius
    )
    probes_df = probes_df.selectExpr("spot", "position AS origin", *_CELL)
    targets_df = _explode_to_grid_cells(
        with_columns(locations_df, level=f"explode(sequence(0, {max_level}))"),
        cell_width,
        "0D",
    )
    targets_df = targets_df.selectExpr("spot AS other", "offered", "position", *_CELL)
    chord_length = (
        "sqrt("
        + " + ".join(f"pow(position.{axis} - origin.{axis}, 2)" for axis in "xyz")
        + ")"
    )
    pairs_df = with_columns(
        salted_join(targets_df, probes_df, _CELL, ["other"], "inner"),
        distance_m=chord_to_arc(chord_length),
    )
    in_range_df = pairs_df.where(
        f"{chord_length} <= {search_radius} AND spot != other AND distance_m <= {literal(radius_m)}"
    )
    self_pairs_df = locations_df.selectExpr(
        "spot", "spot AS other", "offered", "0D AS distance_m"
    )
    order = "distance_m, spot != other, other"
    nearest_df = _top_n_per_group(
        self_pairs_df.union(in_range_df.select(*self_pairs_df.columns)),
        k,
        "spot",
        order,
    )
    preceding_count = (
        f"sum(offered) OVER (PARTITION BY spot ORDER BY {order}) - offered"
    )
    return (
        with_columns(nearest_df, nearer=preceding_count)
        .where(f"nearer < {k}")
        .drop("nearer")
    )


def _explode_to_grid_cells(
    locations_df: DataFrame, width: str, margin: str
) -> DataFrame:
    """Explode each location into the grid cells within `margin`, keyed by latitude `band` and longitude `sector`.

    `width` and `margin` are in radians. Bands have fewer sectors near the poles, so cells are about `width` per side.
    """
    latitude = "atan2(position.z, hypot(position.x, position.y))"
    longitude = "atan2(position.y, position.x)"
    locations_df = with_columns(locations_df, north=latitude, east=longitude)
    longitude_margin = f"if(abs(north) + {margin} > pi() / 2, pi(), asin(least(sin({margin}) / cos(north), 1)))"
    bands_expr = f"sequence(floor((north - {margin}) / {width}), floor((north + {margin}) / {width}))"
    bands_df = with_columns(
        with_columns(locations_df, sideways=longitude_margin),
        band=f"explode({bands_expr})",
    )
    bands_df = with_columns(
        bands_df,
        sectors=f"greatest(floor(2 * pi() * cos((band + 0.5D) * {width}) / {width}), 1)",
    )
    first_sector, last_sector = (
        f"floor((east {sign} sideways) / (2 * pi()) * sectors)" for sign in "-+"
    )
    cells_df = with_columns(
        bands_df,
        sector=f"explode(sequence({first_sector}, least({last_sector}, {first_sector} + sectors - 1)))",
    )
    return with_columns(cells_df, sector="pmod(sector, sectors)")


def _assign_search_levels(
    locations_df: DataFrame, k: int, radius_m: float
) -> tuple[DataFrame, int]:
    """Add `level`, the number of times the radius can be halved while still covering `k` locations.

    Returns the resulting DataFrame and the maximum level.
    """
    level_dfs = [with_columns(locations_df, level="0")]
    while (search_radius := radius_m / 2 ** len(level_dfs)) > _FINEST_REACH_M:
        # The cube's diagonal equals the search radius, so all locations in a cube are within range of each other.
        bucketed_df = with_columns(
            level_dfs[-1],
            cube=f"struct(kind, {_grid_cell_columns(literal(search_radius / 3**0.5))})",
        )
        dense_cubes_df = stage(
            bucketed_df.groupBy("cube")
            .agg(*to_named_columns(crowd="count(*)"))
            .where(f"crowd >= {k}")
        )
        if dense_cubes_df.isEmpty():
            break
        dense_locations_df = join_with_key_counts(
            bucketed_df, dense_cubes_df, ["cube"], ["spot"], "crowd"
        ).select(*locations_df.columns)
        level_dfs.append(
            with_columns(stage(dense_locations_df), level=str(len(level_dfs)))
        )
    if len(level_dfs) == 1:
        return level_dfs[0], 0
    max_level_df = (
        reduce(DataFrame.union, level_dfs)
        .groupBy(*locations_df.columns)
        .agg(*to_named_columns(level="max(level)"))
    )
    return max_level_df, len(level_dfs) - 1


def _find_closest_by_area(queries_df: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """Return the members of the `k` area groups on either side of each query's area at its `other` location.

    Only locations with more than `k` listings need their area groups ranked. In smaller ones, all groups share slot 0.
    """
    is_large = f"offered > {k}"
    large_queries_df = queries_df.where(is_large)
    candidate_exprs = ["spot AS other", "area", "members", "false AS asked"]
    large_candidates_df, small_candidates_df = (
        sizes.where(condition).selectExpr(*candidate_exprs)
        for condition in (is_large, f"NOT {is_large}")
    )
    query_areas_df = large_queries_df.selectExpr(
        "other", "area", "true AS asked"
    ).distinct()
    merged = large_candidates_df.unionByName(query_areas_df, allowMissingColumns=True)
    merged = OrderedGroups.of(merged, ["other"], ["area", "asked"])
    slots_df = (
        merged.where("NOT asked")
        .with_position("slot")
        .rows()
        .unionByName(with_columns(small_candidates_df, slot="0L"))
    )
    ranks_df = (
        merged.with_position("among_all")
        .where("asked")
        .with_position("among_asked")
        .rows()
    )
    probes_df = large_queries_df.join(
        ranks_df.selectExpr("other", "area", "among_all - among_asked AS smaller"),
        ["other", "area"],
    )
    adjacent_slots_expr = f"explode(sequence(greatest(smaller - {k}, 0L), least(smaller + {k}, offered) - 1))"
    probes_df = with_columns(probes_df, slot=adjacent_slots_expr).drop("smaller")
    probes_df = probes_df.unionByName(
        with_columns(queries_df.where(f"NOT {is_large}"), slot="0L")
    )
    matched_df = probes_df.join(
        slots_df.withColumnRenamed("area", "other_area"), ["other", "slot"]
    )
    area_gap_expr = "abs(area - other_area) AS area_gap"
    return matched_df.selectExpr(
        "spot", f"{_SIZE} AS size", "distance_m", area_gap_expr, "inline(members)"
    )


def _top_n_per_group(
    rows: DataFrame, count: int, partition_by: str, order: str
) -> DataFrame:
    """Return the first `count` rows of each group. Each task applies the limit before the shuffle."""
    ranked_df = with_columns(
        rows, _rank=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order})"
    )
    return ranked_df.where(f"_rank <= {count}").drop("_rank")


def _grid_cell_columns(width: str) -> str:
    return comma_separated(
        f"floor(position.{axis} / ({width})) AS {axis}" for axis in "xyz"
    )
