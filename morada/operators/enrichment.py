"""Enrich listings with location features: neighbourhood, favela and nearby services.

Features are computed once per distinct location and joined back with a salted join, since geocoders
map every vague address in a district to the same coordinates. Neither the listings nor the map
features need to fit in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
)
from morada.operators.cleaning import IS_LOCATED
from morada.operators.containment import COORDINATE_COLUMNS, join_containing_polygons
from morada.operators.joins import salted_join
from morada.operators.latest import keep_latest
from morada.operators.layers import (
    POLYGON_LAYERS,
    SERVICE_LAYERS,
    load_valid_features,
    to_points,
)
from morada.operators.partitioning import repartition_by_keys
from morada.operators.proximity import compute_boundary_distances, find_nearby_points
from morada.session import run_concurrently, materialize

WALKING_RADIUS_M = 1000.0
DISTANCE_COLUMNS = tuple(f"{layer}_m" for layer in SERVICE_LAYERS)
COUNT_COLUMNS = tuple(f"{layer}_1km" for layer in SERVICE_LAYERS)
LOCATION_COLUMNS = ("bairro_id", "in_favela", *DISTANCE_COLUMNS, *COUNT_COLUMNS)


def compute_location_features(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the containing areas and nearby services of each distinct location, for `add_location_features`."""
    locations = _get_distinct_locations(listings)
    areas, services = run_concurrently(
        listings.sparkSession,
        [
            lambda: _find_containing_areas(locations, features),
            lambda: _find_nearby_services(locations, features, WALKING_RADIUS_M),
        ],
    )
    return services.join(
        areas.select(*COORDINATE_COLUMNS, "bairro_id", "favela_id"),
        list(COORDINATE_COLUMNS),
        "full",
    )


def add_location_features(
    listings: DataFrame,
    features: DataFrame,
    row_id: str = "listing_id",
    surroundings: DataFrame | None = None,
) -> DataFrame:
    """Add `LOCATION_COLUMNS` to every listing. They are all null for listings without valid coordinates.

    Pass the materialized output of `compute_location_features` as `surroundings` to reuse one spatial
    search across several subsets of the same table.
    """
    if surroundings is None:
        surroundings = compute_location_features(listings, features)
    enriched = with_columns(
        salted_join(listings, surroundings, COORDINATE_COLUMNS, [row_id]),
        in_favela=f"CASE WHEN {IS_LOCATED} THEN favela_id IS NOT NULL END",
        **{
            f"{layer}_1km": f"CASE WHEN {IS_LOCATED} THEN coalesce({layer}_count, 0) END"
            for layer in SERVICE_LAYERS
        },
    )
    return enriched.select(*listings.columns, *LOCATION_COLUMNS)


def add_areas(
    points: DataFrame,
    features: DataFrame,
    row_id: str = "listing_id",
    layers: Sequence[str] = POLYGON_LAYERS,
) -> DataFrame:
    """Return geocoded points with their neighbourhood and favela ids and names. Overlaps resolve to the lowest id."""
    areas = _find_containing_areas(_get_distinct_locations(points), features, layers)
    return with_columns(
        salted_join(points.where(IS_LOCATED), areas, COORDINATE_COLUMNS, [row_id]),
        in_favela="favela_id IS NOT NULL",
    )


def find_nearest_services(
    listings: DataFrame, features: DataFrame, row_id: str = "listing_id"
) -> DataFrame:
    """Return the `feature_id` and `distance_m` of the nearest service for each geocoded listing and service layer."""
    services = _find_nearby_services(_get_distinct_locations(listings), features)
    stack_args = comma_separated(
        f"'{layer}', {layer}_id, {layer}_m" for layer in SERVICE_LAYERS
    )
    nearest = salted_join(
        listings.where(IS_LOCATED), services, COORDINATE_COLUMNS, [row_id], "inner"
    ).selectExpr(
        *listings.columns,
        f"stack({len(SERVICE_LAYERS)}, {stack_args}) AS (layer, feature_id, distance_m)",
    )
    return nearest.where("feature_id IS NOT NULL")


def count_services(
    listings: DataFrame,
    features: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
    row_id: str = "listing_id",
) -> DataFrame:
    """Count the services within `radius_m` of each geocoded listing, with one column per service layer."""
    if not radius_m >= 0:
        raise ValueError(f"the radius must not be negative, but is {radius_m}")
    services = _find_nearby_services(
        _get_distinct_locations(listings), features, radius_m, nearest=False
    )
    with_counts = salted_join(
        listings.where(IS_LOCATED), services, COORDINATE_COLUMNS, [row_id]
    )
    return with_counts.selectExpr(
        *listings.columns,
        *(f"coalesce({layer}_count, 0) AS {layer}" for layer in SERVICE_LAYERS),
    )


def add_favela_distance(
    listings: DataFrame,
    features: DataFrame,
    limit_m: float = WALKING_RADIUS_M,
    row_id: str = "listing_id",
) -> DataFrame:
    """Return geocoded listings with `in_favela` and `distance_m` to the nearest favela (0 inside, capped at `limit_m`)."""
    locations = _get_distinct_locations(listings)
    areas, distances = run_concurrently(
        listings.sparkSession,
        [
            lambda: _find_containing_areas(locations, features, ["favelas"]).select(
                *COORDINATE_COLUMNS, "favela_id"
            ),
            lambda: compute_boundary_distances(
                locations, load_valid_features(features, ["favelas"]), limit_m
            ),
        ],
    )
    with_distances = salted_join(
        listings.where(IS_LOCATED),
        distances.join(areas, list(COORDINATE_COLUMNS), "full"),
        COORDINATE_COLUMNS,
        [row_id],
    )
    return with_distances.selectExpr(
        *listings.columns,
        "favela_id IS NOT NULL AS in_favela",
        f"if(favela_id IS NOT NULL, 0D, coalesce(distance_m, {literal(limit_m)})) AS distance_m",
    )


def _get_distinct_locations(points: DataFrame) -> DataFrame:
    return materialize(
        repartition_by_keys(
            points.where(IS_LOCATED).select(*COORDINATE_COLUMNS).distinct(),
            COORDINATE_COLUMNS,
        )
    )


def _find_containing_areas(
    locations: DataFrame, features: DataFrame, layers: Sequence[str] = POLYGON_LAYERS
) -> DataFrame:
    """Return the neighbourhood and favela of each location inside either. Polygons are deduplicated before the join."""
    polygons = keep_latest(
        load_valid_features(features, layers), ["layer", "geometry"], ["~feature_id"]
    ).selectExpr(
        "layer",
        "geometry",
        "struct(feature_id AS id, attributes['nome'] AS name, attributes['regiao_adm'] AS region) AS area",
    )
    min_area_exprs = {
        layer: f"min(if(layer = '{layer}', area, NULL))" for layer in POLYGON_LAYERS
    }
    areas = (
        join_containing_polygons(locations, polygons)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(*to_named_columns(**min_area_exprs))
    )
    return areas.selectExpr(
        *COORDINATE_COLUMNS,
        "bairros.id AS bairro_id",
        "bairros.name AS bairro",
        "bairros.region AS regiao_adm",
        "favelas.id AS favela_id",
        "favelas.name AS favela",
    )


def _find_nearby_services(
    locations: DataFrame,
    features: DataFrame,
    radius_m: float = 0.0,
    nearest: bool = True,
) -> DataFrame:
    services = to_points(load_valid_features(features, SERVICE_LAYERS))
    return find_nearby_points(locations, services, SERVICE_LAYERS, radius_m, nearest)
