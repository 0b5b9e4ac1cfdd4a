"""Geospatial jobs that enrich listings with neighbourhood, favela and nearby service features."""

from pyspark.sql import DataFrame, SparkSession

from morada.functions.geometry import is_valid_coordinate
from morada.operators import enrichment
from morada.operators.enrichment import WALKING_RADIUS_M
from morada.operators.layers import (
    POLYGON_LAYERS,
    load_valid_features,
    rejected_features,
    explode_vertices,
)
from morada.operators.overlay import compute_covered_areas
from morada.session import run_concurrently, resolve_output_dir
from morada.sources.tables import read_table, write_table


def reproject_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject all map layer vertices to longitude and latitude. Writes invalid features to `rejected_features`."""
    features = read_table(spark, data_dir, "geo_features")
    write_table(
        rejected_features(features),
        resolve_output_dir(spark, out_dir),
        "rejected_features",
    )
    return explode_vertices(load_valid_features(features))


def enrich_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each listing with its neighbourhood, a favela flag, and distances to and counts of nearby services.

    Writes the full enriched `listings` table, partitioned by market, and `rejected_features`.
    """
    out = resolve_output_dir(spark, out_dir)
    listings = read_table(spark, data_dir, "located_listings")
    features = read_table(spark, data_dir, "geo_features")
    enriched, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                enrichment.add_location_features(listings, features),
                out,
                "listings",
                ["transacao"],
            ),
            lambda: write_table(rejected_features(features), out, "rejected_features"),
        ],
    )
    return enriched.select("listing_id", *enrichment.LOCATION_COLUMNS)


def points_in_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the neighbourhood and the favela that contain each geocoded listing."""
    return enrichment.add_areas(*_read_points_and_features(spark, data_dir)).drop(
        "longitude", "latitude"
    )


def nearest_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest metro station, school and hospital to each geocoded listing, with no distance limit."""
    return enrichment.find_nearest_services(
        *_read_points_and_features(spark, data_dir)
    ).drop("longitude", "latitude")


def services_within_radius(
    spark: SparkSession, data_dir: str, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Count the metro stations, schools and hospitals within `radius_m` of each geocoded listing."""
    return enrichment.count_services(
        *_read_points_and_features(spark, data_dir), radius_m
    ).drop("longitude", "latitude")


def favela_distance(
    spark: SparkSession, data_dir: str, limit_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Compute the distance from each geocoded listing to the nearest favela, capped at `limit_m`."""
    return enrichment.add_favela_distance(
        *_read_points_and_features(spark, data_dir), limit_m
    ).drop("longitude", "latitude")


def favela_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and share of each neighbourhood covered by favelas, counting overlaps once.

    Features with an out-of-range vertex are excluded. `favela_share` is null for a neighbourhood with zero area.
    """
    features = read_table(spark, data_dir, "geo_features")
    has_valid_vertices = (
        f"forall(flatten(geometry), v -> {is_valid_coordinate('v.x', 'v.y')})"
    )
    bairros, favelas = (
        load_valid_features(features, [layer]).where(has_valid_vertices)
        for layer in POLYGON_LAYERS
    )
    named_bairros = bairros.selectExpr(
        "feature_id AS bairro_id", "attributes['nome'] AS nome", "geometry"
    )
    return compute_covered_areas(named_bairros, favelas).selectExpr(
        "bairro_id",
        "nome",
        "area_m2",
        "covered_m2 AS favela_m2",
        "try_divide(covered_m2, area_m2) AS favela_share",
    )


def _read_points_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    points = read_table(spark, data_dir, "located_listings").select(
        "listing_id", "longitude", "latitude"
    )
    return points, read_table(spark, data_dir, "geo_features")
