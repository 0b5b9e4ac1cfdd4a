"""Validate municipal map layers, reproject them to degrees and extract their vertices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morada.functions.geometry import (
    DEGREES_SRID,
    UTM_23S_SRID,
    is_complete_geometry,
    unproject,
    vertex_count,
)
from morada.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    comma_separated,
    literal,
)

POLYGON_LAYERS = ("bairros", "favelas")
SERVICE_LAYERS = ("metro", "escolas", "hospitais")
MUNICIPAL_LAYERS = POLYGON_LAYERS + SERVICE_LAYERS

_REJECTION_REASON = f"""CASE
    WHEN srid IS NULL OR srid NOT IN ({DEGREES_SRID}, {UTM_23S_SRID}) THEN 'unsupported coordinate system'
    WHEN geometry IS NULL OR {vertex_count("geometry")} = 0 THEN 'no geometry'
    WHEN NOT {is_complete_geometry("geometry")} THEN 'missing or non-finite coordinates'
END"""


def in_layers(layers: Sequence[str]) -> str:
    """Build a SQL predicate that matches rows in the given layers."""
    return f"layer IN ({comma_separated(map(literal, layers))})" if layers else "false"


def load_valid_features(
    features: DataFrame, layers: Sequence[str] = MUNICIPAL_LAYERS
) -> DataFrame:
    """Return the valid features in `layers` as `feature_id`, `layer`, `attributes` and `geometry` in degrees."""
    valid = _with_geometry(features, layers).where(f"{_REJECTION_REASON} IS NULL")
    return reproject_to_degrees(valid).select(
        "feature_id", "layer", "attributes", "geometry"
    )


def rejected_features(
    features: DataFrame, layers: Sequence[str] = MUNICIPAL_LAYERS
) -> DataFrame:
    """Return the features in `layers` that fail validation, each with a rejection `reason`."""
    validation_results = _with_geometry(features, layers).selectExpr(
        "feature_id", "layer", "srid", f"{_REJECTION_REASON} AS reason"
    )
    return validation_results.where("reason IS NOT NULL")


def reproject_to_degrees(features: DataFrame) -> DataFrame:
    """Reproject `geometry` from the coordinate system given by `srid` to longitude and latitude."""
    geometry_expr = f"CASE srid WHEN {DEGREES_SRID} THEN geometry WHEN {UTM_23S_SRID} THEN {unproject('geometry')} END"
    return with_columns_no_pushdown(features, geometry=geometry_expr)


def to_points(features: DataFrame) -> DataFrame:
    """Flatten validated point features to `feature_id`, `layer`, `longitude` and `latitude`."""
    return features.selectExpr(
        "feature_id",
        "layer",
        "geometry[0][0].x AS longitude",
        "geometry[0][0].y AS latitude",
    )


def explode_vertices(features: DataFrame) -> DataFrame:
    """Explode validated features into one row per stored vertex, with zero-based ring and vertex indexes."""
    rings = features.selectExpr(
        "feature_id", "layer", "posexplode(geometry) AS (ring_no, ring)"
    )
    return rings.selectExpr(
        "* EXCEPT (ring)", "posexplode(ring) AS (vertex_no, vertex)"
    ).selectExpr(
        "feature_id",
        "layer",
        "bigint(ring_no) AS ring_no",
        "bigint(vertex_no) AS vertex_no",
        "vertex.x AS longitude",
        "vertex.y AS latitude",
    )


def _with_geometry(features: DataFrame, layers: Sequence[str]) -> DataFrame:
    geometry_expr = f"CASE WHEN {in_layers(POLYGON_LAYERS)} THEN rings WHEN point IS NOT NULL THEN array(array(point)) END"
    return with_columns(features.where(in_layers(layers)), geometry=geometry_expr)
