"""Read and write polygon layers as newline-delimited GeoJSON, with one Feature per line, partitioned by layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from morada.functions.geometry import close_rings, is_clockwise
from morada.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    comma_separated,
    literal,
)

_FEATURE_SCHEMA = "id bigint, properties map<string, string>, geometry struct<type: string, coordinates: string>"


def to_geojson(
    features: DataFrame, properties_by_layer: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Serialize longitude/latitude features to `(layer, geojson)` rows, with only each layer's selected attributes.

    The first ring and every clockwise ring start a polygon, and the other rings are its holes. Rings are
    closed and follow the RFC 7946 winding order: exterior rings counterclockwise, holes clockwise.
    """
    shapes = with_columns_no_pushdown(features, rings=close_rings("geometry")).where(
        "size(rings) > 0"
    )
    shapes = with_columns(
        shapes, clockwise=f"transform(rings, ring -> {is_clockwise('ring')})"
    )
    shapes = with_columns(
        shapes,
        starts="filter(sequence(0, size(rings) - 1), i -> i = 0 OR clockwise[i])",
        rings="""transform(rings, (ring, i) ->
            transform(if(i > 0 OR clockwise[i], reverse(ring), ring), v -> array(v.x, v.y)))""",
    )
    polygons_expr = "transform(starts, (s, i) -> slice(rings, s + 1, coalesce(get(starts, i + 1), size(rings)) - s))"
    property_cases = " ".join(
        f"WHEN {literal(layer)} THEN map({comma_separated(f'{literal(key)}, attributes[{literal(key)}]' for key in keys)})"
        for layer, keys in properties_by_layer.items()
    )

    def build_feature_expr(geometry_type: str, coordinates_expr: str) -> str:
        return f"""to_json(named_struct(
            'type', 'Feature', 'id', feature_id, 'properties', CASE layer {property_cases} END,
            'geometry', named_struct('type', '{geometry_type}', 'coordinates', {coordinates_expr})))"""

    return shapes.selectExpr(
        "layer",
        f"if(size(starts) = 1, {build_feature_expr('Polygon', 'rings')}, {build_feature_expr('MultiPolygon', polygons_expr)}) AS geojson",
    )


def write_geojson(geojson_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `to_geojson` as UTF-8 text to `<output_dir>/geojson`, and return it read back from storage."""
    writer = geojson_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("layer").text(f"{output_dir}/geojson")
    return read_geojson(geojson_df.sparkSession, f"{output_dir}/geojson")


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON export into one row per line, with its ID, properties, geometry type and `polygons` coordinates."""
    lines = spark.read.text(path, lineSep="\n")
    lines = with_columns(
        lines, layer="string(layer)" if "layer" in lines.columns else "string(NULL)"
    )
    features = lines.selectExpr(
        "layer",
        "value AS geojson",
        f"inline(array(from_json(value, '{_FEATURE_SCHEMA}')))",
    )
    coordinates_expr = "if(geometry.type = 'Polygon', concat('[', geometry.coordinates, ']'), geometry.coordinates)"
    return features.selectExpr(
        "id AS feature_id",
        "layer",
        "geometry.type AS geometry_type",
        f"from_json({coordinates_expr}, 'array<array<array<array<double>>>>') AS polygons",
        "properties",
        "geojson",
    )
