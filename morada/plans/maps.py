"""Jobs that build and export the data for the rental map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from morada.functions.geometry import first_vertex, vertex_count
from morada.functions.sql import literal
from morada.operators import mapping
from morada.operators.cleaning import drop_incomplete
from morada.operators.joins import salted_join
from morada.operators.layers import POLYGON_LAYERS, load_valid_features
from morada.operators.normalization import RENT
from morada.session import resolve_output_dir
from morada.sources.geojson import to_geojson, write_geojson
from morada.sources.tables import read_table, write_table


def overlay_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layers: Sequence[str] = tuple(mapping.MAP_LAYERS),
) -> DataFrame:
    """Combine the selected layers with their draw order, colours and labels. Writes `overlay`, partitioned by layer."""
    overlay = mapping.overlay(
        read_table(spark, data_dir, "geo_features"),
        read_table(spark, data_dir, "located_listings"),
        layers,
    )
    return write_table(
        overlay, resolve_output_dir(spark, out_dir), "overlay", ["layer"]
    ).selectExpr(
        "* EXCEPT (geometry)",
        f"{vertex_count('geometry')} AS vertices",
        f"{first_vertex('geometry')}.x AS longitude",
        f"{first_vertex('geometry')}.y AS latitude",
    )


def export_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export neighbourhoods and favelas to the `geojson` directory, one feature per line, and summarise each."""
    polygons = load_valid_features(
        read_table(spark, data_dir, "geo_features"), POLYGON_LAYERS
    )
    return write_geojson(
        to_geojson(polygons, mapping.TOOLTIP_ATTRIBUTES),
        resolve_output_dir(spark, out_dir),
    ).selectExpr(
        "feature_id",
        "layer",
        "geometry_type",
        "bigint(size(polygons)) AS polygons",
        "bigint(size(flatten(polygons)) - size(polygons)) AS holes",
        "bigint(size(flatten(flatten(polygons)))) AS positions",
        "properties['nome'] AS nome",
        "geojson",
    )


def region_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each neighbourhood the colour class of its administrative region."""
    features = read_table(spark, data_dir, "geo_features")
    neighbourhoods = features.where("layer = 'bairros'").selectExpr(
        "feature_id",
        "attributes['nome'] AS nome",
        "attributes['regiao_adm'] AS regiao_adm",
    )
    joined = salted_join(
        neighbourhoods,
        mapping.assign_region_color_classes(features),
        ["regiao_adm"],
        ["feature_id"],
    )
    return joined.select(*neighbourhoods.columns, "color_class")


def listing_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, market: str = RENT
) -> DataFrame:
    """Write `listings`, partitioned by market, and read back only one market's geocoded listings as map points."""
    listings = read_table(spark, data_dir, "located_listings")
    return mapping.build_listing_markers(
        write_table(
            listings, resolve_output_dir(spark, out_dir), "listings", ["transacao"]
        ),
        market,
    )


def scan_located_listings(
    spark: SparkSession, data_dir: str, market: str = RENT
) -> DataFrame:
    """Read only the ID, URL and coordinates of one market's stored listings."""
    listings = read_table(spark, data_dir, "located_listings").where(
        f"transacao = {literal(market)}"
    )
    return listings.select("listing_id", "url", "longitude", "latitude")


def filter_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rent and sale listings that have both coordinates, using the URL as the label."""
    located = drop_incomplete(
        read_table(spark, data_dir, "located_listings"), ["latitude", "longitude"]
    )
    return located.selectExpr("listing_id", "latitude", "longitude", "url AS label")


def map_tile_counts(
    spark: SparkSession, data_dir: str, zooms: Sequence[int] = mapping.MAP_ZOOMS
) -> DataFrame:
    """Aggregate listing markers by map tile at each zoom level, so the map scales to millions of listings."""
    return mapping.aggregate_marker_tiles(
        read_table(spark, data_dir, "located_listings"), zooms
    )
