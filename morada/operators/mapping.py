"""Build the datasets for the rental map: markers, colour classes, layer overlays and marker tiles."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from morada.functions.geometry import DEGREES_SRID, mercator_tile
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    literal_array,
    to_named_columns,
)
from morada.operators.cleaning import IS_LOCATED
from morada.operators.joins import salted_join
from morada.operators.layers import (
    MUNICIPAL_LAYERS,
    POLYGON_LAYERS,
    load_valid_features,
    in_layers,
)
from morada.operators.normalization import RENT
from morada.operators.sequences import OrderedGroups


class LayerStyle(NamedTuple):
    """A layer's colour and the attribute used to label its features."""

    color: str | None
    label: str


# Map layers in draw order, bottom to top. Neighbourhoods have no fixed colour; they are coloured by region.
MAP_LAYERS = {
    "bairros": LayerStyle(None, "regiao_adm"),
    "metro": LayerStyle("red", "flg_atm"),
    "favelas": LayerStyle("green", "nome"),
    "imoveis": LayerStyle("blue", "url"),
    "escolas": LayerStyle("orange", "denominaca"),
    "hospitais": LayerStyle("purple", "NOME"),
}
# Attributes shown in polygon tooltips. No other attributes are published.
TOOLTIP_ATTRIBUTES = {
    "bairros": ("nome", "regiao_adm"),
    "favelas": ("nome", "bairro", "complexo"),
}
# Attributes that are dropped as soon as a layer is loaded.
EXCLUDED_ATTRIBUTES = {"favelas": ("data_cadas",)}

MAP_ZOOMS = (12, 13, 14, 15, 16)


def add_label(features: DataFrame) -> DataFrame:
    """Add `label`, taken from the label attribute configured for each feature's layer."""
    return with_columns(
        features,
        label=f"attributes[{_case_by_layer([style.label for style in MAP_LAYERS.values()])}]",
    )


def drop_excluded_attributes(features: DataFrame) -> DataFrame:
    """Remove the `EXCLUDED_ATTRIBUTES` from each feature."""
    excluded_pairs = comma_separated(
        f"({literal(layer)}, {literal(key)})"
        for layer, keys in EXCLUDED_ATTRIBUTES.items()
        for key in keys
    )
    return with_columns(
        features,
        attributes=f"map_filter(attributes, (key, value) -> (layer AS col1, key AS col2) NOT IN ({excluded_pairs}))",
    )


def build_listing_markers(listings: DataFrame, market: str = RENT) -> DataFrame:
    """Return the geocoded listings of one market as points. Coordinates are tagged with `DEGREES_SRID`, not reprojected."""
    geocoded = listings.where(f"transacao = {literal(market)} AND {IS_LOCATED}")
    return geocoded.selectExpr(
        "listing_id",
        "url",
        "longitude AS x",
        "latitude AS y",
        f"{DEGREES_SRID} AS srid",
    )


def assign_region_color_classes(features: DataFrame) -> DataFrame:
    """Assign a zero-based `color_class` to each administrative region in the neighbourhood layer, in code-point order."""
    regions = features.where("layer = 'bairros'").selectExpr(
        "layer", "attributes['regiao_adm'] AS regiao_adm"
    )
    return (
        OrderedGroups.of(regions.dropna().distinct(), ["layer"], ["regiao_adm"])
        .with_position("color_class")
        .rows()
    )


def overlay(
    features: DataFrame, listings: DataFrame, selected_layers: Sequence[str]
) -> DataFrame:
    """Union the selected layers into one table of styled features, with full geometries in degrees."""
    if unknown_layers := sorted(set(selected_layers) - set(MAP_LAYERS)):
        raise ValueError(
            f"unknown layers {unknown_layers}; the map has {list(MAP_LAYERS)}"
        )
    municipal_features = load_valid_features(
        features, [layer for layer in selected_layers if layer in MUNICIPAL_LAYERS]
    )
    markers = build_listing_markers(listings).selectExpr(
        "listing_id AS feature_id",
        "'imoveis' AS layer",
        "map('url', url) AS attributes",
        "array(array(struct(x, y))) AS geometry",
    )
    labelled = with_columns(
        add_label(
            municipal_features.unionByName(markers).where(in_layers(selected_layers))
        ),
        color_class="bigint(NULL)",
    )
    combined = labelled.where("layer != 'bairros'")
    if "bairros" in selected_layers:
        color_classes = assign_region_color_classes(features).selectExpr(
            "regiao_adm AS label", "color_class"
        )
        neighbourhoods = labelled.where("layer = 'bairros'").drop("color_class")
        combined = combined.unionByName(
            salted_join(neighbourhoods, color_classes, ["label"], ["feature_id"])
        )
    return combined.selectExpr(
        "layer",
        "feature_id AS source_id",
        f"{_case_by_layer(range(1, len(MAP_LAYERS) + 1))} AS draw_order",
        f"if({in_layers(POLYGON_LAYERS)}, 'polygon', 'point') AS kind",
        f"{_case_by_layer([style.color for style in MAP_LAYERS.values()])} AS color",
        "color_class",
        "label",
        *(
            f"if(layer = 'favelas', attributes['{key}'], NULL) AS {key}"
            for key in ("bairro", "complexo")
        ),
        "geometry",
    )


def aggregate_marker_tiles(
    listings: DataFrame, zooms: Sequence[int] = MAP_ZOOMS
) -> DataFrame:
    """Compute the listing count and centroid per market, zoom level and Web Mercator tile.

    Listings are aggregated once at the highest zoom level, then rolled up to the lower levels.
    """
    max_zoom = max(zooms)
    x, y = mercator_tile("longitude", "latitude", max_zoom)
    in_bounds = listings.where(
        "longitude >= -180 AND longitude < 180 AND latitude >= -85 AND latitude <= 85"
    )
    max_zoom_tiles = in_bounds.groupBy("transacao", *to_named_columns(x=x, y=y)).agg(
        *to_named_columns(
            n="count(*)", longitudes="sum(longitude)", latitudes="sum(latitude)"
        )
    )
    parent_tile_exprs = {
        f"tile_{axis}": f"shiftright({axis}, int({max_zoom} - zoom))" for axis in "xy"
    }
    tiles = with_columns(
        max_zoom_tiles, zoom=f"explode({literal_array(zooms)})"
    ).groupBy("transacao", "zoom", *to_named_columns(**parent_tile_exprs))
    return tiles.agg(
        *to_named_columns(
            listings="sum(n)",
            longitude="sum(longitudes) / sum(n)",
            latitude="sum(latitudes) / sum(n)",
        )
    )


def _case_by_layer(values: Sequence[str | int | None]) -> str:
    when_clauses = " ".join(
        f"WHEN '{layer}' THEN {literal(value)}"
        for layer, value in zip(MAP_LAYERS, values, strict=True)
    )
    return f"CASE layer {when_clauses} END"
