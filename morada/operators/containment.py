"""Point-in-polygon spatial join, implemented as an equi-join on grid cells.

Each polygon is replicated to the cells its bounding box overlaps, on the finest grid that keeps the
cell count small, so a country-sized polygon has the same replication bound as a neighbourhood. Each copy
keeps only the edges that an eastward ray cast from its cell can cross. A point falls in exactly one cell
per grid, so the join produces no duplicate pairs.
"""

from pyspark.sql import DataFrame

from morada.functions.geometry import boundary_edges, is_complete_geometry
from morada.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    literal,
    literal_array,
)
from morada.operators.joins import salted_join
from morada.session import materialize

COORDINATE_COLUMNS = ("longitude", "latitude")

# Cell side lengths in degrees. Powers of two avoid rounding errors when dividing coordinates.
CELL_SIZES = (2.0**-8, 2.0**-5, 2.0**-2, 2.0, 32.0)
MAX_CELLS_ACROSS = 16

_RAY_CROSSES_EDGE = """
    (e.y1 > latitude) != (e.y2 > latitude) AND longitude < e.x1 + (e.x2 - e.x1) * ((latitude - e.y1) / (e.y2 - e.y1))"""


def join_containing_polygons(points_df: DataFrame, polygons_df: DataFrame) -> DataFrame:
    """Join each point to the polygons that contain it, keeping all columns except the polygon's `geometry`.

    Containment follows the even-odd rule, so points in holes are outside. Points must have
    valid coordinates and geometries must be in degrees.
    """
    prepared_df = materialize(_prepare_polygons(polygons_df))
    cell_sizes = [
        row.cell_size for row in prepared_df.select("cell_size").distinct().collect()
    ] or CELL_SIZES[:1]
    probes_df = with_columns(
        points_df, cell_size=f"explode({literal_array(cell_sizes)})"
    )
    probes_df = with_columns(
        probes_df,
        cell_x="floor(longitude / cell_size)",
        cell_y="floor(latitude / cell_size)",
    )
    candidates_df = salted_join(
        probes_df,
        _cover_with_cells(prepared_df),
        ["cell_size", "cell_x", "cell_y"],
        COORDINATE_COLUMNS,
        "inner",
    )
    contained_df = candidates_df.where(
        f"""longitude >= west AND longitude <= east AND latitude >= south AND latitude <= north
        AND size(filter(edges, e -> {_RAY_CROSSES_EDGE})) % 2 = 1"""
    )
    return contained_df.select(
        *points_df.columns, *polygons_df.drop("geometry").columns
    )


def _prepare_polygons(polygons_df: DataFrame) -> DataFrame:
    """Compute each polygon's edges, bounding box (clipped to valid coordinates) and grid cell size."""
    edges_df = with_columns_no_pushdown(
        polygons_df.where(is_complete_geometry("geometry")),
        edges=boundary_edges("geometry"),
    ).drop("geometry")
    bounds_df = with_columns(
        edges_df.where("size(edges) > 0"),
        west="greatest(array_min(edges.x1), -180D)",
        east="least(array_max(edges.x1), 180D)",
        south="greatest(array_min(edges.y1), -90D)",
        north="least(array_max(edges.y1), 90D)",
    )
    when_clauses = " ".join(
        f"WHEN greatest(east - west, north - south) <= {literal(MAX_CELLS_ACROSS * size)} THEN {literal(size)}"
        for size in CELL_SIZES
    )
    return with_columns(
        bounds_df.where("west <= east AND south <= north"),
        cell_size=f"CASE {when_clauses} END",
    )


def _cover_with_cells(prepared_df: DataFrame) -> DataFrame:
    bands_df = with_columns(
        prepared_df,
        cell_y="explode(sequence(floor(south / cell_size), floor(north / cell_size)))",
    )
    overlaps_band = "greatest(e.y1, e.y2) >= cell_y * cell_size AND least(e.y1, e.y2) <= (cell_y + 1) * cell_size"
    bands_df = with_columns(bands_df, edges=f"filter(edges, e -> {overlaps_band})")
    cells_df = with_columns(
        bands_df,
        cell_x="explode(sequence(floor(west / cell_size), floor(east / cell_size)))",
    )
    return with_columns(
        cells_df, edges="filter(edges, e -> greatest(e.x1, e.x2) >= cell_x * cell_size)"
    )
