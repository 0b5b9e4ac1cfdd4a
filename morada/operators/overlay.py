"""Polygon overlay: the area of each region covered by polygons that may overlap, repeat or cross its boundary.

Regions and cover polygons are clipped to grid cells and equi-joined on the cell. A cell whose covers have
too many edges for one task is subdivided, so neither a huge region nor a dense cluster of polygons causes
skew. Areas are exact up to rounding error, since edges are straight lines in longitude and latitude.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morada.functions.geometry import boundary_edges
from morada.functions.sql import with_columns, literal, to_named_columns
from morada.operators.joins import attach
from morada.operators.partitioning import repartition_by_keys, ensure_min_partitions
from morada.operators.trapezoids import (
    clip,
    compute_coverage_per_region,
    orient_edges_upward,
)
from morada.sources.tables import stage

# Cell sizes in degrees, down to about one metre. Powers of two keep coordinate division free of rounding error.
CELL_SIZES = tuple(2.0**exponent for exponent in range(1, -18, -3))
MAX_COVER_EDGES = 16_384
REGIONS_PER_PART = 16
# Areas up to this many square metres are treated as rounding error from degenerate (zero-area) rings.
NEGLIGIBLE_M2 = 1e-4

_CELL = ["west", "south", "side"]
_PIECES = "shape string, west double, south double, side double, edges binary"
_EDGE_BYTES = 32
_ROWS_AT_ONCE = 512


def compute_covered_areas(regions: DataFrame, covers: DataFrame) -> DataFrame:
    """Replace each region's `geometry` with `area_m2` and `covered_m2`, the area inside at least one cover.

    Geometries must be complete, with valid coordinates in degrees. Interiors follow the even-odd rule.
    """
    regions = stage(with_columns(regions, shape="sha2(to_json(geometry), 256)"))
    geometries_df = (
        regions.select("shape", "geometry")
        .union(covers.selectExpr("NULL", "geometry"))
        .distinct()
    )
    flat_edges = f"flatten(transform({boundary_edges('geometry')}, e -> array(e.x1, e.y1, e.x2, e.y2)))"
    # Cover pieces have a null `shape`, so identical ones (e.g. all that fill a whole cell) are deduplicated.
    pieces = geometries_df.selectExpr("shape", f"{flat_edges} AS edges")
    finalized_dfs = []
    for side in CELL_SIZES:
        pieces = stage(_clip_to_grid(pieces, side).distinct())
        cell_aggs = to_named_columns(
            regions="count(shape)", size="sum(if(shape IS NULL, length(edges), 0))"
        )
        cell_stats_df = pieces.groupBy(*_CELL).agg(*cell_aggs)
        oversized_cells_df = stage(
            cell_stats_df.where(
                f"regions > 0 AND size > {MAX_COVER_EDGES * _EDGE_BYTES}"
            ).select(*_CELL)
        )
        if side == CELL_SIZES[-1] or oversized_cells_df.isEmpty():
            break
        finalized_dfs.append(
            attach(pieces, oversized_cells_df, _CELL, ["edges"], "left_anti")
        )
        pieces = attach(pieces, oversized_cells_df, _CELL, ["edges"], "left_semi")

    areas_by_shape = _measure_clipped_areas(
        reduce(DataFrame.unionByName, finalized_dfs, pieces)
    ).groupBy("shape")
    totals_df = stage(
        areas_by_shape.agg(
            *to_named_columns(
                area_m2="sum(area_m2)",
                covered_m2="least(sum(covered_m2), sum(area_m2))",
            )
        )
    )
    joined_df = attach(
        regions.drop("geometry"),
        totals_df,
        ["shape"],
        regions.drop("geometry").columns,
        "left",
    ).drop("shape")
    area_exprs = {
        name: f"if({name} > {literal(NEGLIGIBLE_M2)}, {name}, 0D)"
        for name in ("area_m2", "covered_m2")
    }
    return with_columns(joined_df, **area_exprs)


def _clip_to_grid(geometries_df: DataFrame, side: float) -> DataFrame:
    """Clip each geometry to a grid, returning one piece per cell that its interior intersects."""

    def clip_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for shape, encoded_edges in zip(
            batch["shape"].to_pylist(), batch["edges"].to_numpy(False), strict=True
        ):
            if len(edges := orient_edges_upward(_decode_edges(encoded_edges))):
                grid_coords = edges.reshape(-1, 2) / side
                for x, y in product(
                    *map(
                        np.arange,
                        np.floor(grid_coords.min(axis=0)),
                        np.ceil(grid_coords.max(axis=0)),
                    )
                ):
                    if len(
                        piece := clip(edges, *side * np.array([x, y, x + 1, y + 1]))
                    ):
                        yield shape, x * side, y * side, side, piece.tobytes()

    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            (row for batch in batches for row in clip_batch(batch)), _ROWS_AT_ONCE
        ):
            shapes, *other_columns = map(list, zip(*rows, strict=True))
            yield pa.record_batch(
                [pa.array(shapes, pa.string()), *map(pa.array, other_columns)],
                ["shape", *_CELL, "edges"],
            )

    return ensure_min_partitions(geometries_df.select("shape", "edges")).mapInArrow(
        clip_partition, _PIECES
    )


def _measure_clipped_areas(pieces: DataFrame) -> DataFrame:
    """Compute the total and covered area of each region piece.

    Each cell's region pieces are hashed into small buckets, and its covers are replicated to every bucket.
    """

    def compute_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in (row for batch in batches for row in batch.to_pylist()):
            cover_edges = list(map(_decode_edges, bucket["covers"] or ()))
            areas = compute_coverage_per_region(
                [_decode_edges(region["edges"]) for region in bucket["regions"]],
                cover_edges,
            )
            shapes = [region["shape"] for region in bucket["regions"]]
            yield pa.record_batch(
                {"shape": shapes, "area_m2": areas[:, 0], "covered_m2": areas[:, 1]}
            )

    regions = pieces.where("shape IS NOT NULL")
    bucket_counts_df = stage(
        regions.groupBy(*_CELL).agg(
            *to_named_columns(parts=f"ceil(count(*) / {REGIONS_PER_PART})")
        )
    )
    buckets_df = with_columns(
        attach(regions, bucket_counts_df, _CELL, ["shape"]),
        part="pmod(xxhash64(shape), parts)",
    )
    buckets_df = buckets_df.groupBy(*_CELL, "part").agg(
        *to_named_columns(regions="collect_list(struct(shape, edges))")
    )
    covers = attach(
        pieces.where("shape IS NULL"), bucket_counts_df, _CELL, ["edges"]
    ).groupBy(*_CELL, "parts")
    covers = covers.agg(*to_named_columns(covers="sort_array(collect_list(edges))"))
    covers = with_columns(covers, part="explode(sequence(0L, parts - 1))")
    joined_df = repartition_by_keys(buckets_df, [*_CELL, "part"]).join(
        covers.hint("merge"), [*_CELL, "part"], "left"
    )
    return joined_df.select("regions", "covers").mapInArrow(
        compute_areas, "shape string, area_m2 double, covered_m2 double"
    )


def _decode_edges(stored: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(stored).reshape(-1, 4)
