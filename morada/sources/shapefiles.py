"""Read point and polygon shapefiles at `layers/<delivery>/<layer>.shp`, along with their sidecar files.

Each shapefile's components are grouped into a file set, and the sets are distributed across tasks. A large set is
divided into splits of consecutive records using its .shx offsets, and each task reads only its own splits. If the
index is missing or inconsistent, one task first scans the .shp blocks in order, parsing only the record headers.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from morada.functions.geometry import DEGREES_SRID, UTM_23S_SRID
from morada.functions.sql import with_columns, literal, to_named_columns
from morada.operators.joins import attach
from morada.operators.partitioning import repartition_by_keys
from morada.operators.quarantine import try_map_column
from morada.session import materialize
from morada.sources import shapefile_layout as layout
from morada.sources.landing import LandingFiles
from morada.sources.shapefile_layout import (
    HEADER_BYTES,
    INDEX_ENTRY_BYTES,
    RECORDS_TYPE,
    DbfLayout,
)
from morada.sources.tables import stage

MAX_SIDECAR_BYTES = 1 << 16

_PARTS = ("shp", "shx", "dbf", "prj", "cpg")
_DECODED = ("source", "layer", "srid", "reason", "first_record", "records")
_RUN = ["source", "first_record"]
_RUN_FIELDS = ("first_record", "record_count", "start", "stop")
_RUN_TYPE = ", ".join(f"{name} bigint" for name in _RUN_FIELDS)
_HEADERS_TYPE = "struct<shapes_end: bigint, total: bigint, table_start: bigint, width: bigint, table_head: binary>"

_SRID = rf"""CASE
    WHEN prj RLIKE r'(?i)\A\W*PROJC(?:R)?S\[\s*"[^"]*UTM[ _]zone[ _]23 ?S' THEN {UTM_23S_SRID}
    WHEN prj RLIKE r'(?i)\A\W*PROJCS\[' AND prj RLIKE r'(?i)"Transverse_Mercator"'
        AND prj RLIKE r'(?i)"central_meridian",\s*-45(\.0*)?\]' AND prj RLIKE r'(?i)"scale_factor",\s*0\.99960*\]'
        AND prj RLIKE r'(?i)"false_easting",\s*500000(\.0*)?\]'
        AND prj RLIKE r'(?i)"false_northing",\s*10000000(\.0*)?\]' THEN {UTM_23S_SRID}
    WHEN prj RLIKE r'(?i)\A\W*GEOGC(?:R)?S\[' THEN {DEGREES_SRID}
END"""

_SIDECAR_FAULT = """CASE
    WHEN shp IS NULL THEN '.shp is missing'
    WHEN dbf IS NULL THEN '.dbf is missing'
    WHEN prj IS NULL THEN '.prj is missing'
    WHEN length(replace(prj, '[')) != length(replace(prj, ']')) THEN '.prj is cut short'
    WHEN srid IS NULL THEN 'unsupported coordinate system'
END"""


def decode_shapefiles(deliveries: LandingFiles) -> DataFrame:
    """Decode shapefiles into one materialized row per split: `source`, `layer`, `srid`, `first_record` and `records`.

    `first_record` is the index of the split's first record. An invalid file set has a rejection `reason` and no records.
    """
    components = deliveries.contents_up_to(
        max(deliveries.block_bytes, MAX_SIDECAR_BYTES)
    ).selectExpr(
        r"regexp_replace(path, r'\.[^./]*\z', '') AS source",
        r"lower(regexp_extract(path, r'\.([^./]*)\z', 1)) AS extension",
        "struct(path, size, content) AS file",
    )
    by_extension = {
        name: f"max(if(extension = '{name}', file, NULL))" for name in _PARTS
    }
    sets = components.groupBy("source").agg(*to_named_columns(**by_extension))
    sets = with_columns(
        sets,
        **{name: f"make_valid_utf8(string({name}.content))" for name in ("prj", "cpg")},
    )
    is_small = f"greatest(shp.size, dbf.size) <= {deliveries.block_bytes}"
    file_metadata = ", ".join(
        f"struct({name}.path, {name}.size) AS {name}" for name in ("shp", "shx", "dbf")
    )
    sets = with_columns(
        with_columns(sets, srid=_SRID), fault=_SIDECAR_FAULT
    ).selectExpr(
        "source",
        "substring_index(source, '/', -1) AS layer",
        "srid",
        "fault",
        f"if(fault IS NULL AND NOT ({is_small}), struct({file_metadata}, cpg), NULL) AS large",
        f"if(fault IS NULL AND {is_small}, struct(shp.content AS shp, dbf.content AS dbf, cpg), NULL) AS files",
    )
    decoded = materialize(
        try_map_column(sets, _decode_shapefile, "files", RECORDS_TYPE)
    )
    unsplit_sets = with_columns(
        decoded, reason="coalesce(fault, failure)", first_record="0L", records="result"
    )
    unsplit_sets = unsplit_sets.where("large IS NULL").select(*_DECODED)
    large_sets = decoded.where("large IS NOT NULL").select(
        "source", "layer", "srid", "large.*"
    )
    return (
        unsplit_sets
        if large_sets.isEmpty()
        else unsplit_sets.union(_decode_in_splits(large_sets, deliveries))
    )


def explode_shapefile_features(sets: DataFrame) -> DataFrame:
    """Return one row per record of the valid file sets, numbered from 1, with geometry in source coordinates."""
    exploded = sets.selectExpr(
        "source",
        "layer",
        "srid",
        "first_record",
        "posexplode(records) AS (position, record)",
    )
    return exploded.selectExpr(
        "source",
        "first_record + position + 1 AS record_no",
        "layer",
        "srid",
        "record.kind",
        "zip_with(record.xs, record.ys, (xs, ys) -> zip_with(xs, ys, (x, y) -> struct(x, y))) AS geometry",
        "record.attributes",
    )


def rejected_sets(sets: DataFrame) -> DataFrame:
    """Return each rejected file set with its rejection reason."""
    return sets.where("reason IS NOT NULL").select("source", "reason").distinct()


def _decode_shapefile(files: dict | None) -> list[dict]:
    if files is None:
        return []
    shp, dbf = files["shp"], files["dbf"]
    shp_records = shp[HEADER_BYTES : layout.shapes_end(shp, len(shp))]
    dbf_layout = DbfLayout.of(dbf, len(dbf))
    return layout.decode_records(
        shp_records,
        dbf,
        dbf[dbf_layout.start :][: dbf_layout.records * dbf_layout.width],
        files["cpg"],
    )


def _decode_in_splits(large_sets: DataFrame, deliveries: LandingFiles) -> DataFrame:
    sets = stage(large_sets.join(_read_headers(large_sets, deliveries), "source"))
    splits = _plan_splits(sets.where("failure IS NULL"), deliveries)
    dbf_offset = "table_start + width * least({}, total)".format
    ranges_expr = f"""stack(2, 'shp', shp.path, start, stop,
        'dbf', dbf.path, {dbf_offset("first_record")}, {dbf_offset("first_record + record_count")}
        ) AS (part, path, start, stop)"""
    ranges = deliveries.read_ranges(
        attach(splits, sets, ["source"], _RUN).selectExpr(*_RUN, ranges_expr)
    )
    split_contents = (
        repartition_by_keys(ranges, _RUN)
        .groupBy(*_RUN)
        .agg(*_pivot_by_extension("content"))
    )
    with_metadata = attach(
        split_contents, sets.select("source", "table_head", "cpg"), ["source"], _RUN
    )
    files = with_metadata.selectExpr(
        *_RUN, "struct(shp, table_head, dbf, cpg) AS files"
    )
    decoded = stage(
        try_map_column(
            files,
            lambda split: layout.decode_records(*split.values()),
            "files",
            RECORDS_TYPE,
        )
    )

    decode_stats = decoded.groupBy("source").agg(
        *to_named_columns(fault="min(failure)", found="sum(array_size(result))")
    )
    count_mismatch = f"if(coalesce(found, 0) != total, {literal(layout.RECORD_COUNT_MISMATCH)}, NULL)"
    validated_sets = with_columns(
        sets.join(decode_stats, "source", "left"),
        reason=f"coalesce(failure, fault, {count_mismatch})",
    )
    validated_sets = stage(validated_sets.select("source", "layer", "srid", "reason"))
    valid_splits = with_columns(
        attach(decoded, validated_sets.where("reason IS NULL"), ["source"], _RUN),
        records="result",
    )
    return valid_splits.unionByName(
        validated_sets.where("reason IS NOT NULL"), allowMissingColumns=True
    ).select(*_DECODED)


def _read_headers(sets: DataFrame, deliveries: LandingFiles) -> DataFrame:
    """Read each file set's record layout from its .shp and .dbf headers, reporting parse errors in `failure`."""

    def parse_headers(headers: dict) -> tuple:
        (shp, shp_size), (dbf, dbf_size) = (
            header.values() for header in headers.values()
        )
        return (
            layout.shapes_end(shp, shp_size),
            *(dbf_layout := DbfLayout.of(dbf, dbf_size)),
            dbf[: dbf_layout.start],
        )

    ranges_expr = f"""stack(2, 'shp', shp.path, shp.size, {HEADER_BYTES}L,
        'dbf', dbf.path, dbf.size, {layout.MAX_DBF_HEADER_BYTES}L) AS (part, path, size, stop)"""
    raw_headers = deliveries.read_ranges(
        sets.selectExpr("source", "0L AS start", ranges_expr)
    )
    header_pairs = raw_headers.groupBy("source").agg(
        *_pivot_by_extension("struct(content, size)")
    )
    header_pairs = header_pairs.selectExpr("source", "struct(shp, dbf) AS heads")
    return try_map_column(header_pairs, parse_headers, "heads", _HEADERS_TYPE).select(
        "source", "failure", "result.*"
    )


def _plan_splits(sets: DataFrame, deliveries: LandingFiles) -> DataFrame:
    """Plan splits for each .shp from its index if that covers every record, otherwise by scanning record headers."""
    index_splits = stage(_plan_splits_from_index(sets, deliveries))
    previous_stop = f"lag(stop, 1, {HEADER_BYTES}L) OVER (PARTITION BY source ORDER BY first_record)"
    coverage_aggs = to_named_columns(
        gapless="bool_and(start = before)",
        shapes_end="max(stop)",
        total="sum(record_count)",
    )
    coverage = (
        with_columns(index_splits, before=previous_stop)
        .groupBy("source")
        .agg(*coverage_aggs)
        .where("gapless")
    )
    indexed_sources = stage(
        sets.join(coverage, ["source", "shapes_end", "total"]).select("source")
    )
    scanned_splits = _walked_runs(
        sets.join(indexed_sources, "source", "left_anti"), deliveries
    )
    return stage(
        attach(
            index_splits, indexed_sources, ["source"], _RUN, "left_semi"
        ).unionByName(scanned_splits)
    )


def _plan_splits_from_index(sets: DataFrame, deliveries: LandingFiles) -> DataFrame:
    split_bytes = deliveries.block_bytes
    entries_per_block = max(deliveries.block_bytes // INDEX_ENTRY_BYTES, 1)

    def plan_block_splits(block: dict) -> list[tuple]:
        return list(
            _split_records(
                block["first_record"],
                *layout.parse_index_entries(block["content"]),
                block["width"],
                split_bytes,
            )
        )

    fully_indexed = sets.where(
        f"total > 0 AND shx.size = {HEADER_BYTES} + {INDEX_ENTRY_BYTES} * total"
    )
    block_starts = with_columns(
        fully_indexed,
        first_record=f"explode(sequence(0L, total - 1, {entries_per_block}L))",
    )
    start_expr = f"{HEADER_BYTES} + {INDEX_ENTRY_BYTES} * first_record AS start"
    ranges = block_starts.selectExpr(*_RUN, "width", "shx.path", start_expr)
    raw_blocks = deliveries.read_ranges(
        with_columns(ranges, stop=f"start + {entries_per_block * INDEX_ENTRY_BYTES}")
    )
    index_blocks = raw_blocks.selectExpr(
        "source", "struct(first_record, width, content) AS index"
    )
    return try_map_column(
        index_blocks, plan_block_splits, "index", f"array<struct<{_RUN_TYPE}>>"
    ).selectExpr("source", "inline(result)")


def _walked_runs(sets: DataFrame, deliveries: LandingFiles) -> DataFrame:
    split_bytes = deliveries.block_bytes

    def scan_record_headers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for (source, end, width), source_blocks in groupby(
            blocks, itemgetter("source", "size", "width")
        ):
            chunks = (
                block["content"][max(HEADER_BYTES - block["start"], 0) :]
                for block in source_blocks
            )
            *splits, last_split = _split_records(
                0, HEADER_BYTES, layout.iter_record_sizes(chunks), width, split_bytes
            )
            # End the last split at the declared end offset so that decoding detects trailing or missing bytes.
            columns = dict(
                zip(
                    _RUN_FIELDS,
                    map(list, zip(*splits, (*last_split[:3], end), strict=True)),
                    strict=True,
                )
            )
            yield pa.record_batch({"source": [source] * (len(splits) + 1), **columns})

    blocks = deliveries.read_blocks(
        sets.selectExpr("source", "width", "shp.path", "shapes_end AS size")
    )
    sorted_blocks = blocks.repartition("source").sortWithinPartitions("source", "start")
    return sorted_blocks.mapInArrow(scan_record_headers, f"source string, {_RUN_TYPE}")


def _split_records(
    first: int, start: int, sizes: Iterable[int], width: int, split_bytes: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_RUN_FIELDS` tuples for splits of about `split_bytes`, given .shp record `sizes` and .dbf record `width`."""
    count, stop = 0, start
    for size in sizes:
        if stop - start + count * width >= split_bytes:
            yield first, count, start, stop
            first, count, start = first + count, 0, stop
        count, stop = count + 1, stop + size
    yield first, count, start, stop


def _pivot_by_extension(value: str) -> list[Column]:
    return to_named_columns(
        **{
            ext: f"first({value}) FILTER (WHERE part = '{ext}')"
            for ext in ("shp", "dbf")
        }
    )
