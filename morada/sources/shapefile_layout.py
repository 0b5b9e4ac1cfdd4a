"""Binary parsers for a shapefile's geometry (.shp), index (.shx) and attribute (.dbf) files."""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

HEADER_BYTES = 100
INDEX_ENTRY_BYTES = RECORD_HEADER_BYTES = 8
MAX_DBF_HEADER_BYTES = 1 << 16
RECORD_COUNT_MISMATCH = ".shp and .dbf differ in their number of records"

RECORDS_TYPE = """array<struct<
    kind: string, xs: array<array<double>>, ys: array<array<double>>, attributes: map<string, string>>>"""

# Shape type codes, including the Z (elevation) and M (measure) variants.
_GEOMETRY_TYPES = {
    0: "none",
    1: "point",
    11: "point",
    21: "point",
    5: "polygon",
    15: "polygon",
    25: "polygon",
}
_FILE_CODE = 9994
_DBF_BLOCK_BYTES = 32


class DbfLayout(NamedTuple):
    """The record count, first record offset and record width in bytes of a .dbf file."""

    records: int
    start: int
    width: int

    @classmethod
    def of(cls, header: bytes, file_size: int | None = None) -> Self:
        """Parse a .dbf header and check that `file_size`, if given, is large enough for all its records."""
        record_count, start, width = struct.unpack_from(
            "<IHH", header.ljust(_DBF_BLOCK_BYTES, b"\0"), 4
        )
        if (
            start <= _DBF_BLOCK_BYTES
            or not width
            or (file_size is not None and file_size < start + record_count * width)
        ):
            raise ValueError(".dbf is cut short or not a dBase table")
        return cls(record_count, start, width)


def shapes_end(header: bytes, file_size: int) -> int:
    """Validate a .shp header and return the byte offset at which its records end."""
    end = 2 * int.from_bytes(header[24:28], "big")
    if (
        not HEADER_BYTES <= end <= file_size
        or int.from_bytes(header[:4], "big") != _FILE_CODE
    ):
        raise ValueError(".shp is cut short or not a shapefile")
    return end


def iter_record_sizes(chunks: Iterable[bytes]) -> Iterator[int]:
    """Yield the size of each record in consecutive chunks of .shp record data, parsing only the record headers."""
    buffer, offset = b"", 0
    for chunk in chunks:
        buffer += chunk
        while offset + RECORD_HEADER_BYTES <= len(buffer):
            yield (
                size := RECORD_HEADER_BYTES
                + 2 * int.from_bytes(buffer[offset + 4 : offset + 8], "big")
            )
            offset += size
        buffer, offset = buffer[offset:], max(offset - len(buffer), 0)


def parse_index_entries(entries: bytes) -> tuple[int, list[int]]:
    """Parse .shx entries into the first record's offset and each record's size. Records must be contiguous."""
    offsets, sizes = (
        2 * np.frombuffer(entries, ">u4").astype(np.int64).reshape(-1, 2)
        + (0, RECORD_HEADER_BYTES)
    ).T
    if (np.diff(offsets) != sizes[:-1]).any():
        raise ValueError(".shx has gaps")
    return int(offsets[0]), sizes.tolist()


def decode_records(
    shp_records: bytes, dbf_header: bytes, dbf_records: bytes, code_page: str | None
) -> list[dict]:
    """Decode consecutive .shp records and the same number of .dbf records into `RECORDS_TYPE`."""
    code_page = (code_page or "").strip("\ufeff \r\n").removeprefix("ANSI ") or "UTF-8"
    offsets = np.cumsum([0, *iter_record_sizes([shp_records])]).tolist()
    if offsets[-1] != len(shp_records):
        raise ValueError(".shp has a record that is cut short")
    shapes = [
        _decode_shape(shp_records[start + RECORD_HEADER_BYTES : stop])
        for start, stop in pairwise(offsets)
    ]
    attributes = list(
        _decode_attributes(
            dbf_header,
            dbf_records,
            f"cp{code_page}" if code_page.isdigit() else code_page,
        )
    )
    if len(shapes) != len(attributes):
        raise ValueError(RECORD_COUNT_MISMATCH)
    return [
        {**shape, "attributes": values}
        for shape, values in zip(shapes, attributes, strict=True)
    ]


def _decode_shape(record: bytes) -> dict:
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type not in _GEOMETRY_TYPES:
        raise ValueError(f"unsupported shape type {shape_type}")
    rings = []
    if _GEOMETRY_TYPES[shape_type] == "point":
        rings = [np.frombuffer(record, "<f8", count=2, offset=4).reshape(1, 2)]
    elif _GEOMETRY_TYPES[shape_type] == "polygon":
        ring_count, vertex_count = struct.unpack_from("<II", record, 36)
        ring_starts = np.frombuffer(record, "<u4", count=ring_count, offset=44)
        vertices = np.frombuffer(
            record, "<f8", count=2 * vertex_count, offset=44 + 4 * ring_count
        ).reshape(-1, 2)
        rings = np.split(vertices, ring_starts)[1:]
    return {
        "kind": _GEOMETRY_TYPES[shape_type],
        "xs": [r[:, 0].tolist() for r in rings],
        "ys": [r[:, 1].tolist() for r in rings],
    }


def _decode_attributes(header: bytes, records: bytes, encoding: str) -> Iterator[dict]:
    dbf_layout = DbfLayout.of(header)
    field_slices = {}
    field_offset = 1
    for descriptor_offset in range(
        _DBF_BLOCK_BYTES, dbf_layout.start - _DBF_BLOCK_BYTES, _DBF_BLOCK_BYTES
    ):
        name, width = struct.unpack_from("11s5xB", header, descriptor_offset)
        if name.startswith(b"\r"):
            break
        field_slices[name.partition(b"\0")[0].decode(encoding)] = slice(
            field_offset, field_offset + width
        )
        field_offset += width
    for start in range(0, len(records), dbf_layout.width):
        record = records[start : start + dbf_layout.width]
        yield {
            name: record[field_slice].decode(encoding).strip(" \0") or None
            for name, field_slice in field_slices.items()
        }
