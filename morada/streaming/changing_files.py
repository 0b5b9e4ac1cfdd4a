"""A streaming source for files modified in place, which Spark's built-in file source reads only once.

Each file is tracked by version and byte offset. Each poll admits the bytes past the offset, or the whole file
if it was replaced. Those bytes are split into ranges across tasks, so a single file can span several batches
and use the whole cluster. Each batch's ranges are first written to an offset log, and the Spark offset is just
the log entry number, so a replayed batch reads the same ranges.

A file is treated as replaced if it shrank, or if the first or last `FINGERPRINT_BYTES` of its previous content
changed. Changes confined to the bytes in between are not detected.
"""

import hashlib
import json
import math
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from fnmatch import fnmatchcase
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morada.sources.ranges import resolve_filesystem

MIN_TASK_BYTES = 1 << 17
MAX_TASK_BYTES = 1 << 27
MAX_BATCH_BYTES = 1 << 40
FINGERPRINT_BYTES = 4096
CHUNK_BYTES = 1 << 20
ROWS_AT_ONCE = 1024
FILES_AT_ONCE = 32
ENTRIES_PER_SNAPSHOT = 100

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class FilePosition(NamedTuple):
    """A file's last observed version (size, modification time, fingerprint) and the offset admitted so far."""

    size: int
    modified: int
    fingerprint: str
    offset: int


class ByteRange(NamedTuple):
    """A byte range within a specific version of a file."""

    name: str
    size: int
    fingerprint: str
    start: int
    stop: int


class ChangingFiles(DataSource):
    """Streams Parquet rows, or `file` and `line` rows from text files, at or under the `root` option.

    `format` is parquet or lines, and `pattern` is a glob on file names. `ledger` is the offset log directory, which
    must not be shared with other streams. A backlog is spread over `batches` batches of about `tasks` tasks each.
    With `once`, changes made after the first poll are deferred to the next run.
    """

    @classmethod
    def name(cls) -> str:
        """Return the format name the source is registered under."""
        return "changing_files"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        """Create the reader for a stream."""
        return _ChangingFilesReader(dict(self.options), schema)


class _ChangingFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self.options, self.schema = options, schema
        self.ledger = None
        self.positions = {}
        self.changed = deque()
        self.batch_bytes = 0

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        if is_first_poll := self.ledger is None:
            self.ledger = _OffsetLog(self.options["ledger"])
            self.positions = self.ledger.positions()
        previous_positions = dict(self.positions)
        if is_first_poll or self.options["once"] != "true":
            self._look()
        self._open_changed()
        admitted_ranges = self._admit()
        if self.positions != previous_positions:
            self.ledger.append(admitted_ranges, previous_positions, self.positions)
        return {"entries": self.ledger.entries}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        offset_log = self.ledger or _OffsetLog(self.options["ledger"])
        ranges = [
            part
            for entry_id in range(start["entries"], end["entries"])
            for part in offset_log.ranges(entry_id)
        ]
        task_bytes = math.ceil(
            sum(part.stop - part.start for part in ranges) / int(self.options["tasks"])
        )
        return list(
            map(
                InputPartition,
                _pack_ranges(
                    ranges, min(max(task_bytes, MIN_TASK_BYTES), MAX_TASK_BYTES)
                )
                or [[]],
            )
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read a partition, skipping deleted or replaced files. The next poll reads a replacement from the start."""
        decode = _DECODERS[self.options["format"]]
        arrow_schema = to_arrow_schema(self.schema)
        file_system, root = resolve_filesystem(self.options["root"])
        for part in map(ByteRange._make, partition.value):
            with suppress(FileNotFoundError), file_system.open_input_file(
                root + part.name
            ) as file:
                if _fingerprint(file, part.size) == part.fingerprint:
                    yield from decode(file, part, arrow_schema)

    def _look(self) -> None:
        """Queue files whose size or modification time changed, and stop tracking deleted files."""
        tracked, self.positions, self.changed, backlog_bytes = (
            self.positions,
            {},
            deque(),
            0,
        )
        for name, info in self._listing():
            if name in tracked:
                self.positions[name] = tracked[name]
            if name in tracked and tracked[name][:2] == (info.size, info.mtime_ns):
                backlog_bytes += info.size - tracked[name].offset
            else:
                backlog_bytes += info.size
                self.changed.append((name, info))
        target_bytes = math.ceil(backlog_bytes / int(self.options["batches"]))
        self.batch_bytes = min(max(self.batch_bytes, target_bytes), MAX_BATCH_BYTES)

    def _open_changed(self) -> None:
        """Refresh the versions of changed files until enough bytes are pending to fill a batch."""
        file_system, root = resolve_filesystem(self.options["root"])

        def read_position(name: str, info: FileInfo) -> FilePosition:
            with suppress(FileNotFoundError), file_system.open_input_file(
                root + name
            ) as file:
                previous = self.positions.get(name)
                offset = (
                    previous.offset
                    if previous
                    and _fingerprint(file, previous.size) == previous.fingerprint
                    else 0
                )
                return FilePosition(
                    file.size(), info.mtime_ns, _fingerprint(file, file.size()), offset
                )
            return FilePosition(0, info.mtime_ns, "", 0)

        pending_bytes = sum(
            position.size - position.offset for position in self.positions.values()
        )
        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            while self.changed and pending_bytes <= self.batch_bytes:
                files = dict(
                    self.changed.popleft()
                    for _ in range(min(len(self.changed), FILES_AT_ONCE))
                )
                positions = dict(
                    zip(
                        files,
                        pool.map(read_position, files, files.values()),
                        strict=True,
                    )
                )
                pending_bytes += sum(
                    position.size - position.offset for position in positions.values()
                )
                self.positions |= positions

    def _listing(self) -> Iterator[tuple[str, FileInfo]]:
        """List files by path relative to the root, oldest first. As in Spark, names starting with `_` or `.` are hidden."""
        file_system, root = resolve_filesystem(self.options["root"])
        root_info = file_system.get_file_info(root)
        selector = FileSelector(root, allow_not_found=True, recursive=True)
        files = (
            [root_info]
            if root_info.is_file
            else [info for info in file_system.get_file_info(selector) if info.is_file]
        )
        for info in sorted(files, key=lambda info: (info.mtime_ns, info.path)):
            name = info.path.removeprefix(root)
            if (
                "/_" not in name
                and "/." not in name
                and fnmatchcase(info.base_name, self.options["pattern"])
            ):
                yield name, info

    def _admit(self) -> list[ByteRange]:
        admitted_ranges, capacity = [], self.batch_bytes
        for name, (size, modified, fingerprint, offset) in self.positions.items():
            if length := min(size - offset, capacity):
                admitted_ranges.append(
                    ByteRange(name, size, fingerprint, offset, offset + length)
                )
                self.positions[name], capacity = (
                    FilePosition(size, modified, fingerprint, offset + length),
                    capacity - length,
                )
        return admitted_ranges


class _OffsetLog:
    """A write-ahead log of admitted ranges and the resulting file positions, stored as deltas with periodic snapshots."""

    def __init__(self, folder: str) -> None:
        self.file_system, self.folder = resolve_filesystem(folder)
        self.file_system.create_dir(self.folder)
        names = (
            info.base_name
            for info in self.file_system.get_file_info(FileSelector(self.folder))
        )
        self.entries = max(
            (int(name) + 1 for name in names if name.isdigit()), default=0
        )
        # An entry truncated by a shutdown was never reported to Spark, so it is safe to overwrite.
        if self.entries and not self._is_whole(self.entries - 1):
            self.entries -= 1

    def positions(self) -> dict[str, FilePosition]:
        snapshot_id = (
            max(self.entries - 1, 0) // ENTRIES_PER_SNAPSHOT * ENTRIES_PER_SNAPSHOT
        )
        updates = (
            self._entry(entry_id)["positions"]
            for entry_id in range(snapshot_id, self.entries)
        )
        latest = {
            name: position
            for positions in updates
            for name, position in positions.items()
        }
        return {
            name: FilePosition(*position)
            for name, position in latest.items()
            if position
        }

    def ranges(self, number: int) -> list[ByteRange]:
        return list(map(ByteRange._make, self._entry(number)["ranges"]))

    def append(
        self,
        ranges: list[ByteRange],
        before: dict[str, FilePosition],
        positions: dict[str, FilePosition],
    ) -> None:
        if self.entries % ENTRIES_PER_SNAPSHOT:
            changed_names = (
                name
                for name in before | positions
                if before.get(name) != positions.get(name)
            )
            positions = {name: positions.get(name) for name in changed_names}
        with self.file_system.open_output_stream(
            f"{self.folder}/{self.entries}"
        ) as file:
            file.write(json.dumps({"ranges": ranges, "positions": positions}).encode())
        self.entries += 1

    def _entry(self, number: int) -> dict:
        with self.file_system.open_input_stream(f"{self.folder}/{number}") as file:
            return json.loads(file.read())

    def _is_whole(self, number: int) -> bool:
        with suppress(json.JSONDecodeError):
            return bool(self._entry(number))
        return False


def _fingerprint(file: pa.NativeFile, size: int) -> str | None:
    """Hash the head and tail of the first `size` bytes, which appends do not affect. Return None if the file is shorter."""
    if file.size() < size:
        return None
    length = min(size, FINGERPRINT_BYTES)
    return hashlib.blake2b(
        file.read_at(length, 0) + file.read_at(length, size - length), digest_size=12
    ).hexdigest()


def _pack_ranges(ranges: list[ByteRange], task_bytes: int) -> list[list[tuple]]:
    """Split and pack ranges into tasks of at most `task_bytes` bytes."""
    tasks, capacity = [], 0
    for *version, start, stop in ranges:
        while start < stop:
            if not capacity:
                tasks.append([])
                capacity = task_bytes
            length = min(stop - start, capacity)
            tasks[-1].append((*version, start, start + length))
            start = start + length
            capacity = capacity - length
    return tasks


def _lines(
    file: pa.NativeFile, part: ByteRange, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the lines whose newline falls in the range, so a partial line belongs to the range that completes it."""
    partial_line = None
    for start in range(part.start, part.stop, CHUNK_BYTES):
        *lines, remainder = file.read_at(
            min(CHUNK_BYTES, part.stop - start), start
        ).split(b"\n")
        if lines:
            lines[0] = (
                _read_partial_line(file, start)
                if partial_line is None
                else partial_line
            ) + lines[0]
            decoded_lines = [line.decode(errors="replace") for line in lines]
            yield pa.record_batch(
                [[part.name.lstrip("/")] * len(decoded_lines), decoded_lines],
                schema=layout,
            )
        partial_line = remainder if lines else None


def _read_partial_line(file: pa.NativeFile, stop: int) -> bytes:
    chunks, newline = [], b""
    while stop and not newline:
        start = max(stop - FINGERPRINT_BYTES, 0)
        _, newline, chunk = file.read_at(stop - start, start).rpartition(b"\n")
        chunks.append(chunk)
        stop = start
    return b"".join(reversed(chunks))


def _read_parquet_range(
    file: pa.NativeFile, part: ByteRange, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Map the byte range proportionally to a row range and yield those rows, reading only the overlapping row groups."""
    reader = pq.ParquetFile(
        file,
        buffer_size=CHUNK_BYTES,
        pre_buffer=False,
        coerce_int96_timestamp_unit="us",
    )
    start_row, stop_row = (
        offset * reader.metadata.num_rows // part.size
        for offset in (part.start, part.stop)
    )
    file_columns = {
        name.lower(): name
        for name in reader.schema_arrow.names
        if name.lower() in layout.names
    }
    partition_values = dict(
        segment.split("=", 1) for segment in part.name.split("/")[:-1] if "=" in segment
    )

    def resolve_column(rows: pa.RecordBatch, field: pa.Field) -> pa.Array:
        if field.name in file_columns:
            return rows[file_columns[field.name]].cast(field.type)
        if partition_values.get(field.name, _NULL_FOLDER) == _NULL_FOLDER:
            return pa.nulls(len(rows), field.type)
        return pa.repeat(unquote(partition_values[field.name]), len(rows)).cast(
            field.type
        )

    next_group_start = 0
    for group_index in range(reader.num_row_groups):
        row_offset = next_group_start
        next_group_start = (
            next_group_start + reader.metadata.row_group(group_index).num_rows
        )
        if next_group_start > start_row and row_offset < stop_row:
            batch_size = _rows_per_chunk(reader.metadata.row_group(group_index))
            for batch in reader.iter_batches(
                batch_size,
                [group_index],
                list(file_columns.values()),
                use_threads=False,
            ):
                if len(
                    rows := batch[
                        max(start_row - row_offset, 0) : stop_row - row_offset
                    ]
                ):
                    yield pa.record_batch(
                        [resolve_column(rows, field) for field in layout], schema=layout
                    )
                if (row_offset := row_offset + len(batch)) >= stop_row:
                    break


def _rows_per_chunk(row_group: pq.RowGroupMetaData) -> int:
    """Estimate how many rows fit in `CHUNK_BYTES`, so that wide rows such as full pages are read in small batches."""
    return min(
        max(CHUNK_BYTES * row_group.num_rows // max(row_group.total_byte_size, 1), 1),
        ROWS_AT_ONCE,
    )


_DECODERS = {"lines": _lines, "parquet": _read_parquet_range}
