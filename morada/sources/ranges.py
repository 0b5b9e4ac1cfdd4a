"""Arrow file access for reads that Spark does not support: byte ranges and files that are still changing."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

# Maps Spark URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_URI_PATTERN = re.compile(r"(?:([\w+.-]+):(//[^/]*)?)?(.*)", re.DOTALL)


def can_open(path: str) -> bool:
    """Return whether Arrow supports the file system of a Spark path."""
    return _URI_PATTERN.fullmatch(path)[1] in (None, "file", *_ARROW_SCHEMES)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    scheme, authority, fs_path = _URI_PATTERN.fullmatch(path).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}{quote(fs_path)}"
    )


def read_range(path: str, start: int, stop: int) -> bytes:
    """Read the byte range `[start, stop)` of a file, clamped to the file size."""
    file_system, fs_path = resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        start, stop = min(start, file.size()), min(stop, file.size())
        return file.read_at(max(stop - start, 0), start)
