"""List and open files inside Spark tasks, using Arrow's file systems.

Spark's own listing is held in a single process and skips names starting with ``_`` or ``.``, and
its readers can't stop after a header. A *qualified path* includes its scheme, in Hadoop's format.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from functools import cache
from typing import BinaryIO

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, copy_files

_PATH_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*:)(?=/)(//[^/]+)?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a:": "s3:", "s3n:": "s3:"}
_HADOOP_CHECKSUM_PATTERN = re.compile(r"\..*\.crc", re.DOTALL)


def resolve_path(base: str, path: str) -> str:
    """Return the qualified form of `path`, which may be relative to the qualified path `base`."""
    scheme, authority, path_part = _PATH_PATTERN.fullmatch(path).groups("")
    if not scheme:
        scheme, authority, base_folder = _PATH_PATTERN.fullmatch(base).groups("")
        path_part = posixpath.join(base_folder, path_part)
    return f"{scheme}{authority}/{posixpath.normpath(path_part).lstrip('/')}"


def walk(folder: str) -> Iterator[tuple[str, FileInfo]]:
    """Recursively yield each file's relative path and info. A missing folder yields nothing."""
    fs, path = _resolve_arrow_path(folder)
    for entry in fs.get_file_info(FileSelector(path, allow_not_found=True)):
        name = entry.base_name
        if entry.type == FileType.Directory:
            yield from (
                (f"{name}/{relative_path}", info)
                for relative_path, info in walk(f"{folder}/{name}")
            )
        elif entry.is_file and not _HADOOP_CHECKSUM_PATTERN.fullmatch(name):
            yield name, entry


def open_file(qualified_path: str) -> BinaryIO:
    """Open a file for reading as a seekable binary stream."""
    fs, path = _resolve_arrow_path(qualified_path)
    return io.BufferedReader(fs.open_input_file(path))


def copy_file(source: str, target: str) -> None:
    """Copy a file, creating the target's parent folders as needed."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_arrow_path(
        source
    ), _resolve_arrow_path(target)
    target_fs.create_dir(posixpath.dirname(target_path))
    copy_files(source_path, target_path, source_fs, target_fs, use_threads=False)


def _resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    scheme, authority, path = _PATH_PATTERN.fullmatch(qualified_path).groups("")
    fs, top = _get_file_system(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}{authority or '//'}/"
    )
    return fs, top.rstrip("/") + path


@cache
def _get_file_system(top: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(top)
