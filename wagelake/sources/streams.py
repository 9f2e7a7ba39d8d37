"""Opening files and listing folders, inside Spark tasks or outside."""

from __future__ import annotations

import sys

from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark import cloudpickle


def _located(path: str):
    """The file system of ``path``, as Spark lists it, and the path within it.

    Spark lists local files as ``file:/a b``, without quoting; such paths are
    taken as they are, all others as quoted URIs.
    """
    from pyarrow import fs

    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe="/:@?=&%+"))


def open_stream(path: str):
    """Open ``path`` as a binary stream on any file system Arrow knows."""
    filesystem, inner = _located(path)
    return filesystem.open_input_stream(inner)


class Entry(NamedTuple):
    """A file or folder, with its path as Spark lists it."""

    path: str
    is_folder: bool
    size: int | None
    modified: object


def list_folder(path: str, deep: bool = False) -> list[Entry]:
    """What lies in a folder or, with ``deep``, at any depth below it."""
    from pyarrow import fs

    filesystem, inner = _located(path)
    start = "file:" if isinstance(filesystem, fs.LocalFileSystem) else unquote(
        path.rstrip("/")).removesuffix(inner.rstrip("/"))
    return [Entry(start + f.path, f.type == fs.FileType.Directory, f.size, f.mtime)
            for f in filesystem.get_file_info(fs.FileSelector(inner, recursive=deep))]


# Executors need only pyspark and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
