"""Binary files that Spark tasks write to and read from a shared folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def make_folder(path: str) -> str:
    """Create ``path``, which every executor must be able to reach: a mounted folder, HDFS or an object store."""
    system, at = _open(path)
    system.create_dir(at, recursive=True)
    return path


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """A file that appears under ``path`` when it is complete, so a lost or repeated task leaves no partial one."""
    system, at = _open(path)
    part = f"{at}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, at)


def open_stream(path: str) -> NativeFile:
    """The bytes of a file from its start, unchanged even if its name ends in ``.gz``."""
    system, at = _open(path)
    return system.open_input_stream(at, compression=None)


def open_file(path: str) -> NativeFile:
    """A file to read from any place."""
    system, at = _open(path)
    return system.open_input_file(at)
