"""Binary files that tasks write to and read from the shared folder.

Paths are URIs that pyarrow's filesystems open: local, HDFS or an object store.
Every file gets a new name, so a task that runs again leaves its first file
unused instead of damaging one in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file below ``folder``, as its URI and an open stream."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(name, compression=None) as out:
        yield path, out


def open_file(path: str) -> NativeFile:
    """A file opened for reads at any position."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
