"""Files that tasks write to and read from a folder all executors reach."""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, kind: str) -> tuple[str, fs.FileSystem, str]:
    """A new name in ``folder`` as (uri, file system, path on it).

    The name is unique, so that a task that is run again, or twice at a time, never
    writes over a file that another attempt has finished. A file counts only once
    its uri is in the table that the writing job returns.
    """
    uri = f"{folder}/{uuid.uuid4().hex}.{kind}"
    system, path = fs.FileSystem.from_uri(_full(uri))
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system, path


def open_file(uri: str):
    system, path = fs.FileSystem.from_uri(_full(uri))
    return system.open_input_file(path)


def _full(uri: str) -> str:
    """``file:/a`` as ``file:///a``."""
    return f"file://{uri[5:]}" if uri.startswith("file:/") and not uri.startswith("file://") else uri
