"""Arrays that tasks write to a folder all executors share, and that workers map into memory to read."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(uri)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


def write_array(folder: str, values: np.ndarray) -> str:
    """Write an array to a new file and return its URI. A task that runs again leaves an unused file, never a mixed one."""
    uri = f"{folder}/{uuid.uuid4().hex}.bin"
    store, path = _store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")
    return uri


@lru_cache(maxsize=8192)
def mapped_array(uri: str, kind: str) -> np.ndarray:
    """Map a written array into memory; a file of a remote store is first copied to an unnamed local one."""
    store, path = _store(uri)
    if not store.get_file_info(path).size:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, kind, "r")
