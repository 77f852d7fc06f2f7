"""Numpy arrays as files in the shared working folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


def arrow_address(address: str) -> str:
    """An address as Arrow writes it: Spark's s3a:// and s3n:// are s3:// there."""
    scheme, mark, path = address.partition("://")
    return f"s3{mark}{path}" if scheme in ("s3a", "s3n") else address


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Writes an array under its final name at once, so a repeated task leaves the same whole file."""
    system, path = fs.FileSystem.from_uri(arrow_address(f"{folder}/{name}.npy"))
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(values))
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if values.size else b"")
    system.move(part, path)


@lru_cache(maxsize=None)
def load_array(folder: str, name: str) -> np.ndarray:
    """The array as a memory map; files of a remote store are first copied next to the worker."""
    system, path = fs.FileSystem.from_uri(arrow_address(f"{folder}/{name}.npy"))
    if not isinstance(system, fs.LocalFileSystem):
        local = os.path.join(tempfile.mkdtemp(prefix="arrays-"), f"{name}.npy")
        fs.copy_files(path, local, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
        path = local
    empty = os.path.getsize(path) == 128 and not np.load(path).size
    return np.load(path, mmap_mode=None if empty else "r")
