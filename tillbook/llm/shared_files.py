"""Write, read and memory-map files directly from tasks, on a mounted directory, HDFS or an object store."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from tillbook.sources.arrow_paths import arrow_path


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries and concurrent attempts are safe."""
    filesystem, path = arrow_path(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompression."""
    filesystem, path = arrow_path(location)
    return filesystem.open_input_stream(path, compression=None)


def mmap_file(location: str) -> pa.MemoryMappedFile:
    """Memory-map an immutable file.

    Remote files are first downloaded to the executor's file cache, which is shared by its Python workers and
    cleaned up by Spark. If the executor is lost, its replacement downloads the file again.
    """
    filesystem, path = arrow_path(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    cache_path = Path(
        SparkFiles.getRootDirectory(), hashlib.sha256(location.encode()).hexdigest()
    ).absolute()
    if not cache_path.exists():
        with open_file(location) as source, new_file(str(cache_path)) as destination:
            while chunk := source.read(1 << 22):
                destination.write(chunk)
    return pa.memory_map(str(cache_path))
