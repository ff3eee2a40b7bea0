"""Write and memory-map binary files on storage shared by all executors."""

import mmap
import shutil
import tempfile
import uuid

import pyarrow as pa
from pyarrow import fs


def unique_attempt_name(shard_id: int) -> str:
    """Return a unique shard file name, so that retried or speculative tasks never write to the same file."""
    return f"shard-{shard_id:06d}-{uuid.uuid4().hex}"


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def memory_map_file(uri: str) -> pa.Buffer:
    """Memory-map a file. A remote file is first copied to an anonymous temporary file, released with the buffer."""
    filesystem, path = _locate(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with filesystem.open_input_stream(
        path, compression=None
    ) as remote, tempfile.TemporaryFile() as local_copy:
        shutil.copyfileobj(remote, local_copy)
        local_copy.flush()
        return pa.py_buffer(
            mmap.mmap(local_copy.fileno(), 0, access=mmap.ACCESS_READ)
            if local_copy.tell()
            else b""
        )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
