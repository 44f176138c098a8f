"""File utilities for code that runs inside tasks, on storage shared by all executors.

Supports shared mounts and any file system that PyArrow can open, such as HDFS, S3 or GCS.
Paths are fully qualified URIs, as returned by ``files.qualify_path``.
"""

import io
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import ArrowInvalid
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import SparkSession

from cropledger.execution import register_pickle_by_value
from cropledger.storage import files

_BUFFER_BYTES = 1 << 20
# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def make_folder(uri: str) -> None:
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path)


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its URI. Raises ``FileExistsError`` if it is not empty."""
    uri = files.qualify_path(spark, folder)
    if files.list_names(spark, uri):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(uri)
    return uri


@contextmanager
def temporary_folder(parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique URI under ``parent`` and delete anything written there when the context exits."""
    uri = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    try:
        yield uri
    finally:
        with suppress(OSError, ArrowInvalid):
            file_system, path = _resolve_uri(uri)
            file_system.delete_dir(path)


def list_folder(uri: str, *, recursive: bool = False) -> dict[str, FileInfo]:
    """List entries by relative path, including hidden and empty ones. A missing folder is treated as empty."""
    file_system, path = _resolve_uri(uri)
    entries = file_system.get_file_info(
        FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return {entry.path[len(path) + 1 :]: entry for entry in entries}


def commit_file(temp_uri: str, target_uri: str) -> None:
    """Commit a temporary file to ``target_uri``, atomically where the file system supports it."""
    (file_system, temp_path), (_, target_path) = _resolve_uri(temp_uri), _resolve_uri(
        target_uri
    )
    if (
        file_system.type_name == "hdfs"
        and file_system.get_file_info(target_path).is_file
    ):
        file_system.copy_file(temp_path, target_path)
    else:
        file_system.move(temp_path, target_path)


def file_size(uri: str) -> int | None:
    """Return the file size in bytes, or ``None`` if the file doesn't exist."""
    file_system, path = _resolve_uri(uri)
    return file_system.get_file_info(path).size


def create_temp_file(uri: str) -> BinaryIO:
    """Open ``uri`` for a direct, non-atomic write. Use only for paths that readers ignore."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    A failed task leaves no visible partial file, and a retried task creates no duplicate.
    """
    temp_uri = f"{uri.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with create_temp_file(temp_uri) as stream:
        yield stream
    commit_file(temp_uri, uri)


def open_file(uri: str, buffer_bytes: int = _BUFFER_BYTES) -> BinaryIO:
    file_system, path = _resolve_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), buffer_bytes)


def read_file(uri: str) -> bytes:
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_file(path) as stream:
        return stream.read()


def copy_file(source_uri: str, target_uri: str) -> None:
    with open_file(source_uri) as source, create_file(target_uri) as target:
        shutil.copyfileobj(source, target)


register_pickle_by_value(_resolve_uri)
