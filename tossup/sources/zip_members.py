"""Extract one member from many ZIP archives, distinguishing invalid archives from I/O failures.

Rejecting an archive is permanent, so the decision must depend only on its contents. If a storage
read fails, the task fails instead and is retried by Spark or a later run.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tossup.sources.folders import make_folder
from tossup.sources.scratch import scratch_folder
from tossup.sources.task_files import TaskFiles

_BLOCK_BYTES = 1 << 20
# Exceptions that zipfile and its decompressors raise on malformed input.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageReadError(Exception):
    """A storage read failed. Not an OSError, because zipfile treats those as corruption."""


class _InvalidArchiveError(Exception):
    """The archive is corrupt or lacks the member; the message gives the reason."""


def extract_member(archives: DataFrame, member: str) -> DataFrame:
    """Replace each archive's ``path`` and ``length`` with the member's, or set a failure ``reason``.

    A compressed stream is not splittable, so a single task decompresses it once, block by block,
    to a scratch file. Any number of tasks can then process that file in parallel.
    """
    spark = archives.sparkSession
    folder = make_folder(spark, scratch_folder(spark))
    return archives.mapInArrow(
        partial(_extract_batches, member, folder), archives.schema
    )


def _extract_batches(
    member: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = TaskFiles()

    def extract(path: str) -> dict:
        output_path = f"{folder}/{hashlib.sha256(path.encode()).hexdigest()}"
        try:
            with files.open(path) as archive, files.create(output_path) as output_file:
                for block in iter_member_blocks(archive, member):
                    output_file.write(block)
                return {"path": output_path, "length": output_file.tell()}
        except _InvalidArchiveError as error:
            return {"length": 0, "reason": str(error)}

    for batch in batches:
        rows = [row | extract(row["path"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def iter_member_blocks(archive: pa.NativeFile, member: str) -> Iterator[bytes]:
    """Yield a member's bytes in blocks, verifying its checksum before yielding the last one."""
    reader = _BoundedReader(archive)
    try:
        with zipfile.ZipFile(reader).open(member) as member_file:
            while block := member_file.read(_BLOCK_BYTES):
                yield block
    except KeyError as error:
        raise _InvalidArchiveError(f"the archive lacks {member}") from error
    except _CORRUPTION_ERRORS as error:
        raise _InvalidArchiveError("not a readable ZIP archive") from error


class _BoundedReader(io.RawIOBase):
    """A file wrapper that never reads out of bounds, so any read failure is a storage error."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        read_size = remaining if size < 0 else min(size, remaining)
        try:
            data = self._file.read_at(read_size, self._position) if read_size else b""
        except (OSError, pa.ArrowException) as error:
            raise StorageReadError(f"reading an archive failed: {error}") from error
        if len(data) < read_size:
            raise StorageReadError(
                f"the store gave {len(data)} of {read_size} bytes of an archive"
            )
        self._position += read_size
        return data
