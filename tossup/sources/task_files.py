"""File access from inside a Python task, using Spark-style paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


class TaskFiles:
    """Accesses files on any file system PyArrow supports: local disks, HDFS, S3, GCS and Azure."""

    def __init__(self) -> None:
        self._folders: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, folder: str) -> tuple[fs.FileSystem, str]:
        """Resolve a folder URI, which must include a scheme, to its file system and path."""
        if folder not in self._folders:
            scheme, location = folder.split(":", 1)
            uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
            self._folders[folder] = fs.FileSystem.from_uri(uri)
        return self._folders[folder]

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        folder, name = path.rsplit("/", 1)
        filesystem, base = self.locate(folder)
        return filesystem.open_input_file(f"{base}/{name}")

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a temporary file that is renamed on success, so retries can't expose partial data."""
        folder, name = path.rsplit("/", 1)
        filesystem, base = self.locate(folder)
        temp_path = f"{base}/.{uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            yield file
        filesystem.move(temp_path, f"{base}/{name}")
