"""File-level access to a folder on shared storage, from both the driver and executors."""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

Chunks = Iterable[bytes | pa.Buffer]


@dataclass(frozen=True)
class Folder:
    """A folder on a mounted file system, HDFS or an object store. Paths are relative to it."""

    uri: str

    def __getstate__(self) -> dict[str, str]:
        """Serialize only the URI, so that each task opens its own connection."""
        return {"uri": self.uri}

    @cached_property
    def _store(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("/"):
            return fs.LocalFileSystem(), self.uri
        filesystem, base_path = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", self.uri)
        )
        return filesystem, base_path.rstrip("/")

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} lies outside {self.uri}")
        filesystem, base_path = self._store
        return filesystem, f"{base_path}/{path}" if path else base_path

    def info(self, path: str = "") -> fs.FileInfo:
        """Return the type, size and modification time of an entry."""
        filesystem, full_path = self._locate(path)
        return filesystem.get_file_info(full_path)

    def exists(self, path: str = "") -> bool:
        """Return whether a file or folder exists at the path."""
        return self.info(path).type != fs.FileType.NotFound

    def create(self, path: str = "") -> None:
        """Create a subfolder, or the folder itself, including any missing parents."""
        filesystem, full_path = self._locate(path)
        filesystem.create_dir(full_path)

    def entries(
        self, path: str = "", recursive: bool = False
    ) -> list[tuple[str, fs.FileInfo]]:
        """List the path and metadata of each entry in a subfolder; empty if it does not exist."""
        filesystem, full_path = self._locate(path)
        file_infos = filesystem.get_file_info(
            fs.FileSelector(full_path, allow_not_found=True, recursive=recursive)
        )
        return [
            (posixpath.join(path, info.path[len(full_path) + 1 :]), info)
            for info in file_infos
        ]

    def open(self, path: str) -> io.BufferedReader:
        """Open a file for reading bytes."""
        filesystem, full_path = self._locate(path)
        return io.BufferedReader(filesystem.open_input_file(full_path))

    def read(self, path: str) -> bytes:
        """Return the contents of a file."""
        filesystem, full_path = self._locate(path)
        with filesystem.open_input_file(full_path) as stream:
            return stream.read()

    def write(self, path: str, chunks: Chunks = (), drafts: str = "") -> int:
        """Atomically write a file, overwriting any existing version, and return its size.

        The temporary file goes in the folder root or in the `drafting_area` given by ``drafts``.
        Neither is a series location in a report tree, so files orphaned by a lost executor are
        never classified as 'stray'.
        """
        temp_path = posixpath.join(drafts, f".{uuid.uuid4().hex}.draft")
        filesystem, full_temp_path = self._locate(temp_path)
        self.create(posixpath.dirname(path))
        with filesystem.open_output_stream(full_temp_path) as stream:
            size = sum(map(stream.write, chunks))
        filesystem.move(full_temp_path, self._locate(path)[1])
        return size

    def move(self, source: str, target: str) -> None:
        """Move a file within the folder."""
        filesystem, full_path = self._locate(source)
        self.create(posixpath.dirname(target))
        filesystem.move(full_path, self._locate(target)[1])

    def backdate(self, path: str, unix_micros: int) -> None:
        """Set a file's modification time. This is a no-op except on mounted file systems."""
        filesystem, full_path = self._locate(path)
        if isinstance(filesystem, fs.LocalFileSystem):
            os.utime(full_path, ns=(unix_micros * 1000, unix_micros * 1000))

    def create_new(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a unique subfolder. Return its name and a callback, the only way to remove it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        filesystem, full_path = self._locate(name)
        filesystem.create_dir(full_path)

        def cleanup() -> None:
            if self.exists(name):
                filesystem.delete_dir(full_path)

        return name, cleanup

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a unique subfolder, and remove it if the context exits without an error."""
        name, cleanup = self.create_new(prefix)
        yield name
        cleanup()

    @contextmanager
    def drafting_area(self) -> Iterator[str]:
        """Yield a `temporary` folder for one writer's uncommitted files, at a depth no series uses.

        File systems lock a folder to add or rename a file, so sharing one causes lock contention.
        """
        with self.temporary(".drafts") as name:
            self.create(drafts := f"{name}/unfinished")
            yield drafts


@lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").collect()[0]["value"]


def open_folder(spark: SparkSession, location: str | os.PathLike) -> Folder:
    """Resolve a location as Spark does, using the default file system if it has no scheme."""
    location = os.fspath(location)
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", location):
        default_fs = _default_file_system(spark)
        if default_fs.startswith("file:"):
            return Folder(os.path.abspath(location))
        if not location.startswith("/"):
            raise ValueError(f"Give {location!r} as an absolute path or a URI")
        location = default_fs.rstrip("/") + location
    return Folder(re.sub("^file:/+", "/", location).rstrip("/"))
