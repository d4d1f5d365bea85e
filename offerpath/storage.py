"""File metadata operations through the Hadoop FileSystem API (HDFS, S3 or local)."""

import posixpath
import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

# On an object store each rename costs a round trip and a copy, so run them concurrently.
_MAX_CONCURRENT_MOVES = 16


class Entry(NamedTuple):
    name: str
    path: str
    is_folder: bool


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _make_temp_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")


class Storage:
    """Wrapper around the Hadoop file systems of a Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def entries(self, path: str) -> list[Entry]:
        """List a folder's direct children, sorted by name.

        Returns the file's own entry for a file, and an empty list for a missing path.
        """
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return []
        entries = []
        for status in fs.listStatus(hadoop_path):
            entry_path = status.getPath().toString()
            entries.append(
                Entry(posixpath.basename(entry_path), entry_path, status.isDirectory())
            )
        return sorted(entries)

    def names(self, folder: str) -> list[str]:
        """List the names in a folder, fetching them from the JVM in a single transfer."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return [
            posixpath.basename(path)
            for path in self._paths_of(fs.listStatus(hadoop_path))
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, using a single listing."""
        fs, hadoop_path = self._resolve(pattern)
        statuses = fs.globStatus(hadoop_path)
        return [] if statuses is None else sorted(self._paths_of(statuses))

    def _paths_of(self, statuses) -> list[str]:
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return listing.split("\0") if listing else []

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist yet."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Rename each source to its target concurrently."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, targets.keys(), targets.values()))

    def hand_out(
        self, staging: "TemporaryFolder", folder: str, marker: str
    ) -> Callable[[], None]:
        """Publish staged files to ``folder``, moving the ``marker`` file last.

        Returns a rollback function that deletes only these files, starting with the marker.
        """
        names = [name for name in self.names(staging.path) if name != marker]
        self.move_all({f"{staging.path}/{name}": f"{folder}/{name}" for name in names})
        self.move(f"{staging.path}/{marker}", f"{folder}/{marker}")

        def delete_file(name: str) -> None:
            fs, hadoop_path = self._resolve(f"{folder}/{name}")
            if not fs.delete(hadoop_path, False) and fs.exists(hadoop_path):
                raise OSError(f"Could not remove {folder}/{name}")

        def rollback() -> None:
            delete_file(marker)
            with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
                list(pool.map(delete_file, names))

        return rollback

    def _copy(self, source: str, target: str) -> None:
        temp_path = _make_temp_path(target)
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            *self._resolve(source),
            *self._resolve(temp_path),
            False,
            self._configuration,
        )
        self.move(temp_path, target)

    def copy_all(self, targets: Mapping[str, str]) -> None:
        """Copy each source file to its target concurrently. Each target is created atomically."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self._copy, targets.keys(), targets.values()))

    def size(self, path: str) -> int:
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def read_note(self, path: str) -> str:
        """Read a small text file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_path = _make_temp_path(path)
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def temporary_folder(self, prefix: str) -> "TemporaryFolder":
        """Create a temporary folder whose path is ``prefix`` plus a unique suffix."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        return TemporaryFolder(path, *self._resolve(path))


class TemporaryFolder:
    """A temporary folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._resolved = hadoop_path
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_entry(self) -> tuple[str, Callable[[], None]]:
        """Return a unique path inside the folder and a callback that deletes it."""
        suffix = f"/{uuid.uuid4().hex}"
        return self.path + suffix, lambda: self._system.delete(
            self._resolved.suffix(suffix), True
        )

    def remove(self) -> None:
        self._system.delete(self._resolved, True)
        self._system.cancelDeleteOnExit(self._resolved)
