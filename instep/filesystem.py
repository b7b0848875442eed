"""Directory operations and versioned JSON state on any Hadoop-compatible file system."""

import json
import re
import uuid
from bisect import bisect_left
from typing import Any
from urllib.parse import quote_plus

from pyspark.sql import SparkSession


def escape_folder_name(name: str) -> str:
    """Escape a table name as a single, non-hidden path segment."""
    return re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote_plus(name))


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = str(uri).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, rel_path: str) -> Any:
        return self._path_class(f"{self.uri}/{rel_path}")

    def exists(self, rel_path: str) -> bool:
        return self._files.exists(self._path(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        if not self.exists(rel_path):
            return []
        entries = self._files.listStatus(self._path(rel_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None if nothing matches."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, rel_path: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._path(rel_path)).getLength()

    def absolute_path(self) -> str:
        """Return the directory's absolute path without the scheme and host."""
        return self._files.makeQualified(self._path("")).toUri().getPath()

    def absolute_uri(self) -> str:
        return self._files.makeQualified(self._path("")).toUri().toString()

    def make(self, rel_path: str) -> None:
        self._files.mkdirs(self._path(rel_path))

    def move(self, source: str, target: str) -> None:
        """Move a file or subdirectory. The target must not exist, but its parent must."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            error_class = FileExistsError if self.exists(target) else OSError
            raise error_class(f"could not move {source} to {target} in {self.uri}")

    def remove_own(self, rel_path: str, recursive: bool) -> None:
        """Delete a subdirectory. Only pass paths that the caller created during this run."""
        if not self._files.delete(self._path(rel_path), recursive) and self.exists(
            rel_path
        ):
            raise OSError(f"could not remove {rel_path} from {self.uri}")

    def read_text(self, rel_path: str) -> str:
        stream = self._files.open(self._path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = f"{rel_path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, rel_path)


class VersionedState:
    """A small JSON document stored as sequentially numbered versions.

    Updates are atomic and use optimistic concurrency control: saving fails if another writer has
    saved since this instance last read or saved. Earlier versions must not be deleted.
    """

    def __init__(self, directory: HadoopDirectory, rel_path: str) -> None:
        self._folder = directory
        self._relative = rel_path
        self.edition = self._newest()
        self.value = None
        if self.edition:
            self.value = json.loads(directory.read_text(self._file(self.edition)))

    def save(self, value: Any) -> None:
        text = json.dumps(value)
        self._folder.write_text(self._file(self.edition + 1), text)
        self.edition += 1
        self.value = json.loads(text)

    def update(self, value: Any) -> None:
        """Save the value only if it differs from the one last read or saved."""
        if json.loads(json.dumps(value)) != self.value:
            self.save(value)

    def _newest(self) -> int:
        """Find the latest version by binary search, to avoid listing a long history."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _file(self, version: int) -> str:
        return f"{self._relative}/{version:010d}.json"
