"""Helpers for directories and small JSON files on any file system configured for Spark."""

import json
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or URI in shared storage. Use ``location / name`` to build a child path."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def parent(self) -> "Location":
        """Return the parent directory."""
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def absolute(self) -> "Location":
        """Return the fully qualified location, so the catalog and readers resolve the same path."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def as_sql(self) -> str:
        """Return the path as an escaped SQL string literal."""
        return "'" + self.path.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def create_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_json(self) -> Any:
        """Parse the JSON file at this path, or return None if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write JSON to a temporary file and rename it, so readers never see a partial write."""
        fs, path = self._resolve()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        temp_path = hadoop.Path(path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(fs.makeQualified(temp_path), fs.makeQualified(path), options)

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class FolderAllocator:
    """Allocates uniquely named scratch directories and cleans up only those it allocated."""

    def __init__(self, parent: Location) -> None:
        self._parent = parent
        self._folders: list[Location] = []

    def new(self) -> Location:
        """Allocate a unique scratch path under the parent directory."""
        self._folders.append(self._parent / f"scratch-{uuid.uuid4().hex}")
        return self._folders[-1]

    def remove_all(self) -> None:
        """Delete all directories allocated by this instance."""
        while self._folders:
            fs, path = self._folders.pop()._resolve()
            fs.delete(path, True)
