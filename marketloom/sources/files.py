"""List directories and read and write small JSON files on any file system available to the Spark session."""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration just as in Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that doesn't share the session's default file system."""
        return self._file_system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._handle)
        )
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        entries = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(
            name for name in entries if name and not name.startswith((".", "_"))
        )

    def is_smaller_than(self, size_bytes: int) -> bool:
        """Return whether the total file size is below ``size_bytes``. Listing stops once that limit is reached."""
        files = self._file_system.listFiles(self._handle, True)
        while size_bytes > 0 and files.hasNext():
            size_bytes -= files.next().getLen()
        return size_bytes > 0

    def read_json(self) -> dict | None:
        """Return the parsed JSON object, or None if the file is missing or unparseable (e.g. partially written)."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Write a new JSON file, failing if it exists. No rename is needed, so the write is atomic on object stores."""
        if self.exists():
            raise FileExistsError(self.path)
        stream = self._file_system.create(self._handle, False)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()
