"""File system operations that Spark's readers and writers do not provide."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._location = self._fs.makeQualified(self._hadoop_path(path))
        self.path: str = self._location.toString()

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._location):
            return []
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        ]

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        self.create(name, json.dumps(value, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class NewFolder(Folder):
    """A uniquely named folder created by this run. A run may only delete folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4()}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._fs.mkdirs(self._location)

    def discard(self) -> None:
        self._fs.delete(self._location, True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
