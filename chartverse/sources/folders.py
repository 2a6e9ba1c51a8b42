"""Lightweight metadata operations on the file system that Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        jvm_path,
    )


class Folder:
    """A folder on local disk, HDFS or an object store. Its methods never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._files, _ = hadoop_path(spark, path)

    def address(self) -> str:
        """Return the folder's fully qualified path, including the scheme."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List the entries that Spark does not treat as hidden. Return an empty list if the folder is missing."""
        folder = self._child(subfolder)
        if not self._files.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def make(self, subfolder: str = ".") -> None:
        self._files.mkdirs(self._child(subfolder))

    def move(self, source: str, target: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        destination = self._child(target)
        if self._files.exists(destination):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._files.rename(self._child(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content).encode())

    def _child(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")
