"""Small-file I/O on any file system Spark is configured for: HDFS, object storage or local."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def entries(self) -> list[str]:
        """List the paths of the folder's children, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._entry("")) if self.exists("") else []
        return [f"{self.path}/{status.getPath().getName()}" for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` rather than overwrite an existing one."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._entry(name)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
