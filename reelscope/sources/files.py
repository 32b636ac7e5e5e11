"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def matches(self, last: int | None = None) -> list[str]:
        """Expand this path as a glob and return the sorted matches, limited to the final `last` entries if set."""
        statuses = self._fs.globStatus(self._path) or []
        indexes = range(len(statuses))[-last:] if last else range(len(statuses))
        return [statuses[index].getPath().toString() for index in indexes]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def move_to(self, target: "Location") -> bool:
        """Rename this file unless the target already exists, and return whether the rename succeeded."""
        self._fs.mkdirs(target._path.getParent())
        return not target.exists() and self._fs.rename(self._path, target._path)


class TemporaryFolder(Location):
    """A uniquely named folder created under `parent` and deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
