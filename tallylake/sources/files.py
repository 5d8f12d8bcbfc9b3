"""Access to small control files on any file system or object store that Spark can reach."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as Spark reports it."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this directory."""
        statuses = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        if not statuses:
            return []
        # Join the paths in the JVM, since fetching them individually takes several Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        depth = pattern.count("/") + 1
        scheme = listing.partition("/")[0]
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split(f",{scheme}/")
        )

    def read_json(self) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a JSON file, which must not exist yet."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self.path} was created by another writer")
