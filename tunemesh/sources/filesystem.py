"""Directory utilities built on Spark's Hadoop FileSystem client. Nothing in this module deletes data."""

import json
import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._client = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default file system if the path specifies none."""
        return self._client.makeQualified(self._as_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._client.exists(self._as_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        path = self._as_path(self.path)
        if not self._client.exists(path):
            return []
        # Join the paths in the JVM so that Py4J transfers a single string, however many batches the table has.
        entries = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._client.listStatus(path)
        )
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(entries).mkString("\0")
        )
        return [entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry]

    def adopt(self, source: str, name: str) -> None:
        """Commit a staged directory by renaming it to the child `name`, making all its files visible at once."""
        self._client.mkdirs(self._as_path(self.path))
        if self.has(name) or not self._client.rename(
            self._as_path(source), self._as_path(self.child(name))
        ):
            raise OSError(
                f"cannot commit {self.child(name)}; is another job writing there?"
            )

    def write_json(self, name: str, value: object) -> None:
        stream = self._client.create(self._as_path(self.child(name)), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self, name: str):
        stream = self._client.open(self._as_path(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))
