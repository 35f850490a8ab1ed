"""File operations missing from the DataFrame API, for any file system Spark can access."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path.rstrip("/")
        self._as_hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._as_hadoop_path(path).getFileSystem(hadoop_conf)

    @property
    def full_path(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._entry("")).toString()

    def has(self, name: str = "") -> bool:
        """Return whether the entry exists, or the directory itself if no name is given."""
        return self._files.exists(self._entry(name))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self._path)
        statuses = self._files.globStatus(
            self._as_hadoop_path(f"{escaped_path}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or []]

    def modified_at(self, name: str) -> int:
        """Return the entry's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._entry(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        stream = self._files.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_subfolder(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self._path}")

    def _entry(self, name: str):
        return self._as_hadoop_path(f"{self._path}/{name}")
