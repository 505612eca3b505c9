"""File utilities for any storage that Spark can access, using Spark's own credentials."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(path)
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root_path).toString()

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the given path under it, exists."""
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._resolve(pattern)) or []
        return [
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._fs.create(self._resolve(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, destination: str) -> None:
        """Move a file or directory to a full path on the same file system. Never overwrites."""
        target = self._hadoop_path(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise OSError(f"could not move {self.path}/{name} to {destination}")

    def remove(self, name: str) -> None:
        """Recursively delete a path. Intended for paths created by the current run."""
        self._fs.delete(self._resolve(name), True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._fs.deleteOnExit(self._resolve(""))
