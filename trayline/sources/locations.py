"""Path utilities for Hadoop-compatible file systems."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration, consistent with Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._new_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return sorted names matching a glob pattern, or ``[]`` if this directory is missing."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        """Read a small file fully into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file fully into memory."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(text.encode())

    def move_to(self, path: str) -> None:
        """Move a completed file or directory with a single rename, failing if ``path`` exists."""
        target = self._new_path(str(path))
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise FileExistsError(f"{path} was created by another run")

    def remove(self) -> None:
        """Recursively delete this path. Intended for the current run's intermediate results."""
        self._files.delete(self._path, True)


def require_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if ``output`` equals, contains or is nested under any input path."""
    target = f"{HadoopPath(spark, output)}/"
    for path in inputs:
        source = f"{HadoopPath(spark, path)}/"
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"The output {output} overlaps the input {path}")
