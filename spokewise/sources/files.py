"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the path as an absolute, percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count the files under the folder recursively."""
        return self._system.getContentSummary(self._path).getFileCount()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def rename(self, target: "Location") -> None:
        """Rename the file or folder to ``target``."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri()} to {target.uri()}")

    def make_folder(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path)

    def touch(self) -> bool:
        """Create an empty file and any parent folders. Return False if the file already exists."""
        return self._system.createNewFile(self._path)
