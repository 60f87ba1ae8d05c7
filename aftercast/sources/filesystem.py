"""Directory listings and marker files on any Hadoop file system available to the session."""

import re

from pyspark.sql import SparkSession


class HadoopPath:
    """A path or glob pattern, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def matches(self) -> list[str]:
        """Return the sorted full paths matching the glob, fetched from the JVM as one string rather than per path."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.globStatus(self._path)
        )
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        return (
            sorted(re.split(r",(?=[\w+.-]+:/)", joined_paths)) if joined_paths else []
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as file scans report it."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path is an existing regular file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def make_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename a file written by this job so that its extension matches its format."""
        target = self._as_path(
            self._path.getParent(),
            self._path.getName().removesuffix(old_suffix) + new_suffix,
        )
        if not self._system.rename(self._path, target):
            raise OSError(f"cannot rename {self.qualified()}")

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit, failing if the path already exists."""
        if self._system.exists(self._path):
            raise FileExistsError(self.qualified())
        self.make_folder()
        self._system.deleteOnExit(self._path)
