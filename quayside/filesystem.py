"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark matches the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopPath:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._spark = spark
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Check whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Check whether this path is an existing regular file."""
        return self._system.isFile(self._path)

    def copy_to(self, target: HadoopPath) -> None:
        """Copy this file to ``target``, which must not already exist."""
        copy_args = self._system, self._path, target._system, target._path
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(*copy_args, False, False, self._system.getConf())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def child_names(self, prefix: str = "") -> list[str]:
        """List the entry names that start with ``prefix``; empty if the directory doesn't exist."""
        pattern = self._make_path(
            f"{escape_glob(self.qualified())}/{escape_glob(prefix)}*"
        )
        return [
            status.getPath().getName()
            for status in self._system.globStatus(pattern) or []
        ]

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def delete(self) -> None:
        """Delete this directory recursively. Only use on a directory the caller just created."""
        self._system.delete(self._path, True)
