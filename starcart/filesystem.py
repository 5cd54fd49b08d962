"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Existence checks, listings, moves and small text file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _path(self) -> Any:
        return self._hadoop("Path")

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names in `directory` that match a glob pattern, or an empty list if it is missing."""
        fs, path = self._resolve(directory)
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path, self._hadoop("GlobFilter")(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def data_names(self, directory: str) -> list[str]:
        """Return the names in `directory`, excluding those Spark treats as hidden."""
        return self.names(directory, "[^_.]*")

    def make_folder(self, directory: str) -> None:
        fs, path = self._resolve(directory)
        fs.mkdirs(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory without overwriting. If `target` is an existing directory, merge into it."""
        fs, path = self._resolve(target)
        if fs.isDirectory(path):
            for name in self.data_names(source):
                self.move(f"{source}/{name}", f"{target}/{name}")
        elif fs.exists(path) or not (
            fs.mkdirs(path.getParent()) and fs.rename(self._path(source), path)
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def usage(self, directory: str) -> tuple[int, int]:
        """Return the file count and total bytes the file system reports for `directory`, or zeros if it is missing."""
        path = self._path(directory)
        fs = path.getFileSystem(self._configuration)
        if not fs.exists(path):
            return 0, 0
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, location: str) -> str | None:
        """Read a small text file, or return None if it is missing. Tolerates manually edited files."""
        fs, path = self._resolve(location)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Write a small text file to a temporary path and rename it, so readers never see a partial write."""
        fs, path = self._resolve(location)
        temp_path = self._path(path.getParent(), f".{path.getName()}.draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if path.toUri().getScheme() == "file":
            if not fs.rename(temp_path, path):
                raise OSError(f"Could not write {location}.")
            return
        # On non-local file systems, a plain rename does not overwrite an existing file.
        options = self._gateway.new_array(self._hadoop("Options$Rename"), 1)
        options[0] = self._hadoop("Options$Rename").OVERWRITE
        self._hadoop("FileContext").getFileContext(
            path.toUri(), self._configuration
        ).rename(temp_path, path, options)

    def _resolve(self, location: str) -> tuple[Any, Any]:
        """Return the file system and qualified path. Local paths use the raw file system to skip checksum files."""
        path = self._path(location)
        fs = path.getFileSystem(self._configuration)
        path = fs.makeQualified(path)
        return (
            fs.getRawFileSystem() if path.toUri().getScheme() == "file" else fs
        ), path

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")
