"""File operations that Spark has no API for, using Hadoop's FileSystem so they work on any shared storage."""

import re
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileStore:
    """File listing, metadata and small text file I/O. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._system.makeQualified(self._path(root)).toString()

    def root_is_file(self) -> bool:
        return self._system.isFile(self._path(self.root))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._at(path))

    def names(self, pattern: str) -> list[str]:
        """Return the names of entries matching a glob pattern, sorted by path."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def modified_at(self, path: str) -> datetime:
        return datetime.fromtimestamp(
            self._system.getFileStatus(self._at(path)).getModificationTime() / 1000, UTC
        )

    def usage(self, folder: str) -> tuple[int, int]:
        """Return a folder's file count and total size in bytes."""
        summary = self._system.getContentSummary(self._at(folder))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        input_stream = self._system.open(self._at(path))
        try:
            return self._streams.toString(input_stream, "UTF-8")
        finally:
            input_stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        output_stream = self._system.create(self._at(path), False)
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()

    def rename(self, source: str, destination: str) -> None:
        """Rename a folder, raising ``FileExistsError`` if the destination exists."""
        renamed = not self.exists(destination) and self._system.rename(
            self._at(source), self._at(destination)
        )
        # If a concurrent writer creates the destination first, Hadoop moves the source folder inside it.
        if not renamed or self.exists(f"{destination}/{source.rpartition('/')[2]}"):
            error_type = FileExistsError if self.exists(destination) else OSError
            raise error_type(
                f"Could not rename {source} to {destination} in {self.root}"
            )

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only for folders the caller has just written."""
        if not self._system.delete(self._at(folder), True) and self.exists(folder):
            raise OSError(f"Could not remove {folder} in {self.root}")

    def _at(self, path: str):
        return self._path(f"{self.root}/{path}")

    def _glob(self, pattern: str):
        return (
            self._system.globStatus(self._path(f"{escape_glob(self.root)}/{pattern}"))
            or []
        )
