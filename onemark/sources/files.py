"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# By default, a file stream silently skips files over a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of `WriteOnceFolder.address`."""
    return unquote(uri).replace(":///", ":/", 1)


class WriteOnceFolder:
    """A folder of small, immutable files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The folder's fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """List file and subfolder names, non-recursively."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raise `OSError` if the target exists or the rename fails."""
        src = self._path_class(self._path, name)
        dst = self._path_class(self._path, new_name)
        if new_name in self or not self._files.rename(src, dst):
            raise OSError(f"cannot rename {name} to {new_name} in {self.address}")

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        tmp_path = self._path_class(self._path, f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(tmp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return name not in self and self._files.rename(
            tmp_path, self._path_class(self._path, name)
        )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subfolder and delete it when the context exits."""
        subfolder = self._path_class(self._path, f"temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(subfolder)
        try:
            yield subfolder.toString()
        finally:
            self._files.delete(subfolder, True)
