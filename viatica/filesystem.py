"""Utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> list[str]:
    """Return the input files of ``df`` as Hadoop paths rather than the URLs that Spark reports."""
    return [unquote(url).replace(":///", ":/", 1) for url in df.inputFiles()]


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    def child(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def relative(self, uri: str) -> str:
        """Return the path of ``uri`` relative to this folder. This is the inverse of ``child``."""
        return str(PurePosixPath(uri).relative_to(self.uri))

    def _path(self, name: str):
        return self._new_path(self.child(name))

    def create(self) -> None:
        self._fs.mkdirs(self._path(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def is_folder(self, name: str = "") -> bool:
        return self._fs.isDirectory(self._path(name))

    def version(self, name: str = "") -> str:
        """Return a version string (size and modification time) that changes when the file is rewritten."""
        status = self._fs.getFileStatus(self._path(name))
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def names(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden entries of a subfolder, or an empty list if it does not exist."""
        if not self.is_folder(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith("."))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._fs.rename(temp_path, self._path(name)):
            return True
        self._fs.delete(temp_path, False)
        return False


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit, or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/viatica-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path(""))

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)
        self._fs.cancelDeleteOnExit(self._path(""))
