"""File operations for table metadata, on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. On other file systems, this lock at least
# prevents races between threads.
_PUBLISH_LOCK = threading.Lock()

# Folders this process has allocated for its own writes. No other folders are ever deleted.
_OWN_FOLDERS: set[str] = set()


class FileSystem:
    """Wrapper for the Hadoop file system containing ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified, URL-encoded path, as Spark reports it."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def file_count(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getFileCount()

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, staging_folder: str) -> bool:
        """Write ``text`` atomically via a staging file. Return False if ``path`` already exists."""
        staging_path = self._path(f"{staging_folder}/{uuid.uuid4().hex}")
        target_path = self._path(path)
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target_path.getParent()):
            self._fs.mkdirs(target_path.getParent())
        with _PUBLISH_LOCK:
            return not self._fs.exists(target_path) and self._fs.rename(
                staging_path, target_path
            )

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))

    def new_folder(self, prefix: str) -> str:
        """Return a unique path starting with ``prefix``, registered as owned by this process."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        _OWN_FOLDERS.add(folder)
        return folder

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder if this process allocated it, or its parent, via :meth:`new_folder`."""
        if _OWN_FOLDERS.isdisjoint([folder, folder.rpartition("/")[0]]):
            return False
        if not self._fs.delete(self._path(folder), True):
            raise OSError(f"could not remove {folder}")
        _OWN_FOLDERS.discard(folder)
        return True
