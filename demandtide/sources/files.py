"""Access small metadata files through the session's Hadoop file systems."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Directories that this process created with Files.new_folder and is therefore allowed to delete.
_owned_dirs: set[str] = set()


class Files:
    """A wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """Return the absolute path including its scheme, as Spark lists it."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the qualified path as a percent-encoded URI for use with other libraries."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a text file. A missing file returns an empty string, the same as an interrupted write."""
        if not self.exists(path):
            return ""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_record(self, path: str) -> dict:
        """Read a JSON object from a file. Returns an empty dict if the file is missing or truncated."""
        try:
            return json.loads(self.read_text(path))
        except ValueError:
            return {}

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def copy(self, source: str, target: str) -> None:
        """Copy ``source`` to ``target``, overwriting any existing file."""
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        fs = self._system
        file_util.copy(
            fs, self._path(source), fs, self._path(target), False, self._conf
        )

    def new_folder(self, path: str) -> str:
        """Create a directory that :meth:`release` can later delete. The path must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        _owned_dirs.add(self.qualified(path))
        return path

    def release(self, path: str) -> bool:
        """Delete a directory only if this process created it with :meth:`new_folder`; return whether it was deleted."""
        qualified_path = self.qualified(path)
        if qualified_path not in _owned_dirs:
            return False
        _owned_dirs.remove(qualified_path)
        return self._system.delete(self._path(qualified_path), True)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging directory path and delete the directory on success.

        On failure the directory is retained, because a later run may need it for recovery.
        """
        staging_dir = f"{parent}/{uuid.uuid4().hex}"
        yield staging_dir
        self._system.delete(self._path(staging_dir), True)
