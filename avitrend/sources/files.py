"""Small files and listings through Hadoop's file systems.

Paths may lie in any store that Spark reads and writes; errors surface.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """The file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def list(self, folder: str) -> dict[str, str]:
        """Name -> size and change time of what lies in ``folder``; empty if it does not exist."""
        place = self._path(folder)
        if not self._fs.exists(place):
            return {}
        return {s.getPath().getName(): f"{s.getLen()}:{s.getModificationTime()}" for s in self._fs.listStatus(place)}

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Write a new file; an existing one is an error."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def delete_at_exit(self, path: str) -> None:
        """Remove a folder that this run made when the session's process ends."""
        self._fs.deleteOnExit(self._path(path))
