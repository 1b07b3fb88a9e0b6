"""Read and write small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._path = self._path_class(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        if not self._file_system.exists(self._path):
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith("."))

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._file_system.exists(self._path_class(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        with closing(
            self._file_system.open(self._path_class(self._path, name))
        ) as stream:
            return stream.readAllBytes().decode()

    def read_start(self, name: str, size: int) -> bytes:
        """Read a file's first ``size`` bytes, decompressing it if its extension matches a codec."""
        path = self._path_class(self._path, name)
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._file_system.getConf()
        ).getCodec(path)
        with closing(self._file_system.open(path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_bytes``."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_class(self._path, f".{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content)
        if self.holds(name) or not self._file_system.rename(
            temp_path, self._path_class(self._path, name)
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


def get_total_file_bytes(spark: SparkSession, uris: list[str]) -> int:
    """Sum the file sizes for URIs from ``DataFrame.inputFiles``, listing each parent folder once."""
    unique_uris, total_bytes = set(uris), 0
    for parent in {uri[: uri.rindex("/") + 1] for uri in unique_uris}:
        folder = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(parent))
        entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(
            folder
        )
        total_bytes += sum(
            entry.getLen()
            for entry in entries
            if entry.getPath().toUri().toString() in unique_uris
        )
    return total_bytes
