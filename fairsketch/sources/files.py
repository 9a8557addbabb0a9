"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

BLOCK_BYTES = 2**20


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the directory entries that start with ``prefix``."""
        entries = self._fs.listStatus(self._resolve("")) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file, writing to a temporary path first so that readers never see a partial file."""
        temp_path = self._resolve(f"{name}.partial")
        stream = self._fs.create(temp_path)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._resolve(name)):
            raise OSError(f"cannot create {name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def read_lines(self, name: str) -> Iterator[str]:
        """Yield the lines of a text file of any size, reading one block at a time."""
        stream = self._fs.open(self._resolve(name))
        remainder = b""
        try:
            while block := bytes(stream.readNBytes(BLOCK_BYTES)):
                *lines, remainder = (remainder + block).split(b"\n")
                yield from (line.decode("utf-8") for line in lines)
        finally:
            stream.close()
        if remainder:
            yield remainder.decode("utf-8")
