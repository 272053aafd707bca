"""File utilities for any file system accessible through the session's Hadoop configuration."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(self._settings)
        self._qualified = self._fs.makeQualified(raw_path)
        self.path: str = self._qualified.toString()

    @property
    def plain_path(self) -> str:
        """The path without its URI scheme and authority."""
        return self._qualified.toUri().getPath().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = ".") -> list[str]:
        """List a subdirectory in sorted order, skipping hidden files like markers and checksums."""
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def head(self, name: str, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of a file, decompressing based on its extension."""
        path = self._at(name)
        codec = self._codecs.getCodec(path)
        stream = self._fs.open(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory; raise if the target already exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise OSError(f"{self / name} could not be moved to {new_name}")

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.pending")
        target = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self / name} was created by another writer")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory without creating it."""
        return OwnFolder(self, f"{prefix}-{uuid4().hex[:16]}")

    @cached_property
    def _codecs(self):
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self._settings)

    def _at(self, name: str):
        return self._hadoop_path(self / name)


class OwnFolder:
    """A uniquely named directory owned by this run. The package deletes no other directories."""

    def __init__(self, parent: Folder, name: str):
        self._parent = parent
        self.name = name
        self.path = parent / name

    def discard(self) -> None:
        self._parent._fs.delete(self._parent._at(self.name), True)

    def create_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._parent._fs.mkdirs(self._parent._at(self.name))
        self._parent._fs.deleteOnExit(self._parent._at(self.name))
