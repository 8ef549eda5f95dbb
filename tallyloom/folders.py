"""Path and directory utilities for any file system that Spark can read."""

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The URI of the path with mount points resolved. The path must exist."""
        return self._files.resolvePath(self._path).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its file system, which is safe to pass to other processes."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_file(self, name: str) -> bytes:
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Convert a `HadoopPath.uri` to an Arrow file system and path, for code that runs outside the JVM."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
