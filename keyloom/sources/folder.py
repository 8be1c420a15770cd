"""Lightweight file operations on the Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. All ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str = "") -> str:
        """Return the full path of a file or subfolder."""
        return f"{self.root}/{name}" if name else self.root

    def uri(self) -> str:
        """Return the folder's URI, including the scheme, for readers unaware of Spark's default file system."""
        return self._system.makeQualified(self._entry("")).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path for Spark's catalog, which resolves relative paths against another base."""
        return self._system.makeQualified(self._entry("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._entry(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the path is a regular file."""
        return self._system.getFileStatus(self._entry(name)).isFile()

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._entry(name))
        ]

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of a file, or of a folder and its contents."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def modified_at(self, name: str = "") -> int:
        """Return the last modification time in milliseconds since the Unix epoch."""
        return self._system.getFileStatus(self._entry(name)).getModificationTime()

    def make(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        if not self.exists(name):
            self._system.mkdirs(self._entry(name))

    def read_bytes(self, name: str = "") -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str = "") -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, overwriting it if it exists."""
        stream = self._system.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Returns False if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        created = not self.exists(name) and self._system.rename(
            self._entry(temp_name), self._entry(name)
        )
        if not created:
            self.remove(temp_name)
        return created

    def remove(self, name: str) -> None:
        """Recursively delete a path. Use only for paths the caller created in this run, under a name it generated."""
        if not name:
            raise ValueError("the folder itself is never removed")
        self._system.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
