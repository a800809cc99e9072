"""Directory and small text file helpers for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        dir_path = self._hadoop_path(self.path)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        )

    def has_file(self, name: str) -> bool:
        """Return whether the directory contains a regular file with this name."""
        return self._files.isFile(self._hadoop_path(self.path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry within the directory, failing if the target already exists."""
        source, target = (
            self._hadoop_path(self.path, entry) for entry in (name, new_name)
        )
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"Another writer has created {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._hadoop_path(self.path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
