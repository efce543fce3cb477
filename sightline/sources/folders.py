"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def fits_file_limits(df: DataFrame, max_bytes: int, max_files: int = 64) -> bool:
    """Return whether ``df`` has 1 to ``max_files`` input files totalling at most ``max_bytes``."""
    files = df.inputFiles()
    if not 0 < len(files) <= max_files:
        return False
    path_parts = (unquote(uri).rpartition("/") for uri in files)
    sizes = (
        Folder(df.sparkSession, folder).size_of(name) for folder, _, name in path_parts
    )
    return sum(sizes) <= max_bytes


def check_paths_unused(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if Folder(spark, path).has(""):
            raise FileExistsError(f"{path} already exists")


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        folder = self._to_path(self.path)
        if not self._fs.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(folder)
        )

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return a file's size in bytes."""
        return self._fs.getFileStatus(self._entry(name)).getLen()

    def uri_of(self, name: str) -> str:
        """Return an entry's fully qualified URI."""
        return self._fs.makeQualified(self._entry(name)).toUri().toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._to_path(self.path))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``publish``."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically via a rename. Fail if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry to a folder on the same file system. Fail if the destination exists."""
        if target.has(new_name):
            raise FileExistsError(f"{target.path}/{new_name}")
        if not self._fs.rename(self._entry(name), target._entry(new_name)):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}/{new_name}")

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Return a handle to a uniquely named subfolder without creating it."""
        name = f"{prefix}-{uuid4().hex}"
        return ManagedFolder(name, f"{self.path}/{name}", self._fs, self._entry(name))

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")


class ManagedFolder:
    """A uniquely named folder owned by this run. Only managed folders support deletion."""

    def __init__(self, name: str, path: str, file_system, hadoop_path):
        self.name = name
        self.path = path
        self._fs = file_system
        self._location = hadoop_path

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
