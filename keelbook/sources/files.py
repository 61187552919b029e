"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A snapshot of a file's metadata. Snapshots from before and after a rewrite are unequal."""

    path: str
    size: int
    modified: int


class FileSystemClient:
    """Wrapper around the Hadoop file system for `location`, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def data_files(self, path: str) -> list[DataFile]:
        """Recursively list the files at or under `path`, skipping those Spark treats as hidden."""
        files = []
        for status in self._system.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                files += self.data_files(entry_path)
            else:
                files.append(
                    DataFile(entry_path, status.getLen(), status.getModificationTime())
                )
        return files

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory created by this run."""
        self._system.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        """Mark a directory just created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path(directory))
