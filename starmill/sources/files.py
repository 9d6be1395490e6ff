"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    def absolute(self) -> Location:
        """Return the fully qualified location (scheme and absolute path), as required by the catalog."""
        file_system, path = self._resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def qualified_uri(self) -> str:
        """Return the encoded, fully qualified URI, for tools that do not use the session's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        file_system, path = self._resolve()
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def make_folder(self) -> Location:
        """Create this directory and any missing parents."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file. Fails if the file already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move to ``target`` with a single rename. Fails if the target already exists."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only kind of location the library ever deletes."""

    def __init__(self, parent: Location, label: str) -> None:
        super().__init__(parent.spark, (parent / unique_name(label)).uri)
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, usable as both a directory name and a SQL identifier."""
    return f"{label}_{uuid4().hex[:12]}"
