"""Basic file operations on any filesystem available through the session's Hadoop configuration."""

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._storage = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._storage.exists(self._handle)

    def is_file(self) -> bool:
        return self._storage.isFile(self._handle)

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._storage.makeQualified(self._handle).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._storage.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        entries = self._storage.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def each_name(self) -> Iterator[str]:
        """Yield the names of the directory's entries from the filesystem's paginated listing."""
        entries = self._storage.listStatusIterator(self._handle)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def read_text(self) -> str:
        stream = self._storage.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create the file atomically. If it exists, leave it unchanged and raise ``FileExistsError``.

        Exactly one concurrent writer succeeds, provided the filesystem can link or rename without
        overwriting. Locally mounted filesystems and HDFS support this.
        """
        temp_file = OwnedPath(self.spark, f"{self.path}.draft-")
        stream = self._storage.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._storage.getUri().getScheme() == "file":
                os.link(
                    *(
                        self._storage.makeQualified(file._handle).toUri().getPath()
                        for file in (temp_file, self)
                    )
                )
            elif self.exists() or not self._storage.rename(
                temp_file._handle, self._handle
            ):
                raise (FileExistsError if self.exists() else OSError)(
                    f"Cannot create {self.path}"
                )
        finally:
            temp_file.remove()


class OwnedPath(Location):
    """A path with a unique suffix, owned by the current run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, start: str):
        super().__init__(spark, f"{start}{uuid.uuid4().hex[-12:]}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def remove(self) -> None:
        self._storage.delete(self._handle, True)


class TemporaryFolder(OwnedPath):
    """An empty temporary directory created under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/postlens-{uuid.uuid4().hex}")
        self._storage.mkdirs(self._handle)

    def remove_at_exit(self) -> None:
        self._storage.deleteOnExit(self._handle)
