"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible storage."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def few_input_files(df: DataFrame, limit: int) -> list[str] | None:
    """Return the input file paths of ``df``, formatted as in a file listing, or None if there are over ``limit``."""
    files = df._jdf.inputFiles()
    return (
        [unquote(uri).replace(":///", ":/", 1) for uri in files]
        if len(files) <= limit
        else None
    )


class Folder:
    """A storage location given as a path or URI. This class only ever deletes folders that it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._storage = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._storage.exists(self._location)

    def is_folder(self) -> bool:
        return self._storage.isDirectory(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._location)
        )

    def any_child(self) -> "Folder | None":
        entries = self._storage.listStatus(self._location)
        return self.child(entries[0].getPath().getName()) if len(entries) else None

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._storage.create(self.child(name)._location).close()

    def write(self, name: str, content: bytes) -> str:
        """Create a file in the folder and return its fully qualified URI."""
        location = self._storage.makeQualified(self.child(name)._location)
        with closing(self._storage.create(location)) as stream:
            stream.write(content)
        return location.toString()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f".{name}-{uuid.uuid4().hex}"
        target = self.child(name)
        self.write(temp_name, content)
        if target.exists() or not self._storage.rename(
            self.child(temp_name)._location, target._location
        ):
            raise FileExistsError(f"another writer has published {target.path}")

    def tail(self, num_bytes: int | None = None) -> bytes:
        """Read the last ``num_bytes`` of the file at this location, or the whole file by default."""
        length = self._storage.getFileStatus(self._location).getLen()
        with closing(self._storage.open(self._location)) as stream:
            stream.seek(0 if num_bytes is None else max(length - num_bytes, 0))
            return bytes(stream.readAllBytes())

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self._new_child(prefix)
        self._storage.deleteOnExit(folder._location)
        return folder

    @contextmanager
    def working_child(self, prefix: str) -> Iterator["Folder"]:
        """Create a uniquely named folder that is deleted if the block succeeds and kept for recovery if it fails."""
        folder = self._new_child(prefix)
        yield folder
        self._storage.delete(folder._location, True)

    def _new_child(self, prefix: str) -> "Folder":
        folder = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._storage.mkdirs(folder._location)
        return folder
