"""File system helpers for any Hadoop-compatible storage: HDFS, object stores or local disk."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from posixpath import dirname, join

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    rows: DataFrame, location: str, compression: str | None = None
) -> None:
    """Write a DataFrame as Parquet to a dedicated folder, which must be new or empty.

    The ``_SUCCESS`` marker is skipped because nothing reads the folder before this returns.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(location, mode="append", compression=compression)


class Folder:
    """A folder accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, *parts: str) -> str:
        """Return the full path of a file or subfolder, for Spark's readers and writers."""
        return join(self.location, *parts)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def entries(self, name: str) -> list[str]:
        """Return the sorted, non-hidden names in a subfolder, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._fs.create(self._resolve(name), False)) as stream:
            stream.write(content)

    def move(self, name: str, target: str) -> None:
        """Rename a file or folder, failing rather than overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self.make_folder(dirname(target))
        if not self._fs.rename(self._resolve(name), self._resolve(target)):
            raise OSError(f"could not move {self.path(name)} to {self.path(target)}")

    def make_temporary_folder(self, name: str) -> None:
        """Create a new subfolder that is deleted when the application exits."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        self.make_folder(name)
        self._fs.deleteOnExit(self._resolve(name))

    @contextmanager
    def passing_folder(self, name: str) -> Iterator[str]:
        """Yield the path of a new temporary subfolder, deleted when the ``with`` block exits."""
        self.make_temporary_folder(name)
        try:
            yield self.path(name)
        finally:
            self._fs.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
