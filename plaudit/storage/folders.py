"""Basic file operations for any Hadoop-compatible file system."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def has(self, name: str) -> bool:
        file_system, path = (self / name)._hadoop()
        return file_system.exists(path)

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        file_system, path = (self / name)._hadoop()
        file_system.createNewFile(path)

    def _hadoop(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ScratchFolder(Folder):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, (parent / f"plaudit-scratch-{uuid4().hex}").path)
        file_system, path = self._hadoop()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        file_system, path = self._hadoop()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
