"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a local or remote file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> bool:
        """Atomically create a file in this directory. Return False if it already exists."""
        temp_file = self / f"_{uuid4().hex}"
        target = self / name
        if target.exists():
            return False
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not target.exists() and self._files.rename(
            temp_file._handle, target._handle
        ):
            return True
        if not target.exists():
            raise OSError(f"cannot write {target.path}")
        return False

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return the location of a new, uniquely named subdirectory."""
        return OwnedFolder(self, f"{prefix}{uuid4().hex}")


class OwnedFolder(Location):
    """A directory created by this run. The library never deletes any other directory."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.name = name

    def hand_over(self, entry: str, target: OwnedFolder) -> None:
        """Move `entry`, if it exists, to `target`, another directory owned by this run."""
        if (self / entry).exists():
            self._files.mkdirs(target._handle.getParent())
            if not self._files.rename((self / entry)._handle, target._handle):
                raise OSError(f"cannot write {target.path}")

    def delete(self, entry: str = "") -> None:
        """Delete this whole directory, or one entry and any subdirectories it leaves empty."""
        self._files.delete((self / entry)._handle, True)
        parent = entry.rpartition("/")[0]
        if parent and not (self / parent).names():
            self.delete(parent)
