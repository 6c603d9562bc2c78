"""Directory and small-file operations on any file system accessible to the Spark session."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._text}/{name}")

    def is_on_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files_and_bytes(self) -> tuple[int, int]:
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def remove_folder(self) -> None:
        """Delete recursively. Use only on a directory that the caller named and wrote in this run."""
        self._fs.delete(self._path, True)

    def draft(self) -> "StoragePath":
        """Return a unique sibling staging path that is hidden from Spark and ``names``."""
        return (
            StoragePath(self._spark, posixpath.dirname(self._text))
            / f"_{uuid.uuid4().hex}"
        )

    def move_to(self, target: "StoragePath") -> None:
        """Rename this path, raising ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        staging_path = self.draft()
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.move_to(self)

    def as_stream_source(self) -> str:
        """Return a path for Spark's file stream source, which accepts only directories and globs."""
        if not self._fs.isFile(self._path):
            return self._text
        folder, name = posixpath.split(re.sub(r"([*?\[\]{}\\,])", r"\\\1", self._text))
        return posixpath.join(folder, f"{{{name}}}")
