"""Directory utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def validate_folder_name(name: str) -> str:
    """Validate a name like `table` or `table/column=value` to prevent path traversal on write."""
    if not re.fullmatch(r"[A-Za-z]\w*(/\w+=[\w-]+)*", name):
        raise ValueError(f"Not a plain table or partition name: {name!r}")
    return name


class Folder:
    """A folder accessed through the session's Hadoop configuration. `folder / name` returns a child folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def hadoop(self):
        """Return the Hadoop `FileSystem` and `Path` for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified, URL-encoded URI, in the format Spark uses for input file paths."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def modified_at(self) -> int:
        fs, path = self.hadoop()
        return fs.getFileStatus(path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        fs, path = self.hadoop()
        children = fs.listStatus(path) if fs.exists(path) else []
        return sorted(child.getPath().getName() for child in children)

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of children named `column=value`."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def create(self) -> Folder:
        fs, path = self.hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"Could not create {self.path}")
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder, failing if it already exists."""
        fs, path = (self / name).hadoop()
        fs.create(path, False).close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not already exist."""
        (fs, path), (_, target_path) = self.hadoop(), target.hadoop()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete the folder. Use only for folders created by the current run."""
        fs, path = self.hadoop()
        fs.delete(path, True)
