"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


class ManagedFolder:
    """A uniquely named folder owned by this process. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def hand_over(self, name: str, target: str) -> None:
        """Rename a subfolder to ``target``, which must be an unused path on the same file system."""
        fs, target_path = _resolve_hadoop_path(self._spark, target)
        if fs.exists(target_path) or not fs.rename(
            _resolve_hadoop_path(self._spark, f"{self.path}/{name}")[1], target_path
        ):
            raise OSError(f"could not rename {self.path}/{name} to {target}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def appearing_at_once(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging folder, and commit it on success by renaming it to ``parent/name``.

    The write is atomic as long as the file system supports atomic folder renames, which streaming
    checkpoints also require. An existing target is never overwritten.
    """
    fs, target_path = _resolve_hadoop_path(spark, f"{parent}/{name}")
    staging_folder = ManagedFolder(spark, parent, "_draft")
    try:
        yield staging_folder.path
        if fs.exists(target_path):
            raise FileExistsError(f"{parent}/{name} was written by another run")
        if not fs.rename(
            _resolve_hadoop_path(spark, staging_folder.path)[1], target_path
        ):
            raise OSError(f"could not rename {staging_folder.path} to {name}")
    except BaseException:
        staging_folder.remove()
        raise
