"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a path or glob pattern, recursively."""
    fs, pattern = _get_fs_and_path(spark, path)
    statuses = fs.globStatus(pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that does not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = qualify_path(
            spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        )
        self._spark = spark
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def add_folder(self, name: str) -> None:
        """Create a subdirectory if it does not already exist."""
        self._file_system.mkdirs(self._location.suffix(f"/{name}"))

    def hand_over(self, targets: Mapping[str, str]) -> None:
        """Move each listed subdirectory's data files to its target, rolling back on failure."""
        moved_files = []
        try:
            for subdir, target in targets.items():
                _, target_dir = _get_fs_and_path(self._spark, target)
                self._file_system.mkdirs(target_dir)
                for status in self._file_system.listStatus(
                    self._location.suffix(f"/{subdir}")
                ):
                    src = status.getPath()
                    if (name := src.getName()).startswith("part-"):
                        dst = target_dir.suffix(f"/{name}")
                        if not self._file_system.rename(src, dst):
                            raise OSError(f"cannot move {name} to {target}")
                        moved_files.append((src, dst))
        except BaseException:
            for src, dst in moved_files:
                self._file_system.rename(dst, src)
            raise

    def close(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._location, True)
