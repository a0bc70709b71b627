"""Lightweight operations on any file system configured for Spark: local, HDFS or object storage.

PySpark has no public API for these, so this is the only module that calls Hadoop directly. It
handles paths, header lines and short records only; data always goes through Spark.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# Opening a file on remote storage is I/O-bound, so files are opened concurrently.
_READER_THREADS = 8


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def escape_glob_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own_names: set[str] = set()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, class_name)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, directory: str, depth: int = 1) -> list[str]:
        """List the sorted paths ``depth`` levels below ``directory``; empty if it does not exist.

        Like Spark, this skips names that start with ``_`` or ``.``.
        """
        return [
            status.getPath().toString() for status in self._listing(directory, depth)
        ]

    def last_child(self, directory: str) -> str | None:
        """Return the last of :meth:`children`, if any, without fetching the others from the JVM."""
        statuses = self._listing(directory, 1)
        return statuses[-1].getPath().toString() if len(statuses) else None

    def _listing(self, directory: str, depth: int) -> JavaArray:
        return self._fs.globStatus(
            self._path(escape_glob_path(directory) + "/[!_.]*" * depth)
        )

    def first_line(self, path: str) -> str:
        """Read only the first line of a UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            # Java's readLine returns one character per byte, so re-decode the line as UTF-8.
            return (
                (stream.readLine() or "")
                .encode("latin-1")
                .decode("utf-8-sig", "replace")
            )

    def first_lines(self, paths: list[str]) -> list[str]:
        """Read the :meth:`first_line` of each file concurrently."""
        with ThreadPoolExecutor(_READER_THREADS) as pool:
            return list(pool.map(self.first_line, paths))

    def write_line(self, path: str, line: str) -> None:
        """Write a single line to a new file. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(f"{line}\n".encode())

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Move a completed file to ``target`` in a single rename, overwriting any existing file."""
        if not self.exists(target):
            self.move(source, target)
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options").Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = self._java("org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._path(source), self._path(target), options)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def new_name(self, prefix: str, suffix: str = "") -> str:
        """Generate and register a unique name. :meth:`remove_own` only deletes registered names."""
        name = f"{prefix}{uuid.uuid4()}{suffix}"
        self._own_names.add(name)
        return name

    def remove_own(self, paths: Iterable[str]) -> list[str]:
        """Delete only the ``paths`` whose names this instance generated, and return them."""
        owned_paths = [path for path in paths if base_name(path) in self._own_names]
        return [path for path in owned_paths if self._fs.delete(self._path(path), True)]

    @contextmanager
    def work_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a hidden temporary directory under ``parent_dir`` and delete it on exit."""
        temp_dir = f"{parent_dir}/{self.new_name('_work-')}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove_own([temp_dir])
