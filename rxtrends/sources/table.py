"""Copy-on-write Parquet tables with atomic, manifest-based commits.

Overwriting in place would leave a table partially written after a failure, and could not
distinguish an empty partition from a missing one. Instead, each write goes to a new directory, and
a single-line JSON manifest maps each partition to its directory::

    <root>/data/write=<id>/month=2022-11-01/part-*.parquet
    <root>/published/00000007.json

Readers use the latest manifest version. Files are immutable and are deleted only on request, so a
job can read the table it is overwriting. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxtrends import schemas
from rxtrends.session import create_local_dataframe
from rxtrends.sources.files import FileSystem, base_name, escape_glob_path

PartitionValue = date | int | str

_PARTITION_PARSERS = {
    schemas.DATE: date.fromisoformat,
    schemas.INT: int,
    schemas.TEXT: str,
}


@dataclass(frozen=True)
class _Manifest:
    """A committed table snapshot. An empty partition has a revision but no directory."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    revisions: dict[str, int] = field(default_factory=dict)


@dataclass
class Table:
    """A versioned Parquet table.

    Attributes:
        partition_by: Date, integer or string partition column. Partitions can be overwritten
            individually.
        sort_by: Sort order within files, which enables row group skipping via Parquet statistics.
        layout: How rows are distributed across files. ``one`` writes one file per partition, for
            data bounded by the formulary size. ``balanced`` lets Spark split large partitions and
            coalesce small ones. ``as_held`` keeps the input partitioning to avoid a shuffle.
        required: If true, reading before the first write raises instead of returning no rows.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    layout: Literal["one", "balanced", "as_held"] = "one"
    required: bool = False

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._current().number > 0

    def revisions(self) -> dict[PartitionValue, int]:
        """Return the revision of every stored partition, including empty ones."""
        parse = _PARTITION_PARSERS[self.schema[self.partition_by].dataType]
        return {
            parse(key): revision for key, revision in self._current().revisions.items()
        }

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read all or selected partitions of the current snapshot, isolated from later writes."""
        manifest = self._current()
        if self.required and not manifest.number:
            raise FileNotFoundError(f"The table {self.root} has not been built yet")
        folders = manifest.folders
        keys = (
            folders.keys()
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        if not keys:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = [
            escape_glob_path(f"{self.root}/data/{folders[key]}") for key in sorted(keys)
        ]
        reader = self.spark.read.schema(
            schemas.build_schema(*self.schema, write=schemas.TEXT)
        )
        return (
            reader.option("basePath", f"{self.root}/data")
            .parquet(*paths)
            .to(self.schema)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue] | Mapping[PartitionValue, int],
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, leaving other partitions unchanged.

        A listed partition with no rows is stored as empty. Pass a mapping to set each partition's
        revision, which defaults to 1.
        """
        requested = (
            partitions
            if isinstance(partitions, Mapping)
            else dict.fromkeys(partitions, 1)
        )
        revisions = {
            str(partition): revision for partition, revision in requested.items()
        }
        written = self._write(df)
        if unexpected_partitions := sorted(written.keys() - revisions.keys()):
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {unexpected_partitions}"
            )
        previous = self._current()
        retained = {
            key: folder
            for key, folder in previous.folders.items()
            if key not in revisions
        }
        self._publish(
            _Manifest(
                previous.number + 1, retained | written, previous.revisions | revisions
            )
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. A failed write leaves the table unchanged."""
        written = self._write(df)
        self._publish(
            _Manifest(self._current().number + 1, written, dict.fromkeys(written, 1))
        )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, for retention cleanup."""
        referenced = {
            folder.partition("/")[0] for folder in self._current().folders.values()
        }
        all_folders = self._files.children(f"{self.root}/data")
        return [folder for folder in all_folders if base_name(folder) not in referenced]

    def expire(self) -> list[str]:
        """Delete unreferenced directories written by this instance and return their paths.

        This invalidates DataFrames that read from them. Directories from earlier runs or other
        writers are never deleted and remain in :meth:`unused_folders`.
        """
        return self._files.remove_own(self.unused_folders())

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return each non-empty partition's relative path."""
        partition_cols = [self.partition_by] if self.partition_by else []
        df = df.to(self.schema)
        if self.layout == "balanced":
            df = df.hint("rebalance", *partition_cols)
        elif self.layout == "one" and partition_cols:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        folder = self._files.new_name("write=")
        df.write.partitionBy(*partition_cols).parquet(f"{self.root}/data/{folder}")
        if not partition_cols:
            return {"": folder}
        partition_dirs = map(
            base_name, self._files.children(f"{self.root}/data/{folder}")
        )
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in partition_dirs
        }

    def _current(self) -> _Manifest:
        latest_path = self._files.last_child(f"{self.root}/published")
        return (
            _Manifest(**json.loads(self._files.first_line(latest_path)))
            if latest_path
            else _Manifest()
        )

    def _publish(self, manifest: _Manifest) -> None:
        temp_path = f"{self.root}/published/_draft-{uuid.uuid4().hex}"
        self._files.write_line(temp_path, json.dumps(asdict(manifest)))
        self._files.move(temp_path, f"{self.root}/published/{manifest.number:08d}.json")
