"""Publish a stored table as a folder of plain Parquet files for external tools."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from rxtrends.sources.files import FileSystem, base_name, escape_glob_path
from rxtrends.sources.table import Table

_FILE_PREFIX = "rxtrends-"


class Publication:
    """A Parquet snapshot of ``table`` in ``folder``, with all columns and each row exactly once.

    Files from earlier snapshots are moved to ``<folder>.superseded``. Unrelated files in the
    folder are left in place.
    """

    def __init__(self, table: Table, folder: str) -> None:
        self._table = table
        self._folder = folder.rstrip("/")
        self._retired = f"{self._folder}.superseded"
        self._files = FileSystem(table.spark, folder)

    def publish(self) -> None:
        """Replace the published snapshot with the table's current rows.

        All new files are staged before any is moved, and a failed move rolls back the earlier ones.
        A reader can see a partial snapshot only by listing the folder during the renames.
        """
        df = self._table.read()
        with self._files.work_folder(self._folder) as staging, ExitStack() as rollback:
            df.write.parquet(f"{staging}/parts")
            moves = {
                path: f"{self._retired}/{base_name(path)}"
                for path in self._own(self._folder)
            }
            if moves:
                self._files.make_folder(self._retired)
            for part_file in self._files.children(f"{staging}/parts"):
                moves[part_file] = (
                    f"{self._folder}/{self._files.new_name(_FILE_PREFIX, '.parquet')}"
                )
            for source, target in moves.items():
                self._files.move(source, target)
                rollback.callback(self._files.move, target, source)
            rollback.pop_all()

    def read(self) -> DataFrame:
        """Read the folder as plain Parquet, as an external tool would."""
        return self._table.spark.read.parquet(escape_glob_path(self._folder))

    def superseded(self) -> list[str]:
        """List the files from earlier snapshots."""
        return self._own(self._retired)

    def expire(self) -> list[str]:
        """Delete the superseded files published by this instance and return their paths."""
        return self._files.remove_own(self.superseded())

    def _own(self, folder: str) -> list[str]:
        return [
            p
            for p in self._files.children(folder)
            if base_name(p).startswith(_FILE_PREFIX)
        ]
