"""Watch the landing directory and ingest the first valid extract to arrive for each month."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, substring_index
from pyspark.sql.streaming import StreamingQuery

from rxtrends.functions.months import in_months
from rxtrends.plans.ingest import store_extracts
from rxtrends.plans.warehouse import Warehouse
from rxtrends.schemas import DATE, LONG, TEXT, build_schema
from rxtrends.session import create_local_dataframe
from rxtrends.sources.files import escape_glob_path
from rxtrends.sources.landing import (
    Extract,
    collect_deliveries,
    get_delivery_path,
    inspect_headers,
    list_landing,
    parse_extract_month,
)
from rxtrends.sources.table import Table
from rxtrends.streaming.runner import start

log = logging.getLogger(__name__)

# A delivery is keyed by path, modification time in milliseconds and size. ``verdict`` is the
# ingestion status (loaded, unusable or ignored), and ``reason`` explains the last two.
INGESTION_LOG_SCHEMA = build_schema(
    path=TEXT, modified=LONG, size=LONG, month=DATE, verdict=TEXT, reason=TEXT
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _classify_extract(
    extract: Extract | None, loaded_months: set[date], was_loaded: bool
) -> tuple[str, str | None]:
    if extract is None:
        return "unusable", "it is not named EPD_YYYYMM"
    if extract.month in loaded_months and was_loaded:
        return (
            "ignored",
            "it has changed or gained a part since its month was loaded from it",
        )
    if extract.missing_columns:
        return "unusable", f"it lacks {extract.missing_columns}"
    if extract.month in loaded_months:
        return "ignored", "its month is already loaded"
    return "loaded", None


class LandingWatcher:
    """Ingests new extracts into a warehouse's monthly table, loading each month once.

    Extracts must land atomically and are ordered by modification time. The stream contains only
    file paths; the contents are read with the same splittable scan as in a backfill.

    Spark's file source emits each path once. To detect a corrected file that reuses a path, every
    run and every micro-batch also checks for deliveries that have changed since they were logged.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        root = f"{warehouse.root}/deliveries"
        self._deliveries = Table(
            warehouse.spark, root, INGESTION_LOG_SCHEMA, layout="balanced"
        )

    def follow(
        self, landing_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that watches ``landing_dir``."""
        spark = self._warehouse.spark
        if self._deliveries.exists():
            self._load(landing_dir, create_local_dataframe(spark, [], "path string"))
        files_df = (
            spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", files_per_batch)
            # A copied file may keep a modification time far older than the newest one seen.
            .option("maxFileAge", "36500d")
            .load(escape_glob_path(landing_dir))
            .select("path")
        )
        return start(
            files_df, partial(self._load, landing_dir), self._deliveries.root, interval
        )

    def deliveries(self) -> DataFrame:
        """Return the ingestion log (:data:`INGESTION_LOG_SCHEMA`), one row per delivery version."""
        return self._deliveries.read()

    def _load(
        self, landing_dir: str, files_df: DataFrame, _batch_id: int | None = None
    ) -> None:
        """Log the status of each new delivery, then load the accepted ones.

        The log is written first so that a replayed batch finds its entries and finishes the load.
        """
        spark = self._warehouse.spark
        loaded_months = set(self._warehouse.monthly.revisions())
        pending = self._due(landing_dir, files_df, loaded_months)
        extracts = {
            extract.path: extract
            for extract in inspect_headers(spark, collect_deliveries(pending))
        }
        accepted, log_entries = [], []
        for row in pending:
            status, reason = _classify_extract(
                extracts.get(row.path), loaded_months, row.was_loaded
            )
            if reason:
                log.warning("%s is %s: %s", row.path, status, reason)
            else:
                accepted.append(extracts[row.path])
                loaded_months.add(parse_extract_month(row.path))
            if row.verdict is None:
                log_entries.append(
                    (
                        row.path,
                        row.modified,
                        row.size,
                        parse_extract_month(row.path),
                        status,
                        reason,
                    )
                )
        if log_entries:
            new_entries_df = create_local_dataframe(
                spark, log_entries, INGESTION_LOG_SCHEMA
            )
            self._deliveries.replace_all(self.deliveries().unionByName(new_entries_df))
        store_extracts(self._warehouse, accepted)

    def _due(
        self, landing_dir: str, files_df: DataFrame, loaded_months: Collection[date]
    ) -> list[Row]:
        """Return pending deliveries: incomplete loads first, then unlogged ones in arrival order.

        Unlogged deliveries are included if they contain a file in ``files_df``, have changed, or
        share a name with such a delivery. The listing is joined to the ingestion log in Spark, so
        only pending rows are collected to the driver.
        """
        log_df = self.deliveries()
        is_loaded = col("verdict") == "loaded"
        name = substring_index("path", "/", -1).alias("name")
        known_paths_df = files_df.select(
            get_delivery_path("path").alias("path")
        ).unionByName(log_df.select("path"))
        load_history_df = log_df.groupBy("path").agg(
            F.max(is_loaded).alias("was_loaded")
        )
        pending_df = (
            list_landing(self._warehouse.spark, landing_dir)
            .join(log_df, ["path", "modified", "size"], "left")
            .where(isnull("verdict") | (is_loaded & ~in_months(loaded_months)))
            .select("*", name)
            .join(known_paths_df.select(name), "name", "left_semi")
            .join(load_history_df, "path", "left")
        )
        return sorted(
            pending_df.collect(),
            key=lambda row: (row.verdict is None, row.modified, row.path),
        )
