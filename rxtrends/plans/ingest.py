"""Ingest CSV extracts from the landing directory into the monthly table."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rxtrends.functions.months import in_months, month_range
from rxtrends.operators.rollup import (
    ROLLUP_KEYS,
    COLUMN_RENAMES,
    is_included_practice,
    measure_sums,
    with_hierarchy,
)
from rxtrends.plans.warehouse import Warehouse
from rxtrends.session import checkpointed, create_local_dataframe
from rxtrends.sources.landing import (
    Extract,
    find_deliveries,
    inspect_headers,
    read_lines,
)

log = logging.getLogger(__name__)

# The earliest month with a published extract.
FIRST_MONTH = date(2014, 1, 1)

# Maximum input bytes per batch. A month that exceeds the limit gets its own batch.
LOAD_BYTES = 1 << 40


@dataclass
class LoadReport:
    """Load status of each requested month. ``failed`` maps months to failure reasons."""

    loaded: list[date] = field(default_factory=list)
    skipped: list[date] = field(default_factory=list)
    failed: dict[date, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{len(self.loaded)} loaded, {len(self.skipped)} skipped, {len(self.failed)} failed"

    def fail(self, month: date, reason: str) -> None:
        log.error("%s was not loaded: %s", f"{month:%Y-%m}", reason)
        self.failed[month] = reason

    def statuses(self) -> dict[date, str]:
        """Return ``loaded``, ``skipped`` or ``failed`` for each month, in date order."""
        by_status = {
            "loaded": self.loaded,
            "skipped": self.skipped,
            "failed": self.failed,
        }
        return dict(
            sorted(
                (month, status)
                for status, months in by_status.items()
                for month in months
            )
        )


def store_extracts(warehouse: Warehouse, extracts: Sequence[Extract]) -> None:
    """Aggregate extracts, one per month, into the monthly table and quarantine invalid lines.

    Small months are batched to keep the cluster utilized. A long backfill commits each batch
    separately, so a restart does not reprocess completed months.
    """
    for batch in _batch_extracts(extracts):
        _store_batch(warehouse, batch)


def _batch_extracts(extracts: Sequence[Extract]) -> Iterator[list[Extract]]:
    batch = []
    for extract in extracts:
        if batch and sum(batched.size for batched in batch) + extract.size > LOAD_BYTES:
            yield batch
            batch = []
        batch.append(extract)
    if batch:
        yield batch


def _store_batch(warehouse: Warehouse, extracts: Sequence[Extract]) -> None:
    """Write the quarantine and monthly tables from a single scan of the files.

    One aggregation groups valid lines by drug and invalid lines by their raw text. The quarantine
    is written first, so a month is never marked as loaded before its invalid lines are recorded.
    """
    is_invalid = col("reason").isNotNull()
    aggregated_df = checkpointed(
        read_lines(warehouse.spark, extracts)
        .where(is_invalid | is_included_practice())
        .withColumnsRenamed(COLUMN_RENAMES)
        .withColumns({name: when(is_invalid, col(name)) for name in ("path", "line")})
        .groupBy(*ROLLUP_KEYS, "path", "line", "reason")
        .agg(*measure_sums(), count("*").alias("copies"))
    )
    months = [extract.month for extract in extracts]
    _write_quarantine(warehouse, aggregated_df.where(is_invalid), months)
    warehouse.monthly.replace(with_hierarchy(aggregated_df.where(~is_invalid)), months)


def _write_quarantine(
    warehouse: Warehouse, invalid_df: DataFrame, months: Sequence[date]
) -> None:
    """Overwrite the quarantined lines for ``months``, excluding each file's initial header."""
    header_count = (col("reason") == "repeated_header").cast("long")
    quarantined_df = (
        invalid_df.withColumns(
            {"copies": col("copies") - header_count, "year": F.year("month")}
        )
        .where(col("copies") > 0)
        .to(warehouse.quarantine.schema)
    )
    years = {month.year for month in months}
    other_months_df = warehouse.quarantine.read(years).where(~in_months(months))
    warehouse.quarantine.replace(other_months_df.unionByName(quarantined_df), years)


def backfill(
    warehouse: Warehouse,
    landing: str,
    first: date = FIRST_MONTH,
    last: date | None = None,
    reload: bool = False,
) -> LoadReport:
    """Load the missing months from ``first`` to ``last``, or all of them if ``reload`` is set.

    ``last`` defaults to the latest month in ``landing``. Only files for the months being loaded
    are opened. Each month needs exactly one extract with all required columns; otherwise it is
    reported as failed and stays pending, without blocking the other months.
    """
    if last is None:
        last = max(
            [
                first,
                *(
                    delivery.month
                    for delivery in find_deliveries(warehouse.spark, landing)
                ),
            ]
        )
    requested = month_range(first, last)
    stored = {} if reload else warehouse.monthly.revisions()
    report = LoadReport(skipped=[month for month in requested if month in stored])
    pending = [month for month in requested if month not in stored]
    valid_extracts = (
        _select_valid_extracts(warehouse.spark, landing, pending, report)
        if pending
        else []
    )
    store_extracts(warehouse, valid_extracts)
    report.loaded = [extract.month for extract in valid_extracts]
    return report


def _select_valid_extracts(
    spark: SparkSession, landing: str, months: Sequence[date], report: LoadReport
) -> list[Extract]:
    """Return one extract per month, failing months with none, several or missing columns."""
    deliveries = find_deliveries(spark, landing, months)
    candidates = []
    for month in months:
        month_deliveries = [
            delivery for delivery in deliveries if delivery.month == month
        ]
        if len(month_deliveries) == 1:
            candidates += month_deliveries
        else:
            paths = ", ".join(delivery.path for delivery in month_deliveries)
            report.fail(month, f"expected one extract, found {paths or 'none'}")

    valid_extracts = []
    for extract in inspect_headers(spark, candidates):
        if extract.missing_columns:
            report.fail(
                extract.month, f"{extract.path} lacks {extract.missing_columns}"
            )
        else:
            valid_extracts.append(extract)
    return valid_extracts


def ingest_month(
    warehouse: Warehouse, landing: str, year: int, month: int, reload: bool = False
) -> LoadReport:
    """Load a single month, skipping it if already stored unless ``reload`` is set."""
    month_start = date(year, month, 1)
    return backfill(warehouse, landing, month_start, month_start, reload)


def describe_load(warehouse: Warehouse, report: LoadReport) -> DataFrame:
    """Return each month's load ``status`` with its stored issue number, row count and items."""
    revisions = warehouse.monthly.revisions()
    statuses = report.statuses()
    status_df = create_local_dataframe(
        warehouse.spark,
        [(month, status, revisions.get(month)) for month, status in statuses.items()],
        "month date, status string, issue_no int",
    )
    totals_df = (
        warehouse.monthly.read(statuses)
        .groupBy("month")
        .agg(count("*").alias("stored_rows"), F.sum("items").alias("items"))
    )
    return status_df.join(totals_df, "month", "left").fillna(
        0, ["stored_rows", "items"]
    )
