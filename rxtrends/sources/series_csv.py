"""Export and read cohort series as ``<folder>/<cohort id>.csv`` for spreadsheets and dashboards."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, regexp_replace, when

from rxtrends.operators.series import with_ordinal
from rxtrends.sources.files import FileSystem, escape_glob_path

# Header of every exported file. The unnamed first column is a zero-based row index.
HEADER = ",date,items,ItemsPer1000"

# Read items as decimals to accept counts such as 12.0 without losing precision.
_FILE_SCHEMA = "`` long, date date, items decimal(24, 5), ItemsPer1000 double"


def is_safe_filename(cohort_id: str) -> bool:
    """Return whether an ID is a safe file name: no paths, hidden files or special characters."""
    return re.fullmatch("[A-Za-z0-9][A-Za-z0-9._-]*", cohort_id) is not None


def export_path(folder: str, cohort_id: str) -> str:
    """Return a cohort's CSV path, rejecting IDs that could resolve outside ``folder``."""
    if not is_safe_filename(cohort_id):
        raise ValueError(f"Cohort id {cohort_id!r} cannot be used as a file name")
    return f"{folder}/{cohort_id}.csv"


def export_series(series_df: DataFrame, folder: str, cohort_ids: Sequence[str]) -> None:
    """Write one indexed CSV file, sorted by date, for each of ``cohort_ids``.

    Each file has one row per month, and cohorts are written in parallel. A file replaces the
    previous export only once it is complete. A cohort with no rows gets a header-only file.
    """
    target_paths = {
        cohort_id: export_path(folder, cohort_id) for cohort_id in cohort_ids
    }
    spark = series_df.sparkSession
    partitioned_df = series_df.repartition(
        spark.sparkContext.defaultParallelism, "cohort"
    )
    indexed_df = with_ordinal(partitioned_df).sortWithinPartitions("cohort", "date")
    fs = FileSystem(spark, folder)
    with fs.work_folder(folder) as staging_dir:
        writer = indexed_df.toDF("cohort", *HEADER.split(",")).write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("cohort").csv(
            f"{staging_dir}/parts", header=True, emptyValue=""
        )
        part_files = {
            path.split("/")[-2]: path
            for path in fs.children(f"{staging_dir}/parts", depth=2)
        }
        for cohort_id, target_path in target_paths.items():
            part_file = part_files.get(f"cohort={cohort_id}")
            if part_file is None:
                part_file = export_path(staging_dir, cohort_id)
                fs.write_line(part_file, HEADER)
            fs.publish(part_file, target_path)


def read_series(
    spark: SparkSession, folder: str, cohort_ids: Sequence[str]
) -> DataFrame:
    """``(cohort, idx, date, items, items_per_1000)`` from exported files. A bad line fails."""
    paths = [
        escape_glob_path(export_path(folder, cohort_id)) for cohort_id in cohort_ids
    ]
    items = col("items")
    error_message = format_string("%s is not a whole number of items", items)
    item_count = when(items % 1 != 0, raise_error(error_message)).otherwise(
        items.cast("long")
    )
    return spark.read.csv(
        paths, schema=_FILE_SCHEMA, header=True, mode="FAILFAST"
    ).select(
        regexp_replace("_metadata.file_name", r"\.csv\z", "").alias("cohort"),
        col("``").alias("idx"),
        "date",
        item_count.alias("items"),
        col("ItemsPer1000").alias("items_per_1000"),
    )
