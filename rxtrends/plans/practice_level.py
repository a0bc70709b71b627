"""Store practice-level rows by month, for analyses that need a finer grain than the roll-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, spark_partition_id

from rxtrends.operators.rollup import practice_level
from rxtrends.plans.warehouse import Warehouse

# Shuffle only if a direct write would exceed this multiple of the baseline file count.
SCATTER_LIMIT = 2


def store_practice_level(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Overwrite only the practice-level partitions for the months in ``raw_df``.

    Extracts arrive monthly, so input partitions are usually clustered by month and can be written
    without a shuffle. A scan of the ``month`` column checks this. If they are not, the rows are
    rebalanced, which coalesces small months and splits skewed ones.
    """
    month_tasks_df = raw_df.select(
        "month", (spark_partition_id() + 1).alias("task")
    ).distinct()
    months, num_files, num_tasks = month_tasks_df.agg(
        collect_set("month"), count("*"), F.max("task")
    ).first()
    practice_df = practice_level(raw_df)
    if months and num_files > SCATTER_LIMIT * (num_tasks + len(months)):
        practice_df = practice_df.hint("rebalance", "month")
    warehouse.practice_level.replace(practice_df, months)
