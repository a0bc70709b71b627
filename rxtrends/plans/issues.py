"""Load typed rows into the monthly table when a month has multiple issues (revisions).

Each issue is a full snapshot of its month, so only one issue per month is stored. Issues are
selected before the practice filter: an issue whose rows are all filtered out still applies and
leaves its month empty. In this module, ``issues_df`` holds raw rows with an ``issue_no`` column.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxtrends.functions.months import in_months
from rxtrends.operators.cohorts import STANDARD_COHORTS, Cohort, get_unique_cohort_ids
from rxtrends.operators.merge import diff_series
from rxtrends.operators.rollup import monthly_rollup, prepare_prescribing_rows
from rxtrends.operators.series import cohort_series
from rxtrends.plans.ingest import LoadReport
from rxtrends.plans.warehouse import Warehouse
from rxtrends.session import checkpointed, create_local_dataframe


def get_first_issues(issues_df: DataFrame) -> dict[date, int]:
    """Return the lowest issue number for each month."""
    return dict(issues_df.groupBy("month").agg(F.min("issue_no")).collect())


def get_latest_issues(issues_df: DataFrame) -> dict[date, int]:
    """Return the highest issue number for each month, regardless of arrival order."""
    return dict(issues_df.groupBy("month").agg(F.max("issue_no")).collect())


def filter_issue_rows(issues_df: DataFrame, selected: Mapping[date, int]) -> DataFrame:
    """Filter to each month's ``selected`` issue, using a predicate that can be pushed down."""
    months_by_issue = defaultdict(list)
    for month, issue_no in sorted(selected.items()):
        months_by_issue[issue_no].append(month)
    predicates = (
        (col("issue_no") == n) & in_months(months)
        for n, months in months_by_issue.items()
    )
    return issues_df.where(reduce(or_, predicates, lit(False)))


def _store(
    warehouse: Warehouse,
    issues_df: DataFrame,
    incoming: Iterable[date],
    selected: Mapping[date, int],
) -> LoadReport:
    if selected:
        warehouse.monthly.replace(
            monthly_rollup(filter_issue_rows(issues_df, selected)), selected
        )
    return LoadReport(
        loaded=sorted(selected), skipped=sorted(set(incoming) - selected.keys())
    )


def load_pending(warehouse: Warehouse, issues_df: DataFrame) -> LoadReport:
    """Load each missing month from its lowest issue, leaving stored months unchanged."""
    incoming = get_first_issues(issues_df)
    stored = warehouse.monthly.revisions()
    pending = {
        month: issue_no for month, issue_no in incoming.items() if month not in stored
    }
    return _store(warehouse, issues_df, incoming, pending)


def reload_revised(warehouse: Warehouse, issues_df: DataFrame) -> LoadReport:
    """Upsert the months that are missing or have a higher issue number than the stored one."""
    incoming = get_latest_issues(issues_df)
    stored = warehouse.monthly.revisions()
    newer = {month: n for month, n in incoming.items() if n > stored.get(month, 0)}
    return _store(warehouse, issues_df, incoming, newer)


def read_monthly_with_issues(warehouse: Warehouse) -> DataFrame:
    """Read the monthly table with each row's source ``issue_no``."""
    monthly_df = warehouse.monthly.read()
    revisions = warehouse.monthly.revisions().items()
    revisions_df = create_local_dataframe(
        warehouse.spark, revisions, "month date, issue_no int"
    )
    return monthly_df.join(revisions_df, "month").select(
        *monthly_df.columns, "issue_no"
    )


def merge_reissued_series(
    warehouse: Warehouse,
    reissues_df: DataFrame,
    population_df: DataFrame,
    cohorts: Sequence[Cohort] = STANDARD_COHORTS,
) -> DataFrame:
    """Recompute only the reissued months and merge them into the stored series.

    ``reissues_df`` must include the highest issue so far for each month it covers. Returns every
    existing and new series row with its merge ``action``.
    """
    cohort_ids = get_unique_cohort_ids(cohorts)
    latest_issues = get_latest_issues(reissues_df)
    restated_df = cohort_series(
        prepare_prescribing_rows(filter_issue_rows(reissues_df, latest_issues)),
        population_df,
        cohorts,
    )
    stored_df = warehouse.series.read(cohort_ids)
    changes_df = checkpointed(
        diff_series(stored_df, restated_df, in_months(latest_issues, "date"))
    )
    warehouse.series.replace(changes_df.where(col("action") != "deleted"), cohort_ids)
    return changes_df
