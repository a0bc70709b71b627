"""Tests for the physical plans of the core queries, which determine their cost on large tables."""

import re

import pytest

from rxtrends.analytics import queries as analytics
from rxtrends.models import queries as models
from rxtrends.operators import queries as operators
from rxtrends.plans import queries as plans
from rxtrends.quality import queries as quality
from rxtrends.sources.landing import scan_extracts
from tests.support import extract_line, write_landing_extract, get_physical_plan


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled and untruncated plan output."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


def find_raw_scans(plan):
    return [
        line for line in plan.splitlines() if "FileScan" in line and "epd_raw" in line
    ]


def test_rollup_uses_partial_aggregation_before_single_shuffle(session, awkward_dir):
    plan = get_physical_plan(operators.monthly_drug_rollup(session, awkward_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_sum" in before_shuffle


def test_series_scan_prunes_columns_and_pushes_down_drug_filter(session, awkward_dir):
    (scan,) = find_raw_scans(
        get_physical_plan(operators.items_per_1000(session, awkward_dir))
    )
    assert "StringStartsWith(bnf_code,0501)" in scan
    assert (
        "struct<month:date,practice_code:string,bnf_code:string,items:bigint>" in scan
    )


def test_all_cohorts_share_one_scan_and_broadcast_population_join(session, awkward_dir):
    plan = get_physical_plan(operators.all_cohort_series(session, awkward_dir))
    (scan,) = find_raw_scans(plan)
    assert "StringStartsWith(bnf_code,05)" in scan
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1


@pytest.mark.parametrize(
    "query",
    [
        analytics.year_over_year_change,
        analytics.rolling_annual_rate,
        analytics.above_baseline_runs,
        analytics.season_peaks,
        analytics.seasonal_decomposition,
        analytics.seasonal_median_polish,
        analytics.description_history,
    ],
)
def test_per_drug_windows_share_one_shuffle_after_aggregation(
    session, awkward_dir, query
):
    plan = get_physical_plan(query(session, awkward_dir))
    assert len(find_raw_scans(plan)) == 1
    population_scan_count = plan.count("population_estimates.parquet")
    assert plan.count("Exchange hashpartitioning") == 2 + population_scan_count


def test_extract_lines_are_validated_and_parsed_once_without_python_udfs(
    session, landing
):
    write_landing_extract(landing, "EPD_201401", extract_line(1))
    plan = get_physical_plan(
        scan_extracts(session, landing).where("practice_code != 'P998'")
    )
    assert plan.count("regexp_replace") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_sql_reads_stored_tables_with_predicate_pushdown(session, awkward_dir):
    plan = get_physical_plan(plans.sql_over_views(session, awkward_dir))
    assert not find_raw_scans(plan) and "EqualTo(bnf_section_code,0501)" in plan


def test_level_shift_udf_is_vectorized_and_evaluated_once(session, awkward_dir):
    plan = get_physical_plan(models.level_shift_segments(session, awkward_dir))
    assert plan.count("find_starts") == 1 and "BatchEvalPython" not in plan


def test_row_hash_shuffle_uses_only_month_and_hash_columns(session, awkward_dir):
    plan = get_physical_plan(quality.extract_quality_profile(session, awkward_dir))
    (shuffle,) = [
        line for line in plan.splitlines() if "Exchange" in line and "hash_1" in line
    ]
    assert re.findall(r"(\w+)#", shuffle) == ["month", "hash_1", "hash_2"]
    assert "Join" not in plan
