"""Edge cases for the rollup, population join, cohorts and seasonal layouts."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from rxtrends import schemas
from rxtrends.dataset import Dataset
from rxtrends.functions.bnf import is_antibacterial, is_liquid
from rxtrends.functions.text import ascii_upper
from rxtrends.operators import cohorts, population, rollup, seasonal, series
from rxtrends.operators.cohorts import (
    AMOXICILLIN,
    ANTIBACTERIALS,
    STANDARD_COHORTS,
    Cohort,
)
from rxtrends.operators.merge import upsert
from rxtrends.session import create_local_dataframe
from tests.support import (
    make_prescribing_df,
    month,
    make_population_df,
    make_raw_df,
    raw_row,
    collect_sorted_tuples,
)

LIQUID_FORM_CASES = {
    "x oral suspension": True,
    "x Oral Suspension": False,
    "x susp sf": True,
    "x susp": False,
    "hydropx cream": True,
    "x solution for injection": True,
    "x 10ml": True,
    "x 5 ml": True,
    "x 5ml": False,
    "x 2.5ml": False,
    "x 125mg/5ml syrup": False,
    "x tablets for solution": False,
    "x cap 10ml": False,
    "x capsule solution": False,
    "capsule x solution": True,
    "x Tablet 10ml": True,
    None: None,
}


def make_series_df(spark, *points):
    rows = [
        (cohort, month(year_month), items, float(items))
        for cohort, year_month, items in points
    ]
    return create_local_dataframe(spark, rows, schemas.SERIES)


def test_excludes_only_null_practice_codes_and_998_suffix(spark):
    codes = ["Y00998", "Y99801", "Y00998 ", "", None]
    filtered_df = rollup.exclude_practices(
        make_raw_df(spark, [raw_row(practice_code=c) for c in codes])
    )
    assert collect_sorted_tuples(filtered_df, "practice_code") == [
        ("",),
        ("Y00998 ",),
        ("Y99801",),
    ]


def test_short_bnf_code_is_unchanged_at_deeper_hierarchy_levels(spark):
    df = make_prescribing_df(spark, [raw_row(bnf_code="050"), raw_row(bnf_code=None)])
    levels = collect_sorted_tuples(
        df, "bnf_chapter_code", "bnf_section_code", "bnf_subsection_code"
    )
    assert levels == [("05", "050", "050"), (None, None, None)]


def test_rollup_sums_duplicates_groups_by_description_and_keeps_null_sums(spark):
    rows = [
        raw_row(nic="0.00001"),
        raw_row(nic="0.00001"),
        raw_row(bnf_description="B", nic=None),
    ]
    result = rollup.monthly_rollup(make_raw_df(spark, rows))
    assert result.schema.simpleString() == schemas.MONTHLY.simpleString()
    assert collect_sorted_tuples(result, "items", "net_cost") == [
        (1, None),
        (2, Decimal("0.00002")),
    ]


def test_ascii_upper_changes_only_ascii_letters(spark):
    expected = {"05b0 x": "05B0 X", "aıßé": "Aıßé", "": "", None: None}
    text_df = create_local_dataframe(
        spark, [[text] for text in expected], "text string"
    )
    assert dict(text_df.select("text", ascii_upper("text")).collect()) == expected


def test_liquid_filter(spark):
    names_df = create_local_dataframe(
        spark, [[name] for name in LIQUID_FORM_CASES], "bnf_name string"
    )
    assert dict(names_df.select("bnf_name", is_liquid()).collect()) == LIQUID_FORM_CASES


def test_rate_multiplies_before_dividing_and_drops_years_without_population(spark):
    rows = [raw_row("2014-01", items=7), raw_row("2015-01"), raw_row("2016-01")]
    population_df = make_population_df(spark, {2014: 54_000_003, 2016: 0})
    result = series.single_cohort_series(
        make_prescribing_df(spark, rows), population_df, ANTIBACTERIALS
    )
    assert result.collect() == [
        (month("2014-01"), 7, 7000 / 54_000_003),
        (month("2016-01"), 1, None),
    ]


def test_rates_keep_full_precision_at_national_scale(spark):
    rows = [raw_row("2014-01", items=3515462), raw_row("2022-12", items=4332791)]
    population_df = population.extend_population(
        make_population_df(spark, {2014: 54316600})
    )
    result = series.single_cohort_series(
        make_prescribing_df(spark, rows), population_df, ANTIBACTERIALS
    )
    assert collect_sorted_tuples(result, "items_per_1000") == [
        (64.72168729265087,),
        (76.61857518367152,),
    ]


def test_extend_population_appends_assumed_years_and_rejects_duplicates(spark):
    extended_df = population.extend_population(make_population_df(spark, {2021: 5}))
    assert collect_sorted_tuples(extended_df) == [
        (2021, 5),
        (2022, 56550138),
        (2023, 56550138),
    ]
    with pytest.raises(PySparkException, match="2022 is given more than once"):
        population.extend_population(make_population_df(spark, {2022: 5})).collect()


def test_standard_cohorts_have_expected_ids_titles_and_urls():
    cohorts_by_id = {cohort.id: cohort for cohort in STANDARD_COHORTS}
    assert len(cohorts_by_id) == 16
    assert cohorts_by_id["lqd_exsa_spending-050101"].title == (
        "5.1.1: Penicillins (Excl Strep A: Phenoxymethylpenicillin, Clarithromycin, Erythromycin)"
        " Only liquid."
    )
    assert AMOXICILLIN.url.endswith("/chemical/0501013B0/")
    assert sum(bool(cohort.url) for cohort in STANDARD_COHORTS) == 5


def test_rejects_invalid_cohort_prefix_and_duplicate_ids():
    with pytest.raises(ValueError, match="digits and capitals"):
        Cohort("x", "x", prefix="05'")
    with pytest.raises(ValueError, match="repeat"):
        cohorts.get_unique_cohort_ids([AMOXICILLIN, AMOXICILLIN])


def test_single_pass_series_match_per_cohort_queries(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    selected_cohorts = [*STANDARD_COHORTS, Cohort("it's all", "All drugs")]
    single_pass_rows = collect_sorted_tuples(
        series.series_from_facts(dataset.facts(), selected_cohorts)
    )
    per_cohort_rows = [
        (cohort.id, *point)
        for cohort in sorted(selected_cohorts, key=lambda cohort: cohort.id)
        for point in series.single_cohort_series(
            dataset.rows(), dataset.population(), cohort
        ).collect()
    ]
    assert single_pass_rows == per_cohort_rows


def test_filter_text_works_as_sql_predicate(spark, awkward_dir):
    df = Dataset(spark, awkward_dir).rows()
    cohort = ANTIBACTERIALS.only_liquid()
    sql_df = spark.sql(f"SELECT * FROM {{rows}} WHERE {cohort.filter_text}", rows=df)
    assert (
        collect_sorted_tuples(sql_df)
        == collect_sorted_tuples(df.where(is_antibacterial() & is_liquid()))
        != []
    )


def test_handles_more_cohorts_than_per_pass_limit(spark):
    all_cohorts = [
        Cohort(f"c{n:03d}", "", prefix=f"{n:03d}")
        for n in range(series.COHORTS_PER_PASS + 20)
    ]
    rows = [
        raw_row(bnf_code=f"{cohort.prefix}X", items=n)
        for n, cohort in enumerate(all_cohorts)
    ]
    totals_df = series.items_by_cohort(
        make_prescribing_df(spark, rows * 2), all_cohorts
    )
    assert collect_sorted_tuples(totals_df, "cohort", "items") == [
        (c.id, 2 * n) for n, c in enumerate(all_cohorts)
    ]


def test_empty_cohort_list_returns_empty_series(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    assert (
        series.cohort_series(dataset.rows(), dataset.population(), []).collect() == []
    )


def test_matrix_starts_in_january_and_leaves_missing_cells_null(spark):
    series_df = make_series_df(
        spark, ("a", "2015-12", 1), ("a", "2014-04", 2), ("a", "2015-01", 0)
    )
    assert seasonal.seasonal_matrix(series_df, "items", [2015, 2014]).collect() == [
        ("a", 1, "Jan", None, 0),
        ("a", 4, "Apr", 2, None),
        ("a", 12, "Dec", None, 1),
    ]


def test_matrix_has_one_column_per_year_with_data(spark):
    series_df = make_series_df(spark, ("a", "2031-12", 1), ("b", "2009-04", 2))
    assert seasonal.seasonal_matrix(series_df).columns[3:] == ["y2009", "y2031"]


def test_matrix_rejects_duplicate_months(spark):
    series_df = make_series_df(spark, ("a", "2015-12", 1), ("a", "2015-12", 1))
    with pytest.raises(PySparkException, match="holds a month twice"):
        seasonal.seasonal_matrix(series_df).count()


def test_pandemic_years_are_hidden_but_kept(spark):
    series_df = make_series_df(
        spark, *((AMOXICILLIN.id, f"{y}-03", 1) for y in range(2019, 2023))
    )
    lines = collect_sorted_tuples(seasonal.seasonal_lines(series_df), "year", "visible")
    assert lines == [(2019, True), (2020, False), (2021, False), (2022, True)]


def test_upsert_updates_and_inserts_with_null_safe_keys(spark):
    target_df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), (None, 3)], "key string, value int"
    )
    updates_df = create_local_dataframe(
        spark, [("b", None), ("c", 5), (None, 6)], "key string, value int"
    )
    assert collect_sorted_tuples(upsert(target_df, updates_df, ["key"])) == [
        ("a", 1),
        ("b", None),
        ("c", 5),
        (None, 6),
    ]
