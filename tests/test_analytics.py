"""Test analytics against hand-calculated results, injected effects and pandas references."""

from math import ceil, floor, sqrt

import numpy as np
import pytest

from rxtrends.analytics import (
    approximate,
    areas,
    doses,
    practices,
    queries,
    seasons,
    stewardship,
    trends,
    uptake,
)
from rxtrends.analytics.infections import items_per_case
from rxtrends.analytics.working_days import working_days
from rxtrends.dataset import Dataset
from rxtrends.functions.months import month_range, shift_month
from rxtrends.operators.cohorts import AMOXICILLIN
from rxtrends.operators.queries import all_cohort_series
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.quality.code_repair import compute_repair_impact
from rxtrends.schemas import INPUT_TABLES
from rxtrends.session import create_local_dataframe
from tests import brute_force
from tests.support import (
    assert_rows_close,
    read_coded_rows,
    make_prescribing_df,
    month,
    make_population_df,
    raw_row,
    collect_sorted_tuples,
)

STRENGTHS = {
    "Alpha 250mg capsules": 250,
    "ALPHA CAP 0.5G ": 500,
    "Alpha 125mg/5ml oral suspension": 25,
    "Alpha 10mg/ml drops": 10,
    "Alpha B12 50 micrograms tablets": 0.05,
    "Alpha 500mg/125mg tablets": None,
    "Alpha 2micrograms/dose inhaler": None,
    "Alpha 1,000mg sachets": None,
    "Alpha 5mg/0ml": None,
    "Alpha 0.2% eye drops": None,
    "Alpha 2 gel": None,
    None: None,
}


def test_median_polish(spark, data_dir):
    keys = ["chemical", "month", "year", "month_num"]
    cells = read_coded_rows(data_dir).groupby(keys, as_index=False)["items"].sum()
    cells["residual"] = cells["items"].astype(float)
    for _ in range(10):
        for margin in ("month_num", "year"):
            cells["residual"] -= cells.groupby(["chemical", margin]).residual.transform(
                "median"
            )
    cells["fitted"] = cells["items"] - cells.residual
    expected = (
        cells[["chemical", "month", "items", "fitted", "residual"]].to_numpy().tolist()
    )
    assert_rows_close(
        collect_sorted_tuples(queries.seasonal_median_polish(spark, data_dir)),
        expected,
        1e-9,
    )


@pytest.mark.parametrize(
    "analysis", [seasons.season_peaks, trends.liquid_share, trends.surge_contributors]
)
def test_monthly_rollup_matches_row_level_results(spark, awkward_dir, analysis):
    dataset = Dataset(spark, awkward_dir)
    assert collect_sorted_tuples(
        analysis(monthly_rollup(dataset.raw()))
    ) == collect_sorted_tuples(analysis(dataset.rows()))


def test_working_days_match_known_monthly_and_yearly_counts():
    expected = {
        "2016-03": 21,
        "2018-03": 21,
        "2018-04": 20,
        "2017-04": 18,
        "2022-06": 20,
    }
    assert {
        year_month: working_days(month(year_month)) for year_month in expected
    } == expected
    for year, days in {2019: 253, 2020: 254, 2022: 250, 2023: 251}.items():
        assert (
            sum(working_days(shift_month(month(f"{year}-01"), n)) for n in range(12))
            == days
        )


def test_working_day_rates_rescale_every_point(spark, data_dir):
    expected = [
        (
            cohort,
            period,
            items,
            rate,
            working_days(period),
            rate and rate * 21 / working_days(period),
        )
        for cohort, period, items, rate in collect_sorted_tuples(
            all_cohort_series(spark, data_dir)
        )
    ]
    assert_rows_close(
        collect_sorted_tuples(queries.working_day_rates(spark, data_dir)), expected
    )


def test_area_change_creates_no_trend_on_current_boundaries(spark):
    rows = [raw_row("2019-01", pco_code="old"), raw_row("2019-02", pco_code="new")]
    series_df = areas.area_series(
        areas.assign_current_areas(make_prescribing_df(spark, rows)), [AMOXICILLIN]
    )
    assert collect_sorted_tuples(series_df, "pco_code", "items") == [
        ("new", 1),
        ("new", 1),
    ]


def test_assign_current_areas_fills_nulls_for_single_area_practice(spark):
    rows = [raw_row("2019-01"), raw_row("2019-02", pco_code=None, items=2)]
    rows.append(raw_row(practice_code="nowhere", pco_code=None, items=4))
    assigned_df = areas.assign_current_areas(make_prescribing_df(spark, rows))
    assert collect_sorted_tuples(assigned_df, "pco_code", "items") == [
        ("Q01", 1),
        ("Q01", 2),
        (None, 4),
    ]


def test_items_per_case_is_compared_with_area_baseline(spark):
    counts = {"2018-01": (20, 10), "2019-01": (999, None), "2022-12": (120, 20)}
    rows = [
        raw_row(period, bnf_code="0501011P0AA", items=n)
        for period, (n, _) in counts.items()
    ]
    case_rows = [("Q01", month(period), cases) for period, (_, cases) in counts.items()]
    result = items_per_case(
        make_prescribing_df(spark, [*rows, raw_row("2022-12", items=7)]),
        create_local_dataframe(spark, case_rows, INPUT_TABLES["strep_a_cases"]),
        create_local_dataframe(
            spark, [("Q01", 2022, 4000)], INPUT_TABLES["area_population"]
        ),
    )
    assert [row[2:] for row in collect_sorted_tuples(result)] == [
        (20, 10, None, None, 1.0),
        (999, None, None, None, None),
        (120, 20, 30.0, 5.0, 3.0),
    ]


def test_area_history_uses_most_frequent_area_per_month(spark):
    areas_by_month = {"2019-01": "AAB", "2019-02": "BA", "2019-03": "B", "2019-07": "A"}
    rows = [
        raw_row(period, pco_code=area)
        for period, area_codes in areas_by_month.items()
        for area in area_codes
    ]
    assert collect_sorted_tuples(
        areas.area_history(make_prescribing_df(spark, rows)).drop("practice_code")
    ) == [
        (month("2019-01"), month("2019-03"), "A", None),
        (month("2019-03"), month("2019-07"), "B", "A"),
        (month("2019-07"), None, "A", "B"),
    ]


def test_drug_uptake_includes_only_new_launches(spark):
    def make_usage_rows(code, practice, first, last="2016-12"):
        months = month_range(month(first), month(last))
        return [
            raw_row(period, practice_code=practice, bnf_code=code) for period in months
        ]

    old_code = "0501013B0AAABAB"
    new_code = "0601023X0AAAAAA"
    rows = [
        *make_usage_rows(old_code, "A", "2014-01"),
        *make_usage_rows(old_code, "B", "2014-01"),
        *make_usage_rows(old_code, "C", "2014-01"),
    ]
    rows += [
        *make_usage_rows(new_code, "A", "2016-01"),
        *make_usage_rows(f" {new_code.lower()}", "B", "2016-03"),
    ]
    # The padded code, truncated code and rare drug are synthetic.
    rows += [
        row
        for code in (f" {old_code}", old_code[:7])
        for p in "AB"
        for row in make_usage_rows(code, p, "2016-01")
    ]
    rows += make_usage_rows("0801010A0AAAAAA", "C", "2016-02", "2016-03")
    assert collect_sorted_tuples(
        uptake.drug_uptake(make_prescribing_df(spark, rows))
    ) == [
        (new_code[:9], month("2016-01"), 0, 1, 1, 3, 1 / 3),
        (new_code[:9], month("2016-03"), 2, 1, 2, 3, 2 / 3),
    ]


def test_quintile_transitions_when_lowest_and_highest_practices_swap(spark):
    shares_by_month = {"2018-01": [10, 20, 30, 40, 50], "2019-01": [50, 20, 30, 40, 10]}
    rows = [
        raw_row(period, practice_code=f"Y{index}", bnf_code=code, items=items)
        for period, shares in shares_by_month.items()
        for index, share in enumerate(shares)
        for code, items in (("0501", share), ("0212", 100 - share))
    ]
    transitions_df = stewardship.count_quintile_transitions(
        make_prescribing_df(spark, rows), min_items=100
    )
    pairs = [(1, 5), (2, 2), (3, 3), (4, 4), (5, 1)]
    assert collect_sorted_tuples(transitions_df) == [
        (2019, *pair, 1, 1.0) for pair in pairs
    ]


def test_surge_breadth_matches_manual_calculation(spark):
    counts = {"A": (8, 12, 30), "B": (10, 10, 10), "new": (None, None, 99)}
    rows = [
        raw_row(period, practice_code=practice, items=items)
        for practice, monthly_items in counts.items()
        for period, items in zip(
            ("2018-12", "2019-12", "2022-12"), monthly_items, strict=True
        )
        if items
    ]
    (row,) = practices.surge_breadth(make_prescribing_df(spark, rows)).collect()
    # 40 items against a baseline of 20 give residuals of 10 and -10, with sample variance 200.
    assert (row.month, row.practices, row.item_ratio) == (month("2022-12"), 2, 2.0)
    assert row.standard_error == pytest.approx(sqrt(2 * 200) / 20)


def test_code_repair_impact_matches_manual_calculation(spark):
    # The padded, truncated and null codes are synthetic.
    items_by_code = {"0501013B0AAABAB": 100, " 0501013B0AAABAB": 1, "0501": 2, None: 4}
    rows = [
        raw_row(bnf_code=code, items=items) for code, items in items_by_code.items()
    ]
    rows.append(raw_row(bnf_code=None, bnf_description="Never coded", items=8))
    impact_df = compute_repair_impact(make_prescribing_df(spark, rows), [AMOXICILLIN])
    assert collect_sorted_tuples(
        impact_df, "items", "repaired_items", "missed_items"
    ) == [(100, 107, 7)]


def test_chemical_followers_match_top_ranked_lead_lag_pairs(spark, data_dir):
    pairs = (
        queries.chemical_lead_lag(spark, data_dir)
        .where("lag_months > 0")
        .dropna()
        .collect()
    )
    followers_by_leader = {}
    for pair in sorted(
        pairs, key=lambda p: (-round(p.correlation, 12), p.follower, p.lag_months)
    ):
        followers = followers_by_leader.setdefault(pair.leader, {})
        followers.setdefault(pair.follower, (*pair, len(followers) + 1))
    expected = sorted(
        row
        for followers in followers_by_leader.values()
        for row in followers.values()
        if row[-1] <= 5
    )
    assert_rows_close(
        collect_sorted_tuples(queries.chemical_followers(spark, data_dir)), expected
    )


def test_strengths_are_parsed_from_descriptions(spark):
    names_df = create_local_dataframe(
        spark, [[name] for name in STRENGTHS], "bnf_name string"
    )
    assert (
        dict(names_df.select("bnf_name", doses.milligrams_per_unit()).collect())
        == STRENGTHS
    )


def test_ingredient_mass_requires_strength_and_quantity(spark):
    rows = [
        *[raw_row("2019-01", items=2, total_quantity=40)] * 2,
        raw_row(
            "2019-12",
            bnf_code="0501013b0",
            bnf_description="1g/5ml",
            total_quantity=-50,
        ),
        raw_row("2019-02", items=7, bnf_description=None),
        raw_row("2019-03", items=9, total_quantity=None),
        raw_row("2019-04", bnf_code="0502010B0"),
        raw_row("2020-01", bnf_description="cream"),
        raw_row("2021-01"),
    ]
    population_df = make_population_df(spark, {2019: 2000, 2020: 1})
    assert collect_sorted_tuples(
        doses.ingredient_use(make_prescribing_df(spark, rows), population_df)
    ) == [
        ("0501013B0", 2019, 12, 5, 30, 6, 15),
        ("0501013B0", 2020, 1, 0, None, None, None),
    ]


def test_increase_alerts_match_reference_cusum(spark, data_dir):
    rows = read_coded_rows(data_dir)
    rows["observed"] = rows["items"] * rows.bnf_code.str.startswith("0501")
    monthly_totals = rows.groupby(["practice_code", "month"])[
        ["items", "observed"]
    ].sum()
    monthly_totals = monthly_totals[monthly_totals["items"] > 0]
    national_totals = monthly_totals.groupby("month").transform("sum")
    national_share = national_totals.observed / national_totals["items"]
    relative_shares = (
        monthly_totals.observed / monthly_totals["items"] / national_share
    )[national_share > 0]
    alerts = {
        practice: brute_force.find_first_alert(
            series.loc[practice], baseline=12, limit=np.log(10) / 5.92
        )
        for practice, series in relative_shares.groupby("practice_code")
    }
    result = stewardship.detect_sustained_increases(
        Dataset(spark, data_dir).rows(), 12, false_alarm_rate=0.1
    )
    assert_rows_close(
        collect_sorted_tuples(result),
        [(practice, *alert) for practice, alert in alerts.items() if alert],
    )


def make_monthly_reports(spark, antibacterial_items):
    """Build a DataFrame from a practice-by-month matrix, adding 1,000 other items per cell."""
    rows = [
        (f"Y{practice_index}", shift_month(month("2014-01"), month_offset), code, items)
        for (practice_index, month_offset), item_count in np.ndenumerate(
            antibacterial_items
        )
        for code, items in (("0501", int(item_count)), ("0212", 1000))
    ]
    return create_local_dataframe(
        spark, rows, "practice_code string, month date, bnf_code string, items long"
    )


def test_transient_spikes_do_not_trigger_alerts(spark):
    items = np.full((20, 60), 50)
    items[0, 45], items[1, 50:53] = 120, 5000
    assert (
        stewardship.detect_sustained_increases(
            make_monthly_reports(spark, items)
        ).collect()
        == []
    )


def test_alerts_on_permuted_months_stay_within_false_alarm_rate(spark):
    rng = np.random.default_rng(0)
    noisy_items = rng.lognormal(3, 1, (500, 100)) * np.linspace(1, 3, 100)
    reports_df = make_monthly_reports(spark, rng.permuted(noisy_items, axis=1))
    assert stewardship.detect_sustained_increases(
        reports_df, 24, 1e-4
    ).count() <= 1e-4 * 500 * (100 - 24)


def test_alerts_detect_practice_increase_and_ignore_national_increase(spark):
    rng, rows = np.random.default_rng(0), []
    for period in month_range(month("2014-01"), month("2021-12")):
        for index in range(40):
            level = (50 + index) * (2 if period.year == 2018 else 1)
            level *= 1.4 if index == 0 and period.year >= 2020 else 1
            for code, mean in {"0501": level, "0212": 2000}.items():
                items = int(rng.poisson(mean))
                rows.append(
                    raw_row(
                        period, practice_code=f"Y{index}", bnf_code=code, items=items
                    )
                )
    (alert,) = stewardship.detect_sustained_increases(
        make_prescribing_df(spark, rows)
    ).collect()
    assert (alert.practice_code, alert.alert_month.year) == ("Y0", 2020)


def test_similar_practices(spark, data_dir):
    rows = read_coded_rows(data_dir).query("items > 0")
    totals = rows.pivot_table(
        "items", "practice_code", "chemical", aggfunc="sum", fill_value=0
    )
    totals = totals[totals.sum(axis=1) >= 100]
    neighbours = queries.similar_practices(spark, data_dir).collect()
    brute_force.assert_good_neighbours(
        totals.index.tolist(), totals.to_numpy(float), neighbours
    )


def test_rolling_reach_approximates_distinct_count(spark, data_dir):
    expected = {}
    for chemical, rows in read_coded_rows(data_dir).groupby("chemical"):
        practices_by_month = rows.groupby("month").practice_code.agg(set).to_dict()
        for window_end in practices_by_month:
            window_practices = (
                practices_by_month.get(shift_month(window_end, -lag), ())
                for lag in range(12)
            )
            expected[chemical, window_end] = len(set().union(*window_practices))
    result = queries.approx_rolling_practice_reach(spark, data_dir).collect()
    assert {row[:2]: row[2] for row in result} == pytest.approx(
        expected, rel=0.05, abs=1
    )


def test_rolling_reach_at_high_cardinality(spark, tmp_path):
    df = spark.range(280_000).selectExpr(
        "'0501013B0' AS bnf_code",
        "add_months(DATE '2014-01-01', int(id div 20000)) AS month",
        "string(id - 10000 * (id div 20000)) AS practice_code",
    )
    sketches_df = approximate.store_reach_sketches(df, str(tmp_path)).read()
    estimates = [
        row[2]
        for row in collect_sorted_tuples(
            approximate.estimate_rolling_reach(sketches_df)
        )
    ]
    assert estimates == pytest.approx(
        [10_000 * (min(n, 12) + 1) for n in range(1, 15)], rel=0.04
    )


def assert_quantiles_close(estimates, values):
    values, n = np.sort(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, q in zip(estimates, (0.1, 0.5, 0.9, 0.99), strict=True):
        min_rank = max(floor((q - 0.002) * n), 1)
        max_rank = min(ceil((q + 0.002) * n) + 1, n)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_cost_quantiles_are_within_rank_tolerance(spark, data_dir):
    rows = read_coded_rows(data_dir).query("items > 0").dropna(subset="actual_cost")
    groups = (rows.actual_cost.astype(float) / rows["items"]).groupby(
        [rows.chemical, rows.year]
    )
    result = collect_sorted_tuples(queries.approx_cost_quantiles(spark, data_dir))
    for row, (key, values) in zip(result, groups, strict=True):
        assert row[:3] == (*key, len(values))
        assert_quantiles_close(row[3:], values)


def test_cost_quantiles_for_large_group(spark):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "'0501' AS bnf_code",
        "DATE '2014-01-01' AS month",
        "1 AS items",
        "id AS actual_cost",
    )
    assert_quantiles_close(
        approximate.estimate_cost_quantiles(df).first()[3:], np.arange(300_000)
    )


def test_frequent_presentations_includes_exactly_one_percent_of_large_total(spark):
    items = {"at": 10**16, "below": 10**16 - 1, "rest": 98 * 10**16 + 1}
    df = make_prescribing_df(
        spark, [raw_row(bnf_code=code, items=n) for code, n in items.items()]
    )
    assert collect_sorted_tuples(
        approximate.frequent_presentations(df), "bnf_code"
    ) == [("at",), ("rest",)]


def test_preview_is_computed_from_stored_sample(spark, awkward_dir, tmp_path):
    approximate.store_sample(Dataset(spark, awkward_dir).rows(), str(tmp_path))
    sample_df = approximate.get_sample_table(spark, str(tmp_path)).read()
    groups = (
        sample_df.fillna(0).toPandas().groupby(["bnf_section_code", "month"])["items"]
    )
    expected = [
        (
            *key,
            len(items),
            10 * items.sum(),
            sqrt(90 * (items.astype(float) ** 2).sum()),
        )
        for key, items in groups
    ]
    assert_rows_close(
        collect_sorted_tuples(approximate.estimate_series_from_sample(sample_df)),
        expected,
    )


def test_preview_samples_ten_percent_and_stays_within_error_bounds(spark, sample_dir):
    rows = read_coded_rows(sample_dir)
    groups = rows.groupby([rows.bnf_code.str[:4], "month"])["items"]
    exact_totals = groups.sum()
    sum_squares = groups.agg(lambda items: (items**2).sum())
    result = queries.sampled_series_preview(spark, sample_dir).collect()
    assert abs(sum(row.sampled_rows for row in result) - len(rows) / 10) < 1.2 * sqrt(
        len(rows)
    )
    errors = {
        row[:2]: abs(row.estimated_items - exact_totals[row[:2]]) for row in result
    }
    assert (
        np.mean([error <= 12 * sqrt(sum_squares[key]) for key, error in errors.items()])
        >= 0.97
    )
