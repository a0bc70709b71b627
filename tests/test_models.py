"""The models against direct NumPy and pandas versions, or against held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from rxtrends.dataset import Dataset
from rxtrends.functions.bnf import is_liquid
from rxtrends.functions.months import month_number, month_range
from rxtrends.models import liquid_classifier, queries
from rxtrends.models.cost_imputation import impute_actual_cost
from rxtrends.models.guidance_effect import estimate_guidance_effect, t_95
from rxtrends.models.hierarchy_forecast import reconciled_forecast
from rxtrends.models.nowcast import nowcast
from rxtrends.models.practice_forecasts import backtest_demand
from rxtrends.operators.cohorts import ALL_FORMS, AMOXICILLIN, tag_cohorts
from tests import brute_force
from tests.support import (
    assert_rows_close,
    read_coded_rows,
    make_prescribing_df,
    read_prescribing_rows,
    connect_duckdb,
    month,
    make_population_df,
    raw_row,
    collect_sorted_tuples,
)


def sum_items_by_chemical_month(data_dir):
    keys = ["chemical", "month", "year", "month_num"]
    return read_coded_rows(data_dir).groupby(keys, as_index=False)["items"].sum()


def wide(rows, index, columns):
    return rows.pivot_table("items", index, columns, aggfunc="sum", fill_value=0)


def perturb_items_since(rows, since):
    changed = F.when(col("month") >= since, col("items") * 3 + 1).otherwise(
        col("items")
    )
    return rows.withColumn("items", changed)


def test_counterfactual_is_the_least_squares_fit(spark, sample_dir):
    people = dict(Dataset(spark, sample_dir).population().collect())
    totals = wide(
        sum_items_by_chemical_month(sample_dir).query("year <= 2023"),
        "month",
        "chemical",
    )
    rates = totals.div([people[m.year] / 1000 for m in totals.index], axis=0)
    design = np.array(
        [[*np.eye(12)[m.month - 1], month_number(m) - 24200] for m in rates.index]
    )
    training = rates.index < date(2020, 1, 1)
    fitted = design @ np.linalg.lstsq(design[training], rates[training])[0]
    expected = pd.DataFrame(fitted, rates.index, rates.columns)
    for chemical, when, _, rate in queries.counterfactual_forecast(
        spark, sample_dir
    ).collect():
        assert rate == pytest.approx(expected.at[when, chemical], abs=1e-13)


def test_cycles_are_the_least_squares_fits(spark, data_dir):
    totals = sum_items_by_chemical_month(data_dir).query(
        "2014 <= year <= 2019 or year >= 2022"
    )
    angle = np.arange(12) * np.pi / 6
    waves = np.column_stack([np.ones(12), np.cos(angle), np.sin(angle)])
    expected = []
    period = np.where(totals.year < 2020, "before", "after")
    for key, points in totals.groupby(["chemical", period]):
        if points.month_num.nunique() == 12:
            fit = np.linalg.lstsq(waves[points.month_num - 1], points["items"])[0]
            peak = np.argmax(waves @ fit >= (waves @ fit).max() - 1e-6) + 1
            expected.append((*key, len(points), fit[0], np.hypot(*fit[1:]), peak))
    assert_rows_close(
        collect_sorted_tuples(queries.seasonal_cycle_shift(spark, data_dir)),
        expected,
        1e-7,
    )


def test_level_segments(spark, data_dir):
    totals = wide(sum_items_by_chemical_month(data_dir), "chemical", "month")
    expected = [
        (
            chemical,
            totals.columns[start],
            totals.columns[start + points - 1],
            points,
            mean,
        )
        for chemical, series in totals.iterrows()
        for start, points, mean in brute_force.find_level_segments(series.tolist(), 12)
    ]
    assert (
        collect_sorted_tuples(queries.level_shift_segments(spark, data_dir)) == expected
    )


def sum_antibacterial_items(data_dir):
    rows = read_coded_rows(data_dir)
    rows["items"] *= rows.bnf_code.str.startswith("0501")
    return rows.groupby(["practice_code", "month"])["items"].sum()


def test_smoothing_follows_its_recursion(spark, data_dir):
    expected = []
    for practice, reports in sum_antibacterial_items(data_dir).groupby("practice_code"):
        items = reports[practice].to_dict()
        months = month_range(min(items), max(items))
        level = np.mean([items[m] for m in months[:12] if m in items])
        season = {m.month: items.get(m, level) - level for m in months[:12]}
        for m in months[12:]:
            forecast = level + season[m.month]
            error = items.get(m, forecast) - forecast
            level += 0.2 * error
            season[m.month] += 0.1 * error
            expected.append((practice, m, items.get(m), forecast, level))
    assert_rows_close(
        collect_sorted_tuples(queries.smoothed_practice_series(spark, data_dir)),
        expected,
        1e-9,
    )


def test_hierarchy_forecast_covers_every_node_and_adds_up(spark, data_dir):
    months = sorted(set(sum_items_by_chemical_month(data_dir).month))
    held_out = month_range(months[0], months[-1])[-12:]
    seen = set(
        sum_items_by_chemical_month(data_dir).query("month < @held_out[0]").chemical
    )
    result = queries.reconciled_hierarchy_forecast(spark, data_dir).toPandas()
    assert (result.forecast_items >= 0).all()
    chemicals = result[result.level == "chemical"]
    assert len(chemicals) == 12 * len(seen)
    assert (set(chemicals.code), sorted(set(chemicals.month))) == (seen, held_out)
    for level, width in {"all": 0, "chapter": 2, "section": 4}.items():
        added = chemicals.groupby(
            [chemicals.code.str[:width], "month"]
        ).forecast_items.sum()
        stated = (
            result[result.level == level].set_index(["code", "month"]).forecast_items
        )
        assert stated.to_dict() == pytest.approx(added.to_dict())


def test_hierarchy_forecast_beats_repeating_last_year(spark, sample_dir):
    actual = wide(sum_items_by_chemical_month(sample_dir), "chemical", "month")
    result = queries.reconciled_hierarchy_forecast(spark, sample_dir).toPandas()
    chemicals = result[result.level == "chemical"]
    forecast = chemicals.pivot(index="code", columns="month", values="forecast_items")
    months = [m for m in forecast.columns if m in actual.columns]
    forecast, truth = forecast[months].to_numpy(), actual.loc[forecast.index]
    last_year = truth[[m.replace(year=m.year - 1) for m in months]].to_numpy()
    truth = truth[months].to_numpy()
    assert abs(forecast - truth).sum() < 0.9 * abs(last_year - truth).sum()
    assert abs((forecast - truth).sum(axis=0)).sum() < 0.15 * truth.sum()


def test_hierarchy_forecast_never_sees_the_held_out_year(spark, awkward_dir):
    rows = Dataset(spark, awkward_dir).rows()
    changed = perturb_items_since(rows, month("2023-04"))
    assert_rows_close(
        collect_sorted_tuples(reconciled_forecast(changed)),
        collect_sorted_tuples(reconciled_forecast(rows)),
    )


def test_demand_forecast_has_a_row_for_each_later_report(spark, data_dir):
    reports = sum_antibacterial_items(data_dir).reset_index()
    first_test = month_range(reports.month.min(), reports.month.max())[-12]
    wanted = reports[
        reports.duplicated("practice_code") & (reports.month >= first_test)
    ]
    result = collect_sorted_tuples(queries.practice_demand_forecast(spark, data_dir))
    assert [row[:3] for row in result] == list(
        wanted.itertuples(index=False, name=None)
    )
    assert all(0 <= row[3] < np.inf for row in result)


def test_demand_forecast_beats_repeating_last_year(spark, sample_dir):
    reports = sum_antibacterial_items(sample_dir).to_dict()
    result = queries.practice_demand_forecast(spark, sample_dir).collect()
    ours = sum(abs(items - predicted) for _, _, items, predicted in result)
    naive = sum(
        abs(items - reports.get((practice, when.replace(year=when.year - 1)), 0))
        for practice, when, items, _ in result
    )
    assert ours < 0.8 * naive


def test_a_prediction_uses_only_earlier_months(spark, sample_dir):
    rows = Dataset(spark, sample_dir).rows()
    when = month("2023-10")

    def predictions(rows):
        return collect_sorted_tuples(
            backtest_demand(rows).where(col("month") <= when).drop("items")
        )

    assert_rows_close(
        predictions(perturb_items_since(rows, when)), predictions(rows), 1e-6
    )


def test_nowcast_recovers_a_planted_delay_without_seeing_the_future(spark):
    rows = [
        raw_row(
            f"2019-{n:02d}",
            items=items,
            received_at=datetime(2019, n, 28) + timedelta(delay),
        )
        for n in range(1, 13)
        for delay, items in {0: 70, 20: 20, 80: 10}.items()
    ]
    rows.append(raw_row("2019-01", items=5000, received_at=datetime(2019, 10, 2)))
    result = nowcast(
        make_prescribing_df(spark, rows),
        [AMOXICILLIN],
        date(2019, 10, 1),
        settled_days=90,
    )
    assert_rows_close(
        collect_sorted_tuples(result, "age_days", "received_items", "nowcast_items"),
        [(3, 70, 100.0), (34, 90, 100.0), (65, 90, 100.0)],
    )


def test_nowcast_intervals_hold_the_outcome_as_often_as_stated(spark):
    draw, rows = np.random.default_rng(0), []
    for when in month_range(month("2010-01"), month("2023-12")):
        first = datetime(when.year, when.month, 28)
        arrivals = {
            0: 1000,
            **{delay: draw.exponential(30) for delay in range(10, 400, 30)},
        }
        for delay, items in arrivals.items():
            rows.append(
                raw_row(when, items=int(items), received_at=first + timedelta(delay))
            )
    rows = make_prescribing_df(spark, rows)
    days = (date(year, 1, 1) for year in range(2017, 2024))
    result = pd.concat(nowcast(rows, [AMOXICILLIN], day).toPandas() for day in days)
    assert (
        0.8
        <= result.final_items.between(result.nowcast_low, result.nowcast_high).mean()
        < 1
    )
    errors = (
        result[["nowcast_items", "received_items"]]
        .sub(result.final_items, axis=0)
        .abs()
        .sum()
    )
    assert errors.nowcast_items < 0.5 * errors.received_items


def test_t_values_match_the_published_table(spark):
    table = {
        1: 12.706,
        20: 2.086,
        21: 2.080,
        28: 2.048,
        60: 2.000,
        120: 1.980,
        100_000: 1.960,
    }
    freedoms = spark.range(1).select(explode(lit([0, *table])).alias("freedom"))
    found = dict(freedoms.select("freedom", t_95(col("freedom"))).collect())
    assert found.pop(0) is None and found == pytest.approx(table, abs=5e-4)


def test_practice_types(spark, data_dir):
    totals = wide(
        read_coded_rows(data_dir).query("items > 0"), "practice_code", "chapter"
    )
    totals = totals[totals.sum(axis=1) >= 500]
    result = (
        queries.practice_mix_clusters(spark, data_dir)
        .toPandas()
        .set_index("practice_code")
    )
    assert result["items"].to_dict() == totals.sum(axis=1).to_dict()
    profiles = totals.div(totals.sum(axis=1), axis=0).to_numpy()
    brute_force.assert_good_clustering(profiles, result.loc[totals.index], 6)


def test_seasonal_shapes(spark, data_dir):
    rows = read_coded_rows(data_dir).query("items > 0 and 2014 <= year <= 2019")
    totals = wide(rows, "chemical", "month_num")
    totals = totals[(totals > 0).all(axis=1)]
    result = (
        queries.seasonal_shape_clusters(spark, data_dir)
        .toPandas()
        .set_index("chemical")
    )
    assert result["items"].to_dict() == totals.sum(axis=1).to_dict()
    profiles = totals.div(totals.sum(axis=1), axis=0).to_numpy()
    brute_force.assert_good_clustering(profiles, result.loc[totals.index], 5)


def test_classifier_scores_every_description_once(spark, data_dir):
    both = "SELECT bnf_description FROM epd_raw UNION SELECT bnf_description FROM form_labels"
    known = {name for (name,) in connect_duckdb(data_dir).sql(both).fetchall()} - {None}
    result = collect_sorted_tuples(queries.liquid_form_classifier(spark, data_dir))
    assert [name for name, *_ in result] == sorted(known)
    assert all(
        0 <= chance <= 1 and verdict == (chance >= 0.5) for _, chance, verdict in result
    )


def test_classifier_is_accurate_on_held_out_labels_that_it_never_sees(
    spark, sample_dir
):
    labels = Dataset(spark, sample_dir).table("form_labels")
    flipped = labels.withColumn("oral_liquid", col("oral_liquid") != col("holdout"))
    verdicts = liquid_classifier.classify(liquid_classifier.train(flipped), labels)
    held_out = labels.where("holdout").dropna().join(verdicts, "bnf_description")
    assert (
        held_out.selectExpr("avg(int(oral_liquid = predicted_liquid))").first()[0]
        >= 0.95
    )


def test_learned_liquid_series_adds_up_each_rows_verdicts(spark, awkward_dir):
    verdicts = queries.liquid_form_classifier(spark, awkward_dir).collect()
    tagged = tag_cohorts(Dataset(spark, awkward_dir).rows(), ALL_FORMS).fillna(
        0, ["items"]
    )
    rows = tagged.withColumn("by_filter", is_liquid().eqNullSafe(True)).toPandas()
    by_model = rows.bnf_name.isin([name for name, _, liquid in verdicts if liquid])
    kinds = [True, rows.by_filter, by_model, rows.by_filter & by_model]
    counted = pd.concat(
        [rows["items"] * kind for kind in kinds], axis=1, ignore_index=True
    )
    expected = counted.groupby([rows.cohort, rows.month]).sum().reset_index()
    result = queries.learned_liquid_series(spark, awkward_dir)
    assert collect_sorted_tuples(result) == list(
        expected.itertuples(index=False, name=None)
    )


def test_cost_model_is_the_least_squares_fit(spark, data_dir):
    expected = []
    for when, rows in (
        read_prescribing_rows(data_dir).dropna(subset=["nic", "items"]).groupby("month")
    ):
        known = rows[rows.actual_cost.notna()]
        missing = rows[rows.actual_cost.isna()]
        fit = brute_force.fit_exact_least_squares(
            known["nic"], known["items"], known.actual_cost
        )
        imputed = (
            fit
            and float(fit[0]) * float(missing.nic.sum())
            + fit[1] * missing["items"].sum()
        )
        expected.append(
            (when, len(known), len(missing), *(fit or (None, None)), imputed)
        )
    assert_rows_close(
        collect_sorted_tuples(queries.actual_cost_imputation(spark, data_dir)),
        expected,
        1e-7,
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [("0.1", 1), ("0.3", 3), ("0.7", 7)],
        [(5, 2)] * 3,
        [(1, 0), (2, 0)],
        [(0, 1), (0, 2)],
    ],
)
def test_cost_model_is_null_without_a_unique_solution(spark, pairs):
    rows = [raw_row(nic=nic, items=items) for nic, items in pairs] + [
        raw_row(actual_cost=None)
    ]
    (result,) = impute_actual_cost(make_prescribing_df(spark, rows)).collect()
    assert result[1:] == (len(pairs), 1, None, None, None)


def estimate_injected_guidance_effect(spark, effects, usual_rows):
    """The estimates by area, where an outbreak also doubles all antibacterials that winter."""
    draw, rows = np.random.default_rng(0), []
    guidance = month_range(month("2022-12"), month("2023-02"))
    for when in month_range(month("2014-01"), month("2024-02")):
        for area, effect in effects.items():
            size = usual_rows * draw.uniform(0.5, 1.5) * (2 if when in guidance else 1)
            strep_a = (1.5 if when.month in (12, 1, 2) else 1) * (
                effect if when in guidance else 1
            )
            for code, weight in {
                "0501011p0AA": strep_a,
                "0501013B0AA": 4,
                "0212": 9,
            }.items():
                items = 5 * int(draw.poisson(size * weight))
                rows.append(raw_row(when, pco_code=area, bnf_code=code, items=items))
    result = estimate_guidance_effect(
        make_prescribing_df(spark, rows), make_population_df(spark, {2022: 10**6})
    )
    return {row.pco_code: row for row in result.collect()}


def test_guidance_effect_tells_a_planted_effect_from_an_outbreak(spark):
    by_area = estimate_injected_guidance_effect(
        spark, {"tripled": 3, "unmoved": 1}, usual_rows=1000
    )
    tripled = by_area["tripled"]
    unmoved = by_area["unmoved"]
    national = by_area[None]
    assert 2.5 < tripled.effect_ratio_low < 3 < tripled.effect_ratio_high < 3.5
    assert unmoved.extra_items_low < 0 < unmoved.extra_items_high
    in_both_areas = tripled.extra_items + unmoved.extra_items
    assert national.extra_items == pytest.approx(in_both_areas, rel=0.05)
    assert national.extra_per_1000 == pytest.approx(national.extra_items / 1000)


def test_guidance_intervals_of_small_areas_cover_the_truth_about_95_times_in_100(spark):
    effects = {f"area {number}": 1 + number / 100 for number in range(200)}
    by_area = estimate_injected_guidance_effect(spark, effects, usual_rows=5)
    covered = [
        by_area[area].effect_ratio_low < effect < by_area[area].effect_ratio_high
        for area, effect in effects.items()
    ]
    assert 0.91 <= np.mean(covered) <= 0.99


def test_guidance_effect_is_not_found_in_an_ordinary_winter(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    placebo = estimate_guidance_effect(
        data.rows(), data.population(), start=month("2016-12")
    )
    national = placebo.where("scope = 'national'").first()
    assert national.effect_ratio_low < 1 < national.effect_ratio_high


def test_guidance_effect_has_one_row_per_area_and_one_for_the_nation(spark, data_dir):
    result = queries.guidance_causal_effect(spark, data_dir).collect()
    assert [row.scope for row in result if row.pco_code is None] == ["national"]
    assert len({row.pco_code for row in result}) == len(result) > 1
    assert all(
        row.effect_ratio_low < row.effect_ratio < row.effect_ratio_high
        for row in result
    )
