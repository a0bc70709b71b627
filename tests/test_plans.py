"""Tests for batch job writes, incremental loading, reporting and failure recovery.

The malformed lines and the SQL injection payload are synthetic test data.
"""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rxtrends.dataset import Dataset
from rxtrends.operators.cohorts import AMOXICILLIN, ANTIFUNGALS, STANDARD_COHORTS
from rxtrends.operators.rollup import monthly_rollup
from rxtrends.operators.series import cohort_series
from rxtrends.plans import ingest, issues, population_release, refresh, views
from rxtrends.plans.dictionary import DrugDictionary
from rxtrends.plans.practice_level import store_practice_level
from rxtrends.plans.publication import Publication
from rxtrends.plans.saved_cohorts import save_cohorts, read_saved_series
from rxtrends.plans.versions import SeriesHistory
from rxtrends.quality.deliveries import quarantine
from rxtrends.schemas import INPUT_TABLES
from rxtrends.session import create_local_dataframe
from rxtrends.sources.files import FileSystem
from tests.support import (
    EXTRACT_HEADER,
    REISSUES_SCHEMA,
    make_prescribing_df,
    extract_line,
    get_file_stats,
    write_landing_extract,
    month,
    make_population_df,
    make_raw_df,
    raw_row,
    collect_sorted_tuples,
    write_population_release,
)

JAN, FEB, MAR, APR, MAY = (month(f"2014-0{number}") for number in range(1, 6))


@pytest.fixture
def release(tmp_path):
    return write_population_release(tmp_path / "release.csv", [(2014, 2000)])


def test_ingest_rolls_up_month_and_quarantines_malformed_lines(warehouse, landing):
    # The malformed lines are synthetic.
    malformed_lines = [
        "cut,short",
        "cut,short",
        EXTRACT_HEADER,
        extract_line("1.5", practice="Y998"),
    ]
    valid_lines = [
        extract_line(2),
        extract_line(3, practice="Y02"),
        extract_line(9, practice="Y998"),
    ]
    write_landing_extract(landing, "EPD_201401", *valid_lines, "", *malformed_lines)
    assert ingest.ingest_month(warehouse, landing, 2014, 1).loaded == [JAN]
    assert collect_sorted_tuples(
        warehouse.monthly.read(), "month", "items", "quantity"
    ) == [(JAN, 5, 20)]
    assert collect_sorted_tuples(
        warehouse.quarantine.read(), "reason", "line", "copies"
    ) == [
        ("bad_number", malformed_lines[3], 1),
        ("bad_shape", "cut,short", 2),
        ("repeated_header", EXTRACT_HEADER, 1),
    ]


def test_ingest_skips_loaded_month_unless_reload_is_set(warehouse, landing):
    write_landing_extract(landing, "EPD_201401", extract_line(2), "damaged")
    ingest.ingest_month(warehouse, landing, 2014, 1)
    stats_before = get_file_stats(warehouse.root)
    write_landing_extract(landing, "EPD_201401", extract_line(7))
    assert ingest.ingest_month(warehouse, landing, 2014, 1).skipped == [JAN]
    assert get_file_stats(warehouse.root) == stats_before
    ingest.ingest_month(warehouse, landing, 2014, 1, reload=True)
    assert collect_sorted_tuples(warehouse.monthly.read(), "items") == [(7,)]
    assert warehouse.quarantine.read().collect() == []


def test_reload_preserves_quarantined_lines_of_other_months(warehouse, landing):
    # The malformed lines are synthetic.
    write_landing_extract(landing, "EPD_201401", "from January")
    write_landing_extract(landing, "EPD_201402", "from February")
    ingest.backfill(warehouse, landing, JAN, FEB)
    write_landing_extract(landing, "EPD_201402", "reissued")
    ingest.ingest_month(warehouse, landing, 2014, 2, reload=True)
    quarantined_rows = collect_sorted_tuples(
        warehouse.quarantine.read(), "month", "line"
    )
    assert quarantined_rows == [(JAN, "from January"), (FEB, "reissued")]


def test_backfill_isolates_failed_months_and_leaves_them_pending(
    warehouse, landing, caplog
):
    write_landing_extract(landing, "EPD_201402", extract_line(1))
    write_landing_extract(landing, "again/EPD_201402", extract_line(1))
    write_landing_extract(
        landing,
        "EPD_201403",
        extract_line(1),
        header=EXTRACT_HEADER.replace("NIC", "COST"),
    )
    write_landing_extract(landing, "EPD_201404")
    write_landing_extract(landing, "EPD_201405", extract_line(5))
    report = ingest.backfill(warehouse, landing, JAN, MAY)
    assert "lacks NIC" in report.failed[MAR]
    assert [record.levelname for record in caplog.records] == ["ERROR"] * 3
    assert collect_sorted_tuples(
        ingest.describe_load(warehouse, report), "month", "status", "items"
    ) == [
        (JAN, "failed", 0),
        (FEB, "failed", 0),
        (MAR, "failed", 0),
        (APR, "loaded", 0),
        (MAY, "loaded", 5),
    ]
    write_landing_extract(landing, "EPD_201401", extract_line(1))
    retry_report = ingest.backfill(warehouse, landing, JAN, MAY)
    assert (retry_report.loaded, retry_report.skipped, list(retry_report.failed)) == (
        [JAN],
        [APR, MAY],
        [FEB, MAR],
    )


def test_empty_extract_without_header_fails(warehouse, landing):
    Path(landing, "EPD_201401").touch()
    Path(landing, "EPD_201402").mkdir()
    assert list(ingest.backfill(warehouse, landing, JAN, FEB).failed) == [JAN, FEB]


def test_backfill_rejects_reversed_date_range(warehouse, landing):
    with pytest.raises(ValueError, match="after its end"):
        ingest.backfill(warehouse, landing, FEB, JAN)


def test_backfill_reloads_partially_written_month(warehouse, landing, failing_publish):
    write_landing_extract(landing, "EPD_201401", extract_line(1))
    write_landing_extract(landing, "EPD_201402", extract_line(2), "damaged")
    ingest.backfill(warehouse, landing, JAN, JAN)
    stats_before = get_file_stats(warehouse.monthly.root)
    with failing_publish("monthly"):
        ingest.backfill(warehouse, landing, JAN, FEB)
    report = ingest.backfill(warehouse, landing, JAN, FEB)
    assert report.statuses() == {JAN: "skipped", FEB: "loaded"}
    assert collect_sorted_tuples(warehouse.monthly.read(), "items") == [(1,), (2,)]
    assert collect_sorted_tuples(warehouse.quarantine.read(), "copies") == [(1,)]
    assert stats_before.items() <= get_file_stats(warehouse.monthly.root).items()


def test_interrupted_backfill_keeps_committed_batches(
    warehouse, landing, failing_publish, monkeypatch
):
    files = [
        write_landing_extract(landing, f"EPD_20140{number}", extract_line(number))
        for number in (1, 2, 3)
    ]
    monkeypatch.setattr(ingest, "LOAD_BYTES", 2 * files[0].stat().st_size)
    with failing_publish("monthly", afterwards=True):
        ingest.backfill(warehouse, landing, JAN, MAR)
    report = ingest.backfill(warehouse, landing, JAN, MAR)
    assert (report.skipped, report.loaded) == ([JAN, FEB], [MAR])
    assert collect_sorted_tuples(warehouse.monthly.read(), "items") == [
        (1,),
        (2,),
        (3,),
    ]


def test_refresh_is_idempotent_and_does_not_rewrite_months(warehouse, landing, release):
    write_landing_extract(landing, "EPD_201401", extract_line(1))
    refresh.refresh(warehouse, landing, release, JAN, JAN)
    stats_before = get_file_stats(warehouse.monthly.root)
    facts = collect_sorted_tuples(warehouse.prescriptions.read())
    refresh.refresh(warehouse, landing, release, JAN, JAN)
    assert get_file_stats(warehouse.monthly.root) == stats_before
    assert collect_sorted_tuples(warehouse.prescriptions.read()) == facts and facts[0][
        -2:
    ] == (2014, 2000)


def test_duplicate_population_year_aborts_rebuild_and_preserves_facts(
    warehouse, landing, release
):
    write_landing_extract(landing, "EPD_201401", extract_line(1))
    refresh.refresh(warehouse, landing, release, JAN, JAN)
    write_population_release(release, [(2014, 9), (2022, 9)])
    with pytest.raises(PySparkException, match="2022 is given more than once"):
        refresh.refresh(warehouse, landing, release, JAN, JAN)
    assert collect_sorted_tuples(warehouse.prescriptions.read(), "population") == [
        (2000,)
    ]


def test_first_refresh_requires_population_file(warehouse, landing):
    with pytest.raises(ValueError, match="no population yet"):
        refresh.refresh(warehouse, landing, None, JAN, JAN)


@pytest.mark.parametrize("stage", ["quarantine", "monthly", "prescriptions", "series"])
def test_failed_monthly_run_completes_on_retry(
    warehouse, landing, release, failing_publish, stage
):
    write_landing_extract(landing, "EPD_201401", extract_line(3), extract_line(4))
    with failing_publish(stage):
        refresh.monthly_run(warehouse, landing, release, JAN, JAN)
    refresh.monthly_run(warehouse, landing, release, JAN, JAN)
    exported = {
        path.stem: path.read_text()
        for path in Path(warehouse.export_folder).glob("*.csv")
    }
    assert exported.keys() == {cohort.id for cohort in STANDARD_COHORTS}
    assert exported["lqd_spending-0501"].splitlines()[1:] == ["0,2014-01-01,7,3.5"]


def store_facts(warehouse, rows, population_by_year):
    warehouse.monthly.replace_all(monthly_rollup(make_raw_df(warehouse.spark, rows)))
    refresh.rebuild_facts(
        warehouse, make_population_df(warehouse.spark, population_by_year)
    )


def test_empty_result_overwrites_existing_cohort_series(warehouse):
    store_facts(warehouse, [raw_row(), raw_row(bnf_code="0502010B0")], {2019: 1000})
    refresh.extract_cohorts(warehouse, [AMOXICILLIN, ANTIFUNGALS])
    store_facts(warehouse, [raw_row(bnf_code="0101")], {2019: 1000})
    refresh.extract_cohorts(warehouse, [ANTIFUNGALS])
    assert collect_sorted_tuples(warehouse.series.read(), "cohort") == [
        (AMOXICILLIN.id,)
    ]


def test_run_sql_exposes_fact_and_cohort_views_and_binds_parameters(warehouse):
    store_facts(warehouse, [raw_row(items=6)], {2019: 4000})
    refresh.extract_cohorts(warehouse)
    statement = "SELECT count(*) FROM prescriptions WHERE bnf_section_code = :section"
    assert views.run_sql(warehouse, statement, {"section": "0501"}).first() == (1,)
    assert views.run_sql(warehouse, statement, {"section": "' OR '' = '"}).first() == (
        0,
    )
    assert views.run_sql(
        warehouse, "SELECT ItemsPer1000 FROM spending_0501"
    ).first() == (1.5,)
    assert views.run_sql(warehouse, "SELECT * FROM lqd_spending_0502").collect() == []


def test_register_views_rejects_view_name_collisions(warehouse):
    warehouse.series.replace(warehouse.series.read(), ["a-b", "A_b"])
    with pytest.raises(ValueError, match="would hide"):
        views.register_views(warehouse)


def test_load_pending_uses_lowest_issue_and_skips_loaded_months(spark, warehouse):
    issues.load_pending(
        warehouse, make_raw_df(spark, [raw_row(JAN, items=1)], REISSUES_SCHEMA)
    )
    stats_before = get_file_stats(warehouse.monthly.root)
    incoming_rows = [
        raw_row(JAN, items=10, issue_no=2),
        raw_row(FEB, items=30, issue_no=3),
        raw_row(FEB, items=50, issue_no=5),
        raw_row(MAR, practice_code=None),
        raw_row(MAR, issue_no=2),
    ]
    report = issues.load_pending(
        warehouse, make_raw_df(spark, incoming_rows, REISSUES_SCHEMA)
    )
    assert collect_sorted_tuples(ingest.describe_load(warehouse, report)) == [
        (JAN, "skipped", 1, 1, 1),
        (FEB, "loaded", 3, 1, 30),
        (MAR, "loaded", 1, 0, 0),
    ]
    assert stats_before.items() <= get_file_stats(warehouse.monthly.root).items()


def test_reload_revised_overwrites_entire_months_and_is_idempotent(spark, warehouse):
    initial_rows = [
        raw_row(JAN),
        raw_row(FEB),
        raw_row(FEB, bnf_code="0101"),
        raw_row(MAR),
    ]
    issues.load_pending(warehouse, make_raw_df(spark, initial_rows, REISSUES_SCHEMA))
    reissued_rows = [
        raw_row(FEB, items=4, issue_no=4),
        raw_row(FEB, items=2, issue_no=2),
        raw_row(MAR, practice_code="Y998", issue_no=2),
    ]
    assert issues.reload_revised(
        warehouse, make_raw_df(spark, reissued_rows, REISSUES_SCHEMA)
    ).loaded == [FEB, MAR]
    stats_before = get_file_stats(warehouse.monthly.root)
    assert (
        issues.reload_revised(
            warehouse, make_raw_df(spark, reissued_rows[1:], REISSUES_SCHEMA)
        ).loaded
        == []
    )
    assert get_file_stats(warehouse.monthly.root) == stats_before
    rows = collect_sorted_tuples(
        issues.read_monthly_with_issues(warehouse), "month", "items", "issue_no"
    )
    assert rows == [(JAN, 1, 1), (FEB, 4, 4)]


def test_practice_level_overwrite_preserves_other_months(spark, warehouse):
    store_practice_level(
        warehouse, make_raw_df(spark, map(raw_row, (JAN, JAN, FEB, MAR)))
    )
    replacement_rows = [raw_row(FEB, items=8), raw_row(MAR, practice_code=None)]
    store_practice_level(warehouse, make_raw_df(spark, replacement_rows))
    rows = collect_sorted_tuples(warehouse.practice_level.read(), "month_key", "items")
    assert rows == [("EPD_201401", 1), ("EPD_201401", 1), ("EPD_201402", 8)]


def test_practice_level_write_avoids_many_small_files(spark, warehouse):
    raw_df = make_raw_df(
        spark, [raw_row(month_start) for month_start in (JAN, FEB, MAR, APR, MAY) * 40]
    )
    store_practice_level(warehouse, raw_df.repartition(10))
    stored_df = warehouse.practice_level.read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (200, 5)


def test_merge_reissued_series_is_idempotent(spark, warehouse, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse.series.replace_all(cohort_series(dataset.rows(), dataset.population()))

    def merge_reissues():
        reissues_df = dataset.table("epd_reissues")
        report_df = issues.merge_reissued_series(
            warehouse, reissues_df, dataset.population()
        )
        expected_df = report_df.where("action != 'deleted'").drop("action")
        assert collect_sorted_tuples(warehouse.series.read()) == collect_sorted_tuples(
            expected_df
        )
        return {row.action for row in report_df.collect()}, collect_sorted_tuples(
            expected_df
        )

    first_actions, merged_rows = merge_reissues()
    assert first_actions == {"inserted", "updated", "deleted", "unchanged"}
    assert merge_reissues() == ({"unchanged"}, merged_rows)


def test_population_release_rewrites_only_changed_years(
    spark, warehouse, failing_publish
):
    store_facts(
        warehouse,
        [raw_row(f"{y}-01") for y in (2014, 2015, 2016)],
        {2014: 10, 2015: 20},
    )
    files_before = warehouse.prescriptions.read([2014]).inputFiles()
    release_df = make_population_df(spark, {2014: 10, 2015: 21, 2016: 30})
    with failing_publish("population"):
        population_release.apply_release(warehouse, release_df)
    changes_df = population_release.apply_release(warehouse, release_df)
    assert collect_sorted_tuples(changes_df) == [(2015, 20, 21), (2016, None, 30)]
    assert collect_sorted_tuples(warehouse.population.read()) == collect_sorted_tuples(
        release_df
    )
    assert collect_sorted_tuples(
        warehouse.prescriptions.read(), "year", "population"
    ) == collect_sorted_tuples(release_df)
    assert warehouse.prescriptions.read([2014]).inputFiles() == files_before
    assert population_release.apply_release(warehouse, release_df).collect() == []


def test_dictionary_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    df = Dataset(spark, awkward_dir).rows().where("year(month) IN (2013, 2014, 2024)")
    in_order = DrugDictionary(spark, str(tmp_path / "in_order"))
    assert in_order.merge(df) == [2013, 2014, 2024]
    out_of_order = DrugDictionary(spark, str(tmp_path / "shuffled"))
    merged_years = [
        out_of_order.merge(df.where(f"year(month) = {y}"))
        for y in (2024, 2013, 2024, 2014)
    ]
    assert merged_years == [[2024], [2013], [], [2014]]
    assert collect_sorted_tuples(out_of_order.read()) == collect_sorted_tuples(
        in_order.read()
    )


def test_quarantine_is_idempotent(spark, tmp_path):
    files_df = create_local_dataframe(
        spark, [(1, "any", None, "A,ITEMS", None)], INPUT_TABLES["epd_files"]
    )
    # The malformed lines are synthetic.
    rows = [(n, 1, line) for n, line in enumerate(["x,1", "x,y", "x,y", ""])]
    lines_df = create_local_dataframe(spark, rows, INPUT_TABLES["epd_lines"])
    for _ in range(2):
        quarantined_df = quarantine(files_df, lines_df, str(tmp_path))
    assert (
        collect_sorted_tuples(quarantined_df, "line", "reason")
        == [("x,y", "bad_number")] * 2
    )


def test_dictionary_merges_new_months_of_existing_year_after_failure(
    spark, tmp_path, failing_publish
):
    dictionary = DrugDictionary(spark, str(tmp_path))
    january_row = raw_row("2024-01", bnf_code="A")
    dictionary.merge(make_prescribing_df(spark, [january_row]))
    march_rows = [
        raw_row("2024-03", bnf_code=code, bnf_description="New", items=5)
        for code in "AB"
    ]
    updated_df = make_prescribing_df(spark, [january_row, *march_rows])
    with failing_publish("years"):
        dictionary.merge(updated_df)
    assert dictionary.merge(updated_df) == [2024]
    assert collect_sorted_tuples(dictionary.read()) == [
        ("A", "New", month("2024-01"), month("2024-03"), 2, 6),
        ("B", "New", month("2024-03"), month("2024-03"), 1, 5),
    ]
    stats_before = get_file_stats(tmp_path)
    assert (
        dictionary.merge(updated_df) == [] and get_file_stats(tmp_path) == stats_before
    )


def test_backfill_without_end_month_loads_through_latest_extract(warehouse, landing):
    for name in ("EPD_202302", "EPD_202303", "EPD_202305"):
        write_landing_extract(landing, name, extract_line(1))
    report = ingest.backfill(warehouse, landing, first=month("2023-02"))
    assert report.loaded == [month("2023-02"), month("2023-03"), month("2023-05")]
    assert list(report.failed) == [month("2023-04")]


def test_quoted_carriage_return_does_not_end_line(warehouse, landing):
    write_landing_extract(
        landing, "EPD_201401", extract_line(3, name='"two\rparts"') + "\r"
    )
    ingest.backfill(warehouse, landing)
    assert collect_sorted_tuples(warehouse.monthly.read(), "bnf_name", "items") == [
        ("two\rparts", 3)
    ]
    assert warehouse.quarantine.read().isEmpty()


def test_missing_fact_table_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="not been built"):
        refresh.refresh_series(warehouse)
    with pytest.raises(FileNotFoundError, match="not been built"):
        Publication(warehouse.prescriptions, str(tmp_path / "plain")).publish()
    with pytest.raises(PySparkException, match="prescriptions"):
        views.run_sql(warehouse, "SELECT * FROM prescriptions")
    assert not get_file_stats(tmp_path)


def test_publish_replaces_previous_output_and_preserves_unrelated_files(
    warehouse, tmp_path
):
    output_dir = tmp_path / "plain"
    readme_path = write_landing_extract(output_dir, "_README")
    store_facts(warehouse, [raw_row(items=1)], {2019: 1000})
    Publication(warehouse.prescriptions, str(output_dir)).publish()
    (previous_file_name,) = (path.name for path in output_dir.glob("*.parquet"))
    publication = Publication(warehouse.prescriptions, str(output_dir))
    for items in (2, 3):
        store_facts(warehouse, [raw_row(items=items)], {2019: 1000})
        publication.publish()
    assert len(publication.expire()) == 1 and publication.expire() == []
    assert [Path(path).name for path in publication.superseded()] == [
        previous_file_name
    ]
    assert [
        (row["year"], row["items"]) for row in pq.read_table(output_dir).to_pylist()
    ] == [(2019, 3)]
    assert readme_path.exists() and len(list(output_dir.rglob("*.parquet"))) == 1


def test_failed_publish_preserves_previous_output(warehouse, tmp_path, monkeypatch):
    publication = Publication(warehouse.prescriptions, f"{tmp_path}/plain")
    original_move = FileSystem.move
    store_facts(warehouse, [raw_row(items=1)], {2019: 1000})
    publication.publish()
    store_facts(warehouse, [raw_row(items=2)], {2019: 1000})

    def fail_for_new_files(fs, source, target):
        if "/parts/" in source:
            raise OSError("simulated outage")
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", fail_for_new_files)
    with pytest.raises(OSError, match="simulated outage"):
        publication.publish()
    assert collect_sorted_tuples(publication.read(), "items") == [(1,)]


def test_monthly_run_refreshes_saved_cohorts(spark, warehouse, landing, tmp_path):
    def save_definitions(**predicates):
        rows = [
            (f"{name}.csv", None, None, predicate)
            for name, predicate in predicates.items()
        ]
        return list(
            save_cohorts(
                warehouse,
                create_local_dataframe(spark, rows, INPUT_TABLES["cohort_defs"]),
            )
        )

    release_path = write_population_release(tmp_path / "release.csv", [(2014, 1000)])
    assert save_definitions(
        big="items > 5", all="month >= '2014-01-01'", bad="items = 'x'"
    ) == ["bad.csv"]
    write_landing_extract(landing, "EPD_201401", extract_line(7))
    refresh.monthly_run(warehouse, landing, release_path)
    assert save_definitions(big="items > 50", all="(") == ["all.csv"]
    write_landing_extract(landing, "EPD_201402", extract_line(2))
    refresh.monthly_run(warehouse, landing, release_path)
    assert collect_sorted_tuples(read_saved_series(warehouse), "cohort", "items") == [
        ("all.csv", 2),
        ("all.csv", 7),
    ]
    assert len(Path(warehouse.export_folder, "big.csv").read_text().splitlines()) == 1


def test_series_history_supports_point_in_time_queries(spark, tmp_path):
    def make_received_row(day, **overrides):
        return raw_row(received_at=datetime(2019, 3, day, 23, 59), **overrides)

    rows = [
        make_received_row(1, items=5),
        make_received_row(2, items=0),
        make_received_row(3, items=2),
        make_received_row(6, items=90),
    ]
    rows += [
        make_received_row(5, issue_no=3, practice_code="Y998"),
        make_received_row(7, issue_no=3, items=None),
    ]
    rows += [make_received_row(8, issue_no=2, items=40)]
    history = SeriesHistory(spark, str(tmp_path))
    history.rebuild(make_raw_df(spark, rows, REISSUES_SCHEMA), [AMOXICILLIN])
    versions_df = history.read().selectExpr(
        "day(valid_from)", "day(valid_to)", "issue_no", "items"
    )
    assert collect_sorted_tuples(versions_df) == [
        (1, 3, 1, 5),
        (3, 5, 1, 7),
        (7, None, 3, 0),
    ]
    snapshots = [
        collect_sorted_tuples(history.as_of(date(2019, 3, day)), "items")
        for day in (2, 3, 5, 30)
    ]
    assert snapshots == [[(5,)], [(7,)], [], [(0,)]]
