"""End-to-end CLI tests, from landing files to printed results."""

import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from rxtrends import schemas
from rxtrends.cli import main
from rxtrends.commands import discover_queries
from tests.support import (
    REISSUES_SCHEMA,
    extract_line,
    write_landing_extract,
    raw_row,
    write_parquet,
    write_population_release,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_relative_paths_and_spark_config_in_subprocess(tmp_path):
    write_landing_extract(tmp_path / "in", "EPD_201401", extract_line(7))
    write_population_release(tmp_path / "release.csv", [(2014, 2000)])
    write_landing_extract(
        tmp_path / "out/export", "spending-05.csv", header="an earlier export"
    )
    command = "--master local[2] --conf spark.checkpoint.dir=shared run --last 2014-01"
    command += " --landing in --population release.csv --output out/"
    environment = {**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])}
    arguments = [sys.executable, "-m", "rxtrends", *command.split()]
    subprocess.run(arguments, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert Path(tmp_path, "out/export/spending-05.csv").read_text().endswith(",7,3.5\n")
    assert Path(tmp_path, "shared").is_dir()


def test_monthly_run_output_is_queryable(tmp_path, landing, capsys):
    write_landing_extract(landing, "EPD_201401", extract_line(7))
    release_path = write_population_release(
        tmp_path / "release.csv", [(2014, 2000), (2022, 1)]
    )
    output_args = ["--output", str(tmp_path / "out")]
    run_args = [
        "--landing",
        landing,
        "--population",
        release_path,
        "--assume",
        *output_args,
    ]

    assert main(["run", "--last", "2014-02", *run_args]) == 1
    assert "1 loaded, 0 skipped, 1 failed" in capsys.readouterr().out

    assert main(["matrix", "spending-0501", *output_args]) == 0
    assert "|Jan   |3.5  |" in capsys.readouterr().out

    statement = (
        "SELECT sum(items) * 100 FROM prescriptions WHERE bnf_chapter_code = :chapter"
    )
    assert main(["sql", statement, "--param", "chapter=05", *output_args]) == 0
    assert "|700 " in capsys.readouterr().out


def test_stages_run_individually_with_custom_cohorts(tmp_path, landing):
    for month_num in (1, 2, 3):
        write_landing_extract(landing, f"EPD_20140{month_num}", extract_line(month_num))
    release_path = write_population_release(tmp_path / "release.csv", [])
    definitions = [{"filename": "oral.csv", "condition_sql": "bnf_name LIKE '%ORAL%'"}]
    write_parquet(
        tmp_path / "defs.parquet", definitions, schemas.INPUT_TABLES["cohort_defs"]
    )
    for command in (
        ["ingest", "2014", "1", "--landing", landing],
        ["backfill", "--landing", landing, "--last", "2014-02"],
        ["watch", "--landing", landing],
        ["rebuild", "--population", release_path, "--assume", "2014=1000"],
        ["extract", "--definitions", str(tmp_path / "defs.parquet")],
    ):
        assert main([*command, "--output", str(tmp_path / "out")]) == 0
    csv_rows = Path(tmp_path, "out/export/oral.csv").read_text().splitlines()[1:]
    assert csv_rows == [
        "0,2014-01-01,1,1.0",
        "1,2014-02-01,2,2.0",
        "2,2014-03-01,3,3.0",
    ]


def test_extract_rejects_only_cohorts_with_invalid_names(tmp_path, capsys):
    names = ["../outside.csv", "Spending_05.csv", "population.csv", "fine.csv"]
    definitions = [
        {"filename": name, "condition_sql": "bnf_code = '05'"} for name in names
    ]
    write_parquet(
        tmp_path / "defs.parquet", definitions, schemas.INPUT_TABLES["cohort_defs"]
    )
    release_path = write_population_release(tmp_path / "release.csv", [])
    assert (
        main(
            ["rebuild", "--population", release_path, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    command = ["extract", "--definitions", str(tmp_path / "defs.parquet")]
    assert main([*command, "--output", str(tmp_path / "out")]) == 1
    assert "3 rejected" in capsys.readouterr().out
    assert len(list(Path(tmp_path, "out/export").glob("*.csv"))) == 17


def test_export_reflects_reissue_and_new_population_release(tmp_path, landing, capsys):
    # The malformed line is synthetic.
    write_landing_extract(landing, "EPD_201401", extract_line(7), "damaged")
    reissue_rows = [raw_row("2014-01", items=9, issue_no=2)]
    write_parquet(
        tmp_path / "tables/epd_reissues.parquet", reissue_rows, REISSUES_SCHEMA
    )
    for command in (
        ["ingest", "2014", "1", "--landing", landing],
        ["sql", "SELECT line, reason FROM quarantine"],
        ["reissue", "--data", str(tmp_path / "tables")],
        [
            "rebuild",
            "--population",
            write_population_release(tmp_path / "old.csv", [(2014, 1000)]),
        ],
        ["release", write_population_release(tmp_path / "new.csv", [(2014, 2000)])],
        ["run", "--landing", landing, "--last", "2014-01"],
    ):
        assert main([*command, "--output", str(tmp_path / "out")]) == 0
    assert "|damaged|bad_shape|" in capsys.readouterr().out
    csv_rows = Path(tmp_path, "out/export/spending-05.csv").read_text().splitlines()[1:]
    assert csv_rows == ["0,2014-01-01,9,4.5"]


def test_publishes_parquet_and_lists_superseded_data(spark, tmp_path, landing, capsys):
    write_landing_extract(landing, "EPD_201401", extract_line(7))
    release_path = write_population_release(tmp_path / "release.csv", [(2014, 2000)])
    output_args = ["--output", str(tmp_path / "out")]
    publish_dir = str(tmp_path / "plain")
    input_args = ["--landing", landing, "--population", release_path]
    for command in (
        ["run", *input_args, "--publish", publish_dir],
        ["rebuild"],
        ["publish", publish_dir],
    ):
        assert main([*command, *output_args]) == 0
    assert spark.read.parquet(publish_dir).select("items").collect() == [(7,)]
    capsys.readouterr()
    assert main(["superseded", "--published", publish_dir, *output_args]) == 0
    listed_names = re.findall(
        "prescriptions|population|plain.superseded", capsys.readouterr().out
    )
    assert listed_names == ["prescriptions", "population", "plain.superseded"]


def test_stream_resumes_from_checkpoint(tmp_path, capsys):
    path_args = ["--data", str(tmp_path / "tables"), "--output", str(tmp_path / "out")]
    for index, items in enumerate([300, 45]):
        path = tmp_path / f"tables/epd_raw.parquet/{index}.parquet"
        write_parquet(path, [raw_row(items=items)], schemas.RAW)
        assert main(["follow", "stream_arrival_monitor", *path_args]) == 0
    assert "|345 " in capsys.readouterr().out


def test_catalogue_lists_every_builtin_query():
    catalogue = Path(__file__).parents[1].joinpath("docs/queries.md").read_text("utf-8")
    assert (
        set(re.findall(r"^\| `(\w+)` \|", catalogue, re.MULTILINE))
        == discover_queries().keys()
    )


def test_builtin_query_can_be_listed_and_saved(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "items_per_1000 " in capsys.readouterr().out
    result_path = str(tmp_path / "result")
    assert (
        main(["query", "items_per_1000", "--data", awkward_dir, "--save", result_path])
        == 0
    )
    assert spark.read.parquet(result_path).columns == [
        "date",
        "items",
        "items_per_1000",
    ]
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", awkward_dir])
