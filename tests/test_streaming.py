"""Test that streaming output matches batch results across batch splits, failures and restarts."""

import os
import random
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from rxtrends import schemas
from rxtrends.dataset import Dataset, with_first_issue
from rxtrends.expected import expected_sql
from rxtrends.streaming.landed_files import LandingWatcher
from rxtrends.streaming.running_totals import ArrivalMonitor, LatestIssueTotals
from rxtrends.streaming.surge_alerts import (
    SurgeAlerts,
    select_antibacterial_arrivals,
    compute_baseline_totals,
    find_surges,
)
from tests.awkward import make_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    extract_line,
    write_landing_extract,
    month,
    make_raw_df,
    raw_row,
    collect_sorted_tuples,
    write_parquet,
)

STREAMED_TABLES = ("epd_raw", "epd_reissues")
NUM_CHUNKS = 4


class StreamReplay:
    """Replay the edge-case tables, delivering raw rows and reissues in shuffled chunks."""

    def __init__(self, spark, data_dir):
        self.folder = data_dir
        self.data = Dataset(spark, str(data_dir))
        tables = make_edge_case_tables()
        self._rows = {name: tables.pop(name) for name in STREAMED_TABLES}
        for rows in self._rows.values():
            random.Random(3).shuffle(rows)
        write_tables(data_dir, tables)

    def deliver(self, *chunk_ids):
        for name, rows in self._rows.items():
            for chunk_id in chunk_ids:
                path = self.folder / f"{name}.parquet" / f"{chunk_id}.parquet"
                write_parquet(
                    path, rows[chunk_id::NUM_CHUNKS], schemas.INPUT_TABLES[name]
                )

    def stream(self, table_name="epd_raw"):
        return self.data.stream(table_name, files_per_batch=1)

    def run(self, start_query, failure_context):
        """Run the query three times: a success, a failure, then a multi-batch recovery."""
        self.deliver(0)
        start_query().awaitTermination()
        self.deliver(1)
        with failure_context:
            start_query().awaitTermination()
        self.deliver(2, 3)
        start_query().awaitTermination()

    def assert_result(self, actual_df, query_name):
        assert_matches_sql(
            actual_df, self.folder, expected_sql("rxtrends.streaming", query_name)
        )


@pytest.fixture
def replay(spark, tmp_path):
    return StreamReplay(spark, tmp_path / "tables")


@pytest.fixture(params=[False, True], ids=["before publishing", "after publishing"])
def failure(failing_publish, request):
    """Force a micro-batch retry by failing before or after its output is committed."""
    return partial(failing_publish, afterwards=request.param)


def test_latest_issue(spark, replay, tmp_path, failure):
    totals = LatestIssueTotals(spark, str(tmp_path / "totals"))
    replay.run(
        lambda: totals.follow(
            with_first_issue(replay.stream(), replay.stream("epd_reissues"))
        ),
        failure("totals"),
    )
    replay.assert_result(totals.read(), "stream_latest_issue")


def test_arrival_monitor(spark, replay, tmp_path, failure):
    monitor = ArrivalMonitor(spark, str(tmp_path / "monitor"))
    replay.run(lambda: monitor.follow(replay.stream()), failure("monitor"))
    replay.assert_result(monitor.read(), "stream_arrival_monitor")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("failing_table", ["arrivals", "alerts"])
def test_surge_alerts(spark, replay, tmp_path, failure, failing_table):
    alerts = SurgeAlerts(spark, str(tmp_path / "surges"))
    replay.run(lambda: alerts.follow(replay.stream()), failure(failing_table))
    replay.assert_result(alerts.read(), "stream_surge_alerts")


@pytest.mark.parametrize("usual", [2, 2**60])
def test_alert_fires_only_above_150_percent_of_baseline(spark, usual):
    rows = [raw_row(f"{year}-01", items=usual) for year in range(2014, 2020)]
    for second, items in enumerate([usual * 3 // 2, 1, usual]):
        rows.append(
            raw_row(
                "2020-01", items=items, received_at=datetime(2020, 3, 1, 0, 0, second)
            )
        )
    arrivals_df = select_antibacterial_arrivals(make_raw_df(spark, rows))
    alerts_df = find_surges(arrivals_df, compute_baseline_totals(arrivals_df))
    assert collect_sorted_tuples(alerts_df, F.second("alert_at"), "items_at_alert") == [
        (1, usual * 3 // 2 + 1)
    ]


def test_surge_batch_reads_only_affected_month_partitions(spark, tmp_path):
    alerts = SurgeAlerts(spark, str(tmp_path / "surges"))

    def write_and_process(filename, rows):
        write_parquet(tmp_path / "epd_raw.parquet" / filename, rows, schemas.RAW)
        alerts.follow(
            Dataset(spark, str(tmp_path)).stream("epd_raw")
        ).awaitTermination()

    baseline_rows = [
        raw_row(year_month, items=6) for year_month in ("2019-01", "2019-02")
    ]
    write_and_process(
        "first", [*baseline_rows, raw_row("2020-01", items=2), raw_row("2020-02")]
    )
    # Deliberately corrupt the January partitions so any job that reads them fails.
    for partition_dir in ("month=2020-01-01", "month_num=1"):
        (path,) = tmp_path.rglob(f"{partition_dir}/*.parquet")
        path.write_text("damaged")
    write_and_process("second", [raw_row("2020-02")])
    assert collect_sorted_tuples(alerts.read(), F.month("month"), "items_at_alert") == [
        (1, 2),
        (2, 2),
    ]


def write_extract_with_mtime(mtime, *args, **kwargs):
    os.utime(write_landing_extract(*args, **kwargs), (mtime, mtime))


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_loads_each_month_from_first_valid_file(warehouse, landing, files_per_batch):
    write_extract_with_mtime(
        100, landing, "z/EPD_201401", "P,1", header="PRACTICE_CODE,ITEMS"
    )
    write_extract_with_mtime(200, landing, "y y/EPD_201401", extract_line(2))
    write_extract_with_mtime(300, landing, "x/EPD_201401", extract_line(3))
    write_extract_with_mtime(400, landing, "EPD_201402_DRAFT", extract_line(4))
    write_extract_with_mtime(500, landing, "EPD_201403/part-0", extract_line(5))
    write_extract_with_mtime(600, landing, "EPD_201403/part-1", extract_line(6))
    watcher = LandingWatcher(warehouse)
    watcher.follow(landing, files_per_batch).awaitTermination()
    loaded_rows = collect_sorted_tuples(warehouse.monthly.read(), "month", "items")
    assert loaded_rows == [(month("2014-01"), 2), (month("2014-03"), 11)]
    file_statuses = collect_sorted_tuples(watcher.deliveries(), "path", "verdict")
    assert [
        (path.partition("/landing/")[2], status) for path, status in file_statuses
    ] == [
        ("EPD_201402_DRAFT", "unusable"),
        ("EPD_201403", "loaded"),
        ("x/EPD_201401", "ignored"),
        ("y y/EPD_201401", "loaded"),
        ("z/EPD_201401", "unusable"),
    ]


@pytest.mark.parametrize("failing_table", ["deliveries", "monthly"])
def test_watcher_loads_each_month_exactly_once_after_restart(
    warehouse, landing, failing_publish, failing_table
):
    watcher = LandingWatcher(warehouse)
    write_landing_extract(landing, "EPD_201401", extract_line(1))
    watcher.follow(landing).awaitTermination()
    write_extract_with_mtime(1_000_000_000, landing, "EPD_201402", extract_line(2))
    with failing_publish(failing_table):
        watcher.follow(landing).awaitTermination()
    watcher.follow(landing).awaitTermination()
    assert collect_sorted_tuples(warehouse.monthly.read(), "items") == [(1,), (2,)]
    assert collect_sorted_tuples(watcher.deliveries(), "verdict") == [("loaded",)] * 2


def test_loads_corrected_file_and_reports_late_part_file(warehouse, landing):
    watcher = LandingWatcher(warehouse)
    write_extract_with_mtime(
        100, landing, "EPD_201401", "P,1", header="PRACTICE_CODE,ITEMS"
    )
    write_extract_with_mtime(200, landing, "EPD_201402/part-0", extract_line(1))
    watcher.follow(landing).awaitTermination()
    write_extract_with_mtime(300, landing, "EPD_201401", extract_line(7))
    write_extract_with_mtime(400, landing, "EPD_201402/part-1", extract_line(10))
    for _ in range(2):
        watcher.follow(landing).awaitTermination()
    assert collect_sorted_tuples(
        warehouse.monthly.read(), F.month("month"), "items"
    ) == [(1, 7), (2, 1)]
    *earlier_deliveries, late_delivery = collect_sorted_tuples(
        watcher.deliveries(), "modified", "verdict", "reason"
    )
    assert [status for _, status, _ in earlier_deliveries] == [
        "unusable",
        "loaded",
        "loaded",
    ]
    assert late_delivery[1] == "ignored" and "gained a part" in late_delivery[2]
