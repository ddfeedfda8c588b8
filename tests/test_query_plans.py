"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from dockhour.operators.sampling import sample_rows
from dockhour.plans import exploration, ingest, monitoring, views
from dockhour.plans.inputs import Inputs
from dockhour.sources.status_csv import build_manifest_from_lines, parse_status_lines
from dockhour.sources.tables import with_reading_order
from dockhour.sql_statements import sql_for
from dockhour.streaming.status_files import read_lines_at_locations
from tests import odd_tables
from tests.building import hour_at, write_rows, write_tables
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scan(plan, table_name):
    return next(
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    )


def test_training_table_shuffles_facts_twice_and_sorts_once(spark, medium_dir, plan_of):
    plan = plan_of(Inputs(spark, medium_dir).features())
    assert plan.count("Exchange hashpartitioning(station_id") == 2
    assert plan.count("Sort [") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "partial_min_by" in plan and "SortAggregate" not in plan


def test_report_scan_uses_predicate_pushdown_and_column_pruning(
    spark, medium_dir, plan_of
):
    scan = find_file_scan(
        plan_of(exploration.holiday_effect_by_hour(spark, medium_dir)), "status_reports"
    )
    assert "GreaterThanOrEqual(last_reported" in scan
    assert scan.endswith(
        "struct<station_id:bigint,last_reported:bigint,bikes_available:int>"
    )


def test_control_totals_read_only_key_columns_and_skip_lags(spark, medium_dir, plan_of):
    plan = plan_of(views.bi_view_totals(spark, medium_dir))
    assert find_file_scan(plan, "station_hours").endswith(
        "struct<station_id:bigint,time_hour:timestamp_ntz>"
    )
    assert "Window" not in plan


def test_monitoring_pushes_down_first_forecast_time_filter(spark, medium_dir, plan_of):
    scan = find_file_scan(
        plan_of(monitoring.forecast_segment_errors(spark, medium_dir)), "station_hours"
    )
    assert "GreaterThanOrEqual(time_hour,2025-" in scan


def test_sampling_avoids_shuffle_sort_and_limit(spark, medium_dir, plan_of):
    plan = plan_of(sample_rows(Inputs(spark, medium_dir).hours(), 1_000, ["row_id"]))
    assert not re.search("Exchange|Sort|TakeOrdered|Limit", plan)


def test_json_is_not_reparsed_in_filters(spark, medium_dir, plan_of):
    plan = plan_of(ingest.snapshot_capacity_check(spark, medium_dir))
    assert "from_json" in plan and not re.search("Filter.*from_json", plan)


def test_status_csv_is_scanned_once_and_shuffled_only_by_block(
    spark, medium_dir, plan_of
):
    lines_df = parse_status_lines(Inputs(spark, medium_dir).table("status_files"))
    plan = plan_of(build_manifest_from_lines(lines_df))
    assert plan.count("FileScan") == 1 and not re.search("Exchange.*station_id", plan)

    files_df = with_reading_order(
        spark.read.parquet(f"{medium_dir}/status_files.parquet"), "place"
    )
    plan = plan_of(read_lines_at_locations(files_df))
    assert len(re.findall("FileScan.*csv_text", plan)) == 1
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", plan)
    assert shuffle_keys == [("file_name", "start")]


def test_dimension_joins_work_without_broadcast(spark, odd_dir, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = exploration.dashboard_daily_kpis
    assert "Broadcast" not in plan_of(job(spark, odd_dir))
    assert_same_table(job(spark, odd_dir), run_sql(sql_for(job), odd_dir))


def test_skewed_forecast_key_triggers_aqe_skew_join(
    spark, configure, tmp_path, plan_of
):
    tables = odd_tables.all_tables()
    base_forecasts = tables.pop("forecast_log")
    data_dir = write_tables(tmp_path, **tables)
    for file_index in range(4):
        skewed_forecasts = [
            (n, "ridge", 1, odd_tables.HOURS[-30], n / 7, hour_at(0))
            for n in range(1_000 + file_index, 9_000, 4)
        ]
        write_rows(
            tmp_path / "forecast_log.parquet" / f"{file_index}.parquet",
            "forecast_log",
            base_forecasts[file_index::4] + skewed_forecasts,
        )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    job = monitoring.forecast_segment_errors
    errors_df = job(spark, data_dir)
    assert_same_table(errors_df, run_sql(sql_for(job), data_dir))
    assert "SortMergeJoin(skew=true) [station_id" in plan_of(errors_df)
