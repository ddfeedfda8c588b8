"""Tests for auxiliary job outputs, error handling and failure recovery."""

import pyarrow.parquet as pq
import pytest
from dockhour.errors import MissingInputError
from dockhour.jobs import all_jobs
from dockhour.plans import coverage, exploration, refresh, views
from dockhour.plans.inputs import YEARS_SETTING
from dockhour.sources import sinks
from dockhour.sql_statements import sql_for
from tests.building import (
    read_csv_records,
    list_parquet_files,
    hour_at,
    report_row,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_same_table, run_sql
from tests.stopping import SimulatedFailure, stop_at_call


@pytest.mark.parametrize("name", all_jobs())
def test_every_job_raises_with_missing_input_path(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match=tmp_path.name):
        all_jobs()[name](spark, str(tmp_path))


@pytest.mark.parametrize(
    "name", ["ml_features_build", "status_to_gold_run", "stream_gold_upsert"]
)
def test_valid_years_are_configurable(spark, configure, odd_dir, name):
    configure({YEARS_SETTING: "2025-2026"})
    hours = collect_sorted_rows(all_jobs()[name](spark, odd_dir), "time_hour")
    assert {time.year for (time,) in hours} == {2025, 2026}


def test_base_views_match_flagged_rows(spark, medium_dir, tmp_path):
    flagged_df = views.reliable_station_views(spark, medium_dir, tmp_path)
    for name in ("bi", "ml"):
        base_df = spark.read.parquet(str(tmp_path / f"{name}_base"))
        assert_same_table(
            base_df, flagged_df.filter(f"in_{name}_view = 1").select(base_df.columns)
        )


def test_station_reports_have_correct_totals_and_sort_order(
    spark, medium_dir, tmp_path
):
    n_stations = coverage.station_coverage_tags(spark, medium_dir, tmp_path).count()
    tag_counts = read_csv_records(tmp_path / "station_coverage_tags_report.csv")
    assert sum(int(row["n_stations"]) for row in tag_counts) == n_stations
    exploration.most_variable_stations(spark, medium_dir, tmp_path)
    stddevs = [
        float(row["std_bikes"] or -1)
        for row in read_csv_records(tmp_path / "most_variable_stations.csv")
    ]
    assert stddevs == sorted(stddevs, reverse=True)


def test_failed_run_resumes_from_completed_layers(spark, odd_dir, tmp_path):
    job = refresh.status_to_gold_run
    with stop_at_call(sinks, "write_parquet", 2, after=True), pytest.raises(
        SimulatedFailure
    ):
        job(spark, odd_dir, tmp_path)
    silver_files = list_parquet_files(tmp_path / "silver")
    unvalidated_gold_files = list_parquet_files(tmp_path / "gold")
    assert_same_table(job(spark, odd_dir, tmp_path), run_sql(sql_for(job), odd_dir))
    assert silver_files and list_parquet_files(tmp_path / "silver") == silver_files
    assert list_parquet_files(tmp_path / "gold").isdisjoint(unvalidated_gold_files)


def test_layers_are_rebuilt_when_the_input_changes(spark, tmp_path):
    def run_pipeline(*reports):
        data_dir = write_tables(
            tmp_path / "in", status_reports=reports, weather_hours=[], holiday_days=[]
        )
        return collect_sorted_rows(
            refresh.status_to_gold_run(spark, data_dir, tmp_path),
            "bikes_available_mean",
            "obs_count",
        )

    first_report = report_row(1, "2024-01-31T10:00", 4)
    late_report = report_row(1, "2024-01-31T10:30", 8, month=202402)
    assert run_pipeline(first_report) == [(4, 1)]
    assert run_pipeline(
        first_report,
        late_report,
        report_row(1, "1970-01-01T00:00", 1),
        report_row(None, "2024-01-31T10:00", 1),
    ) == [(6, 2)]
    assert list(read_csv_records(tmp_path / "removed_reports.csv")[0].values()) == [
        "4",
        "1",
        "1",
    ]
    assert read_csv_records(tmp_path / "merged_keys.csv")[0]["dup_keys"] == "1"
