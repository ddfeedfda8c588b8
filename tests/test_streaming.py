"""Test that streaming output matches batch results across micro-batches, restarts and replays."""

import os
import random
import time
from datetime import timedelta

import pytest
from dockhour.sql_statements import sql_for
from dockhour.streaming import jobs
from tests import odd_tables
from tests.building import list_parquet_files, hour_at, write_rows, write_tables
from tests.comparison import assert_same_table, run_sql

STREAMING_JOBS = [
    (jobs.stream_status_files_ingest, "status_files"),
    (jobs.stream_hourly_rollup, "status_reports"),
    (jobs.stream_latest_station_status, "status_reports"),
    (jobs.stream_gold_upsert, "station_hours"),
    (jobs.stream_status_quality_monitor, "status_reports"),
    (jobs.stream_forecast_error_monitor, "forecast_log"),
]


class LandingZone:
    """Edge-case input tables, one of which is shuffled and split into three files with decreasing mtimes."""

    def __init__(self, input_dir, table):
        tables = odd_tables.all_tables()
        rows = tables.pop(table)
        self._table = table
        self._folder = input_dir / f"{table}.parquet"
        self._rows = random.Random(0).sample(rows, len(rows))
        self.data_dir = write_tables(input_dir, **tables)
        self._folder.mkdir()

    def arrive(self, *file_indices):
        for file_index in file_indices:
            path = self._folder / f"{file_index}.parquet"
            write_rows(path, self._table, self._rows[file_index::3])
            os.utime(
                path,
                (0, time.time() - file_index * timedelta(days=400).total_seconds()),
            )


def delete_last_commit(out_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    last_commit = max(
        out_dir.glob("*.checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("job", "table"), STREAMING_JOBS)
def test_stream_matches_batch_across_restarts_and_replays(
    spark, odd_dir, tmp_path, job, table
):
    landing_zone = LandingZone(tmp_path / "in", table)
    out_dir = tmp_path / "out"
    expected = run_sql(sql_for(job), odd_dir)

    def run_job():
        return job(spark, landing_zone.data_dir, out_dir, files_per_batch=1)

    assert run_job().isEmpty()
    landing_zone.arrive(0)
    assert_same_table(run_job(), run_sql(sql_for(job), landing_zone.data_dir))
    landing_zone.arrive(1, 2)
    assert_same_table(run_job(), expected)

    output_files = list_parquet_files(out_dir)
    assert_same_table(run_job(), expected)
    assert list_parquet_files(out_dir) == output_files

    delete_last_commit(out_dir)
    assert_same_table(run_job(), expected)


def test_duplicate_status_file_is_ingested_once(spark, odd_dir, tmp_path):
    job = jobs.stream_status_files_ingest
    for name in ("first", "again"):
        write_rows(
            tmp_path / "status_files.parquet" / f"{name}.parquet",
            "status_files",
            odd_tables.STATUS_FILES,
        )
        assert_same_table(
            job(spark, str(tmp_path), tmp_path / "out"), run_sql(sql_for(job), odd_dir)
        )
