"""Tests for job shuffles and partition counts."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from dockhour.plans import ingest
from dockhour.plans.inputs import Inputs
from dockhour.sql_statements import sql_for
from dockhour.streaming.jobs import stream_gold_upsert
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def writes(monkeypatch, capsys):
    """Capture the directory name and physical plan of every Parquet write, in order."""
    captured_writes = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        writer._df.explain()
        captured_writes.append((Path(path).name, capsys.readouterr().out))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_writes


def test_capacity_join_partitions_scale_with_json_size(
    spark, odd_dir, monkeypatch, capsys
):
    job = ingest.snapshot_capacity_check
    cores = spark.sparkContext.defaultParallelism
    files = Inputs(spark, odd_dir).table("feed_snapshots").collect()
    json_size = sum(len(file.json_text or "") for file in files)
    monkeypatch.setattr(ingest, "JSON_BYTES_PER_TASK", json_size // (3 * cores))
    result_df = job(spark, odd_dir)
    assert_same_table(result_df, run_sql(sql_for(job), odd_dir))
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert (
        min(map(int, re.findall(r"hashpartitioning\(fetch.*?, (\d+)\)", plan)))
        >= 3 * cores
    )


def test_streaming_upsert_joins_weather_after_last_shuffle(spark, odd_dir, writes):
    stream_gold_upsert(spark, odd_dir)
    plan = dict(writes)["live_gold"]
    assert plan.index("BroadcastHashJoin") < plan.index(
        "Exchange hashpartitioning(event_month"
    )
