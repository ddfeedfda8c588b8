"""Test that intermediate results use shared storage and are cleaned up by the code that creates them."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from dockhour import storage
from dockhour.plans import coverage, ingest
from tests.building import collect_sorted_rows


@pytest.fixture
def shared(spark):
    return Path(spark.conf.get(storage.CHECKPOINT_SETTING))


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_dir(mock_spark)


def test_checkpoint_is_readable_after_staged_table_cleanup(spark, shared):
    existing_checkpoints = set(shared.rglob("rdd-*"))
    with storage.staged_table(spark.range(3)) as staged_df:
        staged_files = get_input_paths(staged_df)
        checkpointed_df = storage.checkpoint(staged_df)
    assert staged_files and not any(path.exists() for path in staged_files)
    assert set(shared.rglob("rdd-*")) - existing_checkpoints
    assert collect_sorted_rows(checkpointed_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "job",
    [
        ingest.status_csv_to_hourly,
        coverage.station_quality,
    ],
)
def test_jobs_do_not_leak_cached_rdds(spark, odd_dir, job):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_ids = get_cached_rdd_ids()
    job(spark, odd_dir)
    assert get_cached_rdd_ids() <= initial_ids
