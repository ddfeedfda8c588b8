"""Hadoop file system helpers, and checkpointing and staging on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dockhour.errors import MissingInputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SPREAD_BYTES_PER_CORE = 64 * 2**20


def join_path(base_dir: str, *segments: str) -> str:
    """Append path ``segments`` to ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *segments])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def matching_paths(
    spark: SparkSession, pattern: str, hidden: bool = False
) -> list[str]:
    """Return sorted paths matching a glob. Set ``hidden`` to include names that Spark skips."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    ]
    skip_prefixes = () if hidden else ("_", ".")
    return sorted(
        path
        for path in matches
        if not path.rsplit("/", 1)[-1].startswith(skip_prefixes)
    )


def require_path(spark: SparkSession, pattern: str, label: str) -> None:
    """Raise ``MissingInputError`` naming ``label`` if nothing matches the path or glob."""
    fs, hadoop_path = _resolve(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"{label} was not found at {pattern}")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``, or 0 if there are none."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def needs_repartition(spark: SparkSession, path: str) -> bool:
    """Return whether a table has too few files and too little data for a scan to use every core."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    cores = spark.sparkContext.defaultParallelism
    return (
        summary.getFileCount() < cores
        and summary.getLength() < cores * SPREAD_BYTES_PER_CORE
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Record a job's progress in a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory under ``parent`` and delete it if the block succeeds.

    On failure the directory is kept so that a later run can resume from it.
    """
    staging_dir = join_path(parent, f"staged-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="dockhour-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and unnamed outputs, as set in ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_dir().name


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared directory unless it is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staged_table(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` as Parquet in shared storage for the block, so scans can prune columns."""
    spark = df.sparkSession
    with staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        df.write.parquet(staging_dir, mode="append")
        yield spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
