"""Append landed status files to the bronze table, deduplicating by file name.

The stream carries only file names and locations. Names are checked against a stored manifest, so
there is no streaming state, and each new file is read once and parsed in blocks of lines.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from dockhour import storage
from dockhour.literals import empty_table
from dockhour.schemas import INPUT_TABLES
from dockhour.sources.sinks import write_parquet
from dockhour.sources.status_csv import bronze_reports, parse_status_lines
from dockhour.sources.tables import with_reading_order
from dockhour.streaming.arrivals import run_available_now

MAX_BROADCAST_FILES = 100_000

_STATUS_FILES_SCHEMA = INPUT_TABLES["status_files"]
_MANIFEST_SCHEMA = "file_name string, batch long"


def ingest_status_files(stream_df: DataFrame, table_dir: str) -> DataFrame:
    """Ingest new files and return the table. A replayed batch overwrites its own partitions."""
    manifest_dir = f"{table_dir}.manifest"

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = _read_parquet(
            batch_df.sparkSession, manifest_dir, StructType.fromDDL(_MANIFEST_SCHEMA)
        )
        deduped = batch_df.groupBy("file_name").agg(F.min("place").alias("place"))
        unseen = deduped.join(
            manifest.filter(col("batch") < batch_id), "file_name", "left_anti"
        )
        with storage.cached(unseen) as new_files:
            write_parquet(
                read_lines_at_locations(new_files),
                storage.join_path(table_dir, f"batch={batch_id}"),
            )
            write_parquet(
                new_files.select("file_name"),
                storage.join_path(manifest_dir, f"batch={batch_id}"),
            )

    locations = with_reading_order(stream_df, "place").select("file_name", "place")
    run_available_now(locations.writeStream.foreachBatch(ingest_batch), table_dir)
    schema = bronze_reports(
        parse_status_lines(empty_table(stream_df.sparkSession, _STATUS_FILES_SCHEMA))
    ).schema
    return _read_parquet(stream_df.sparkSession, table_dir, schema)


def read_lines_at_locations(locations: DataFrame) -> DataFrame:
    """Parse the status files at the given landing table locations (``place``) into bronze rows."""
    spark = locations.sparkSession
    join_keys = locations.select("place")
    counts_by_path = dict(join_keys.groupBy("place.file_path").count().collect())
    if not counts_by_path:
        return bronze_reports(
            parse_status_lines(empty_table(spark, _STATUS_FILES_SCHEMA))
        )
    if sum(counts_by_path.values()) <= MAX_BROADCAST_FILES:
        join_keys = broadcast(join_keys)
    landing_df = spark.read.schema(_STATUS_FILES_SCHEMA).parquet(
        *map(unquote, counts_by_path)
    )
    files = with_reading_order(landing_df, "place").join(
        join_keys, "place", "left_semi"
    )
    return bronze_reports(parse_status_lines(files))


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)
