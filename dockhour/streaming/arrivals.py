"""Read input tables as file streams and process new files incrementally."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dockhour import storage
from dockhour.literals import empty_table
from dockhour.operators.cleaning import conform_schema
from dockhour.schemas import INPUT_TABLES
from dockhour.sources.landing import KEEP_OLD_FILES
from dockhour.sources.sinks import write_parquet
from dockhour.sources.tables import table_path
from dockhour.sources.upsert import UpsertTable


def read_arrivals(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of an input table using its declared schema."""
    path = table_path(data_dir, table_name)
    schema = INPUT_TABLES[table_name]
    storage.require_path(spark, path, "the table")
    if not storage.is_folder(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        path = table_path(data_dir, f"{{{table_name}}}")
    reader = spark.readStream.schema(schema).options(**KEEP_OLD_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_schema(reader.parquet(path), schema)


def run_available_now(writer: DataStreamWriter, table_dir: str) -> None:
    """Process all new data since the last run, then stop. Checkpoints go next to the table."""
    writer = writer.option("checkpointLocation", f"{table_dir}.checkpoint")
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream_df: DataFrame, table_dir: str) -> DataFrame:
    """Append each new row to a Parquet table exactly once, and return the table."""
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", table_dir), table_dir
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(table_dir)


def overwrite_from_stream(agg_df: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite a table with a complete-mode streaming aggregate, and return the table.

    The whole aggregate stays in Spark's state store, so its keys should have low cardinality.
    """
    writer = agg_df.writeStream.outputMode("complete")
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: write_parquet(batch_df, table_dir)),
        table_dir,
    )
    spark = agg_df.sparkSession
    if not storage.exists(spark, table_dir):
        return empty_table(spark, agg_df.schema)
    return spark.read.schema(agg_df.schema).parquet(table_dir)


def merge_stream(
    stream_df: DataFrame,
    table_dir: str,
    partition_col: str,
    prepare: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    rebalance: bool = True,
) -> DataFrame:
    """Upsert each micro-batch into a table exactly once, and return the table.

    ``prepare`` converts a batch to a mergeable form and adds ``partition_col``. ``combine`` takes
    those rows plus the existing rows of the affected partitions and returns one row per key. The
    table is the only state, so arbitrarily late data is handled without an unbounded state store.
    Disable ``rebalance`` if the output of ``combine`` is already partitioned by ``partition_col``.
    """
    spark = stream_df.sparkSession
    schema = combine(prepare(empty_table(spark, stream_df.schema))).schema

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = prepare(batch_df)
        UpsertTable(
            batch_df.sparkSession, table_dir, schema, partition_col, rebalance=rebalance
        ).merge(
            f"batch-{batch_id}",
            touched=updates,
            combine=lambda existing: combine(
                existing.select(updates.columns).union(updates)
            ),
        )

    run_available_now(stream_df.writeStream.foreachBatch(upsert_batch), table_dir)
    return UpsertTable(spark, table_dir, schema, partition_col).read()
