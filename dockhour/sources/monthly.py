"""Helpers for hourly tables partitioned by month to allow partition pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockhour import storage
from dockhour.errors import MissingInputError, require_columns
from dockhour.functions.clock import month_key
from dockhour.schemas import EVENT_MONTH, HOUR, KEY


def add_event_month(hours: DataFrame) -> DataFrame:
    """Add the ``event_month`` partition column to hourly rows."""
    return hours.withColumn(EVENT_MONTH, month_key(col(HOUR)))


def read_layer(
    spark: SparkSession, path: str, label: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read and validate a table written by an upstream job; ``label`` identifies it in errors."""
    storage.require_path(spark, path, label)
    if not storage.matching_paths(spark, storage.join_path(path, "*")):
        raise MissingInputError(f"{label} at {path} was never finished")
    layer = spark.read.parquet(str(path))
    require_columns(layer, [*KEY, *columns], f"{label} at {path}")
    return layer
