"""Parse weather archive responses: an array of local times and a parallel array per measure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    lit,
    posexplode,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType

from dockhour.functions.clock import floor_hour
from dockhour.functions.numbers import nan_to_null
from dockhour.functions.parsing import iso_minute, with_json_document
from dockhour.operators.cleaning import drop_null_rows
from dockhour.schemas import HOUR, WEATHER, struct


def parse_weather(responses: DataFrame, measures: Sequence[str] = WEATHER) -> DataFrame:
    """Parse each response into one row of array columns; ``time`` is null if unparseable."""
    hourly_schema = struct(
        time=ArrayType(StringType()), **dict.fromkeys(measures, ArrayType(DoubleType()))
    )
    parsed = with_json_document(responses, struct(hourly=hourly_schema))
    return parsed.select("response_id", "grid_cell", "document.hourly.*")


def weather_errors(parsed: DataFrame) -> DataFrame:
    """Return an error row for each response whose ``time`` array is missing or unparseable."""
    failed = parsed.filter(col("time").isNull())
    return failed.select(
        "response_id", "grid_cell", lit("no readable hourly.time").alias("error")
    )


def explode_weather(parsed: DataFrame, measures: Sequence[str] = WEATHER) -> DataFrame:
    """Explode to one row per ``time`` entry. Invalid timestamps and missing measures are null."""
    n_times = array_size("time")
    aligned = [
        coalesce(F.slice(name, 1, n_times), array()).alias(name) for name in measures
    ]
    exploded = parsed.select(
        "response_id",
        "grid_cell",
        posexplode(arrays_zip("time", *aligned)).alias("index", "step"),
    )
    typed_df = exploded.withColumn("time", iso_minute(col("step.time")))
    return typed_df.select(
        "response_id",
        (col("index") + 1).alias("position"),
        "grid_cell",
        "time",
        floor_hour(col("time")).alias(HOUR),
        *[nan_to_null(col("step")[name]).alias(name) for name in measures],
    )


def aggregate_area_weather(df: DataFrame, grid_cell: str | None = None) -> DataFrame:
    """Return hourly means for ``grid_cell``, or across all grid cells if it is omitted.

    Overlapping requests are averaged within each cell first, so all cells have equal weight.
    """
    if grid_cell is not None:
        df = df.filter(col("grid_cell") == grid_cell)
    means = [avg(name).alias(name) for name in WEATHER]
    cell_means = drop_null_rows(df, [HOUR]).groupBy("grid_cell", HOUR).agg(*means)
    return cell_means.groupBy(HOUR).agg(*means)
