"""Mergeable aggregates for incremental updates.

Each table has a pair of functions. The first converts new rows to partial sums and counts. The
second merges them by key and derives the output metrics, retaining the sums for later batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, zeroifnull

from dockhour.forecast.evaluation import absolute_error
from dockhour.functions.clock import month_key
from dockhour.operators.dedup import weighted_mean, weighted_terms
from dockhour.operators.rollup import aggregate_by_utc_hour
from dockhour.schemas import COUNTS, EVENT_MONTH, HOUR, KEY, MEANS, OBS_COUNT, STATION


def _sum_by_keys(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = [*keys, EVENT_MONTH]
    return sums.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sums.columns if name not in keys]
    )


def report_sums(reports: DataFrame) -> DataFrame:
    """Aggregate raw reports into sums and counts per station and UTC hour."""
    sums = [F.sum(count).alias(f"{mean}_sum") for count, mean in zip(COUNTS, MEANS)]
    counts = [
        F.count(count).alias(f"{mean}_count") for count, mean in zip(COUNTS, MEANS)
    ]
    hourly_df = aggregate_by_utc_hour(
        reports, [*sums, *counts, F.count("*").alias(OBS_COUNT)]
    )
    return hourly_df.withColumn(EVENT_MONTH, month_key(col("utc_hour")))


def hourly_means(sums: DataFrame) -> DataFrame:
    """Compute mean availability per station and UTC hour from ``report_sums``."""
    hourly_df = _sum_by_keys(sums, [STATION, "utc_hour", HOUR])
    return hourly_df.withColumns(
        {mean: try_divide(f"{mean}_sum", f"{mean}_count") for mean in MEANS}
    )


def station_hour_sums(hours: DataFrame) -> DataFrame:
    """Convert each hourly row to partial sums. Keys rarely repeat, so skip pre-aggregation."""
    terms = [term.alias(name) for name, term in weighted_terms(col(OBS_COUNT)).items()]
    return hours.select(
        *KEY,
        *terms,
        zeroifnull(OBS_COUNT).alias(OBS_COUNT),
        lit(1).cast("long").alias("n_merged"),
        month_key(col(HOUR)).alias(EVENT_MONTH),
    )


def weighted_means(sums: DataFrame) -> DataFrame:
    """Compute means per station and hour from ``station_hour_sums``, weighted by report count.

    Rows are rebalanced by month while still narrow, before mean and context columns are added.
    """
    hourly_df = _sum_by_keys(sums, KEY).hint("rebalance", EVENT_MONTH)
    return hourly_df.withColumns({mean: weighted_mean(mean) for mean in MEANS})


def error_sums(forecasts: DataFrame) -> DataFrame:
    """Sum absolute and squared errors per model and date for forecasts joined to their actuals."""
    error = absolute_error()
    daily_df = forecasts.groupBy(
        "model_name", col(HOUR).cast("date").alias("date")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum(error).alias("absolute_sum"),
        F.sum(error * error).alias("squared_sum"),
    )
    return daily_df.withColumn(EVENT_MONTH, month_key(col("date")))


def daily_errors(sums: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per model and date from ``error_sums``."""
    n_rows = col("n_rows")
    return _sum_by_keys(sums, ["model_name", "date"]).withColumns(
        {"mae": col("absolute_sum") / n_rows, "rmse": sqrt(col("squared_sum") / n_rows)}
    )
