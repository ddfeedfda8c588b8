"""Incremental jobs. Each run processes the files that arrived since the last run, then stops.

Rerun a job with the same ``out_dir`` to resume, even after an interruption: each file is processed
exactly once. ``files_per_batch`` limits the work between commits and never affects results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from dockhour import storage
from dockhour.errors import MissingInputError
from dockhour.operators.cleaning import drop_null_rows, filter_time_range, union_parts
from dockhour.operators.enrich import join_weather
from dockhour.operators.quality import count_violations_by_arrival_day
from dockhour.operators.rollup import filter_valid_reports
from dockhour.operators.stations import get_latest_status
from dockhour.plans.inputs import Inputs
from dockhour.plans.sizing import sized_to_hours
from dockhour.schemas import EVENT_MONTH, HOUR, KEY, MEASURES, STATION, WEATHER
from dockhour.sources.landing import (
    LANDED_TABLES,
    load_fetch_metadata,
    read_landing_stream,
)
from dockhour.sources.sinks import Outputs
from dockhour.sources.tables import table_path
from dockhour.streaming import totals
from dockhour.streaming.arrivals import (
    append_stream,
    merge_stream,
    read_arrivals,
    overwrite_from_stream,
    run_available_now,
)
from dockhour.streaming.judging import ErrorMonitor
from dockhour.streaming.status_files import ingest_status_files

STATION_BUCKETS = 16


def _stream_valid_reports(inputs: Inputs, files_per_batch: int | None) -> DataFrame:
    reports = read_arrivals(
        inputs.spark, inputs.folder, "status_reports", files_per_batch
    )
    return filter_valid_reports(reports, inputs.period)


def load_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly landed raw files to the input tables that the ingest jobs read.

    Files are read from ``status_files``, ``feed_snapshots``, ``calendar_files``,
    ``weather_responses/<place>``, ``city_weather_responses`` and ``sensor_responses/<site>``;
    missing directories are skipped. The feed's ``_meta_`` files go to the ``fetch_notes`` table.
    Returns the file count of each table except ``fetch_notes``.
    """
    outputs, counts = Outputs(spark, out_dir), []
    for name in LANDED_TABLES:
        if storage.exists(spark, landing_dir := storage.join_path(data_dir, name)):
            table_df = append_stream(
                read_landing_stream(spark, landing_dir, name),
                table_path(outputs.folder, name),
            )
            counts.append(
                table_df.agg(lit(name).alias("table"), count("*").alias("n_files"))
            )
    if not counts:
        raise MissingInputError(f"no folder of landed files was found in {data_dir}")
    snapshots_dir = storage.join_path(data_dir, "feed_snapshots")
    load_fetch_metadata(spark, snapshots_dir, table_path(outputs.folder, "fetch_notes"))
    return union_parts(counts)


def stream_status_files_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the lines of each newly landed status file to the bronze table exactly once.

    A manifest tracks ingested file names, so redelivered files are skipped.
    """
    files = read_arrivals(spark, data_dir, "status_files", files_per_batch)
    return ingest_status_files(files, Outputs(spark, out_dir).path("bronze_lines"))


def stream_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update hourly availability per station, merging late reports into their event hour."""
    hourly_df = merge_stream(
        _stream_valid_reports(Inputs(spark, data_dir), files_per_batch),
        Outputs(spark, out_dir).path("live_hourly"),
        EVENT_MONTH,
        prepare=totals.report_sums,
        combine=totals.hourly_means,
    )
    return hourly_df.select(STATION, "utc_hour", HOUR, *MEASURES)


def stream_latest_station_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each station's latest availability, ignoring stale and future-dated reports."""

    def get_latest_with_bucket(reports: DataFrame) -> DataFrame:
        bucket = pmod(F.hash(STATION), lit(STATION_BUCKETS))
        return get_latest_status(reports).withColumn("bucket", bucket)

    status_df = merge_stream(
        _stream_valid_reports(Inputs(spark, data_dir), files_per_batch),
        Outputs(spark, out_dir).path("current_status"),
        "bucket",
        prepare=get_latest_with_bucket,
        combine=get_latest_with_bucket,
    )
    return status_df.drop("bucket")


@sized_to_hours
def stream_gold_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new hourly files into a gold table with one row per station and hour."""
    inputs = Inputs(spark, data_dir)
    station_hours = read_arrivals(spark, data_dir, "station_hours", files_per_batch)
    weather = inputs.weather()
    gold_df = merge_stream(
        drop_null_rows(filter_time_range(station_hours, inputs.period)),
        Outputs(spark, out_dir).path("live_gold"),
        EVENT_MONTH,
        prepare=totals.station_hour_sums,
        combine=lambda sums: join_weather(totals.weighted_means(sums), weather),
        rebalance=False,
    )
    return gold_df.select(*KEY, *MEASURES, "n_merged", *WEATHER)


def stream_status_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count bad timestamps, missing stations, invalid counts and late reports per arrival day."""
    reports = read_arrivals(spark, data_dir, "status_reports", files_per_batch)
    counts = count_violations_by_arrival_day(reports, Inputs(spark, data_dir).period)
    return overwrite_from_stream(counts, Outputs(spark, out_dir).path("report_faults"))


def stream_forecast_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily MAE and RMSE per model by joining forecasts to their actuals.

    A forecast with no actual yet stays pending, and is evaluated by the first run after
    the actual has landed.
    """
    forecasts = read_arrivals(spark, data_dir, "forecast_log", files_per_batch)
    table_dir = Outputs(spark, out_dir).path("daily_forecast_errors")
    monitor = ErrorMonitor(table_dir, Inputs(spark, data_dir).panel())
    monitor.retry()
    writer = forecasts.writeStream.foreachBatch(
        lambda df, batch_id: monitor.judge(f"batch-{batch_id}", df)
    )
    run_available_now(writer, table_dir)
    return monitor.errors.read().select("model_name", "date", "n_rows", "mae", "rmse")
