"""Jobs that ingest landed files and API responses into typed tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, year

from dockhour import storage
from dockhour.operators.catalogue import filter_codes, search_values
from dockhour.operators.cleaning import union_parts
from dockhour.operators.quality import readings_summary
from dockhour.operators.stations import check_against_capacity, build_station_directory
from dockhour.plans.inputs import Inputs
from dockhour.schemas import HOUR, SOURCE_MONTH
from dockhour.sources import snapshots, status_csv, weather
from dockhour.sources.sensors import sensor_readings
from dockhour.sources.sinks import Outputs
from dockhour.sources.tables import table_path
from dockhour.sources.upsert import UpsertTable

# Codes of the sensor sites that cover the city.
CITY_SITES = ("X2", "X4", "X8", "D5")

JSON_BYTES_PER_TASK = 64 * 2**20


def _replace_rows_for_files(
    out: Outputs, name: str, rows: DataFrame, files: DataFrame
) -> DataFrame:
    """Replace the table's existing rows for ``files`` with ``rows`` and return the table."""
    month = status_csv.file_month(col("file_name"))
    rows, files = rows.withColumn(SOURCE_MONTH, month), files.withColumn(
        SOURCE_MONTH, month
    )
    table = UpsertTable(out.spark, out.path(name), rows.schema, SOURCE_MONTH)
    table.merge(
        uuid.uuid4().hex,
        touched=files,
        combine=lambda existing: existing.join(
            files, "file_name", "left_anti"
        ).unionByName(rows),
    )
    return table.read().drop(SOURCE_MONTH)


def publish_silver(lines: DataFrame, out: Outputs) -> DataFrame:
    """Aggregate status file lines and upsert them into the silver table and its manifest."""
    with storage.cached(status_csv.aggregate_lines(lines)) as aggregated:
        manifest = status_csv.build_ingest_manifest(aggregated)
        files = manifest.select("file_name")
        silver = _replace_rows_for_files(
            out, "silver_hourly", status_csv.select_accepted_hours(aggregated), files
        )
        _replace_rows_for_files(out, "silver_manifest", manifest, files)
    return silver


def status_csv_to_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the silver table of hourly availability per status file and station.

    Files without a ``last_reported`` column are skipped. Reprocessing a file replaces
    its rows and manifest entry without affecting those of other files.
    """
    files = Inputs(spark, data_dir).table("status_files")
    return publish_silver(status_csv.parse_status_lines(files), Outputs(spark, out_dir))


def status_folder_to_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the hourly silver table directly from a directory of CSV exports of any size."""
    return publish_silver(
        status_csv.read_status_csv(spark, data_dir), Outputs(spark, out_dir)
    )


def status_csv_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest of whether each status file can be processed and its valid line count."""
    lines = status_csv.parse_status_lines(Inputs(spark, data_dir).table("status_files"))
    manifest = status_csv.build_manifest_from_lines(lines)
    return Outputs(spark, out_dir).csv("status_manifest", manifest)


def _parse_snapshot_stations(files: DataFrame, kind: str) -> DataFrame:
    return snapshots.explode_snapshot_stations(
        snapshots.parse_snapshots(files, kind), kind
    )


def _load_timestamped_snapshots(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    files = Inputs(spark, data_dir).documents("feed_snapshots")
    return snapshots.with_fetch_time(snapshots.parse_snapshots(files, kind))


def snapshot_status_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten live-feed status snapshots into a bronze table and report unreadable files."""
    out = Outputs(spark, out_dir)
    with storage.cached(
        _load_timestamped_snapshots(spark, data_dir, "status")
    ) as parsed:
        out.csv("unreadable_status_snapshots", snapshots.unreadable_snapshots(parsed))
        station_status = snapshots.explode_snapshot_stations(parsed, "status")
        return out.table("bronze_snapshots", station_status.drop("fetch"))


def snapshot_station_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each station's latest name, location and capacity, and report unreadable files."""
    out = Outputs(spark, out_dir)
    with storage.cached(
        _load_timestamped_snapshots(spark, data_dir, "information")
    ) as parsed:
        out.csv(
            "unreadable_information_snapshots", snapshots.unreadable_snapshots(parsed)
        )
        station_info = snapshots.explode_snapshot_stations(parsed, "information")
        return out.table("station_directory", build_station_directory(station_info))


def snapshot_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's live bike readings that are inconsistent with its published capacity."""
    inputs = Inputs(spark, data_dir)
    files = inputs.documents("feed_snapshots")
    # Snapshots are repetitive and compress well, so size on disk is a poor proxy for row count.
    (json_bytes,) = (
        inputs.table("feed_snapshots").agg(F.sum(octet_length("json_text"))).first()
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, (json_bytes or 0) // JSON_BYTES_PER_TASK
    )
    return check_against_capacity(
        _parse_snapshot_stations(files, "status"),
        _parse_snapshot_stations(files, "information"),
        n_tasks,
    )


def snapshot_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every live-feed fetch with the source that responded and the sources that failed."""
    inputs = Inputs(spark, data_dir)
    files = inputs.table("feed_snapshots")
    if storage.exists(spark, table_path(data_dir, "fetch_notes")):
        files = files.union(inputs.table("fetch_notes"))
    return snapshots.parse_failed_fetch_attempts(files)


def weather_json_to_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weather archive responses as hourly rows partitioned by year, and report failures."""
    out = Outputs(spark, out_dir)
    responses = Inputs(spark, data_dir).documents("weather_responses")
    with storage.cached(weather.parse_weather(responses)) as parsed:
        out.csv("weather_errors", weather.weather_errors(parsed))
        hourly = weather.explode_weather(parsed).withColumn("year", year(HOUR))
        return out.table("weather_hourly", hourly, part="year").drop("year")


def weather_area_hourly(
    spark: SparkSession, data_dir: str, grid_cell: str | None = None
) -> DataFrame:
    """Aggregate overlapping weather responses to one row per hour, for one or all grid cells."""
    responses = Inputs(spark, data_dir).documents("weather_responses")
    return weather.aggregate_area_weather(
        weather.explode_weather(weather.parse_weather(responses)), grid_cell
    )


def sensor_json_to_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the validated sensor readings in long format, ordered by site, variable and time."""
    responses = Inputs(spark, data_dir).documents("sensor_responses")
    with storage.cached(sensor_readings(responses)) as readings:
        # Adding response_id to the sort key lets duplicate responses spread across partitions.
        ordered = readings.orderBy(
            "codi_estacio", "codi_variable", "data", "response_id"
        )
        return Outputs(spark, out_dir).table(
            "sensor_readings", ordered.drop("response_id")
        )


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the validated sensor readings per site, per variable and in total."""
    return readings_summary(
        sensor_readings(Inputs(spark, data_dir).documents("sensor_responses"))
    )


def sensor_sites_by_code(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = CITY_SITES
) -> DataFrame:
    """Filter the sensor catalogue by site code, defaulting to the sites that cover the city."""
    return filter_codes(
        Inputs(spark, data_dir).table("sensor_sites"), "codi_estacio", codes
    )


def sensor_site_search(
    spark: SparkSession, data_dir: str, place: str = "quelmir"
) -> DataFrame:
    """Find spelling variants of a place name in the sensor catalogue's town and county columns."""
    sites = Inputs(spark, data_dir).table("sensor_sites")
    return union_parts(
        search_values(sites, column, place) for column in ("municip", "comarc")
    )
