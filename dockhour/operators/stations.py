"""Station metadata, capacity checks and latest status from the live feed and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from dockhour.operators.cleaning import drop_null_rows
from dockhour.schemas import COUNTS, STATION

_DETAILS = ("name", "lat", "lon", "capacity", "source")


def build_station_directory(station_info: DataFrame) -> DataFrame:
    """Return each station's latest attributes, first and last seen times, and snapshot count.

    All attributes come from the same record; nulls are not filled from older snapshots.
    """
    record = struct("fetched_at", "file_name", "position", *_DETAILS)
    stations = (
        drop_null_rows(station_info, [STATION])
        .groupBy(STATION)
        .agg(
            F.max(record).alias("latest"),
            F.min("fetched_at").alias("first_seen"),
            count_distinct("file_name").alias("n_snapshots"),
        )
    )
    return stations.select(
        STATION,
        *[f"latest.{name}" for name in _DETAILS],
        "first_seen",
        col("latest.fetched_at").alias("last_seen"),
        "n_snapshots",
    )


def check_against_capacity(
    status: DataFrame, station_info: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Compare each station's bike counts with its maximum capacity in the same fetch.

    Both join sides grow with the number of fetches, however small their files look, so neither is
    broadcast. The sort-merge join uses ``n_partitions`` partitions if given; otherwise Spark decides.
    """
    join_keys = ["fetch", STATION]

    def prepare_for_join(df: DataFrame) -> DataFrame:
        valid_df = drop_null_rows(df, [STATION])
        return (
            valid_df.repartition(n_partitions, *join_keys) if n_partitions else valid_df
        )

    capacities = (
        prepare_for_join(station_info)
        .groupBy(*join_keys)
        .agg(F.max("capacity").alias("capacity"))
    )
    readings = prepare_for_join(status).join(
        capacities.hint("merge"), join_keys, "left"
    )
    bikes = col("num_bikes_available")
    capacity = col("capacity")
    return readings.groupBy(STATION).agg(
        count("*").alias("n_readings"),
        count_if(capacity.isNull()).alias("n_no_capacity"),
        count_if(capacity <= 0).alias("n_zero_capacity"),
        count_if(bikes > capacity).alias("n_over_capacity"),
        avg(when(capacity > 0, bikes / capacity)).alias("mean_occupancy"),
    )


def get_latest_status(reports: DataFrame) -> DataFrame:
    """Return each station's latest report, breaking ties by largest values, not arrival order."""
    report = struct("last_reported", "last_updated", *COUNTS)
    return (
        reports.groupBy(STATION)
        .agg(F.max(report).alias("latest"))
        .select(STATION, "latest.*")
    )
