"""Aggregate raw station reports into hourly means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from dockhour.functions import clock
from dockhour.functions.clock import LOCAL_ZONE, SECONDS_PER_HOUR, VALID_PERIOD, Period
from dockhour.schemas import COUNTS, HOUR, MEANS, MEASURES, OBS_COUNT, STATION


def is_valid_report() -> Column:
    """Return whether a report has a station ID and a timestamp in epoch seconds."""
    return col(STATION).isNotNull() & clock.is_epoch_seconds(col("last_reported"))


def filter_valid_reports(
    reports: DataFrame, period: Period = VALID_PERIOD
) -> DataFrame:
    """Keep reports with a station ID and a timestamp within ``period`` (local time)."""
    return reports.filter(
        col(STATION).isNotNull() & period.contains_epoch(col("last_reported"))
    )


def _rollup_aggregates() -> list[Column]:
    means = [
        avg(count_col).alias(mean_col) for count_col, mean_col in zip(COUNTS, MEANS)
    ]
    return [*means, count("*").alias(OBS_COUNT)]


def aggregate_by_utc_hour(
    reports: DataFrame,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Aggregate per ``by``, station and UTC hour, with the hour's timestamp in UTC and ``tz``."""
    hour_start = clock.epoch_hour(col("last_reported")) * SECONDS_PER_HOUR
    hourly = reports.groupBy(*by, STATION, hour_start.alias("_start")).agg(*aggregates)
    return hourly.select(
        *by,
        STATION,
        clock.from_epoch_seconds(col("_start")).alias("utc_hour"),
        clock.from_epoch_seconds(clock.to_local_seconds(col("_start"), tz)).alias(HOUR),
        *hourly.columns[-len(aggregates) :],
    )


def hourly_rollup(
    reports: DataFrame, by: Sequence[str] = (), tz: str = LOCAL_ZONE
) -> DataFrame:
    """Average the four count columns and count the reports per ``by``, station and UTC hour.

    Timestamps are truncated in UTC to avoid ambiguity. The local hour that repeats when DST ends
    therefore produces two rows with the same ``time_hour``.
    """
    return aggregate_by_utc_hour(reports, _rollup_aggregates(), by, tz)


def local_hour_rollup(reports: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate like ``hourly_rollup``, but by local hour, so the repeated DST hour is one row."""
    hour_start = (
        clock.epoch_hour(clock.to_local_seconds(col("last_reported"), tz))
        * SECONDS_PER_HOUR
    )
    hourly = reports.groupBy(STATION, hour_start.alias("_start")).agg(
        *_rollup_aggregates()
    )
    return hourly.select(
        STATION, clock.from_epoch_seconds(col("_start")).alias(HOUR), *MEASURES
    )
