"""Data quality jobs for the hourly data and its enrichment."""

from pyspark.sql import DataFrame, SparkSession

from dockhour.operators import quality
from dockhour.operators.cleaning import drop_null_rows
from dockhour.operators.coverage import stage_profile
from dockhour.operators.enrich import (
    add_calendar_features,
    join_holiday_scopes,
    join_weather,
)
from dockhour.plans.inputs import Inputs
from dockhour.plans.sizing import sized_to_hours
from dockhour.schemas import KEY, MEASURES, WEATHER
from dockhour.sources.sinks import Outputs
from dockhour.storage import checkpoint


def _hours_with_weather(inputs: Inputs) -> DataFrame:
    return join_weather(inputs.hours(), inputs.weather())


def _hours_with_holidays(inputs: Inputs) -> DataFrame:
    return join_holiday_scopes(add_calendar_features(inputs.hours()), inputs.holidays())


@sized_to_hours
def duplicate_key_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report duplicate statistics for the (station, hour) key."""
    report = quality.duplicate_report(drop_null_rows(Inputs(spark, data_dir).hours()))
    return Outputs(spark, out_dir).csv("duplicate_keys", report)


def time_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped by the valid period filter, per month and overall."""
    inputs = Inputs(spark, data_dir)
    return quality.range_audit(inputs.hours(), inputs.period)


@sized_to_hours
def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication within and across the monthly files."""
    return checkpoint(
        quality.duplicate_audit(drop_null_rows(Inputs(spark, data_dir).hours()))
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the hourly data by stage: raw, cleaned, and filtered for dashboards and training."""
    inputs = Inputs(spark, data_dir)
    return stage_profile(inputs.hours(), inputs.panel())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each key, measure and weather column, highest count first."""
    df = _hours_with_weather(Inputs(spark, data_dir))
    return quality.null_counts(df, [*KEY, *MEASURES, *WEATHER])


def sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly rows with invalid availability, capacity or weather values."""
    df = _hours_with_weather(Inputs(spark, data_dir))
    return quality.count_violations(
        df, quality.invalid_value_conditions() | quality.invalid_capacity_conditions()
    )


def holiday_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly rows in total, on any holiday and per holiday scope."""
    return quality.holiday_totals(_hours_with_holidays(Inputs(spark, data_dir)))


def top_holiday_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent holiday scopes in the hourly data to detect inconsistent spellings."""
    return quality.most_frequent_scopes(_hours_with_holidays(Inputs(spark, data_dir)))


def first_holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the earliest holidays in the hourly data to spot-check the holiday join."""
    return quality.earliest_holidays(_hours_with_holidays(Inputs(spark, data_dir)))


def status_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports (exact) and distinct stations and station-hours (approximate) per raw batch."""
    return quality.delivery_profile_approx(
        Inputs(spark, data_dir).table("status_reports")
    )
