"""Enrich hourly rows with calendar, weather and holiday features, preserving the row count.

Each dimension is deduplicated to one row per hour or date before it is joined. No join hints
are set: Spark broadcasts a dimension if it is below the session's broadcast threshold and uses
a shuffle join otherwise.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, lit, sin, when

from dockhour.errors import require_columns
from dockhour.functions.clock import calendar_fields
from dockhour.functions.holidays import (
    SCOPE_FLAGS,
    holiday_any,
    holiday_scope_final,
    scope_flags,
)
from dockhour.operators.cleaning import drop_null_rows
from dockhour.operators.dedup import dedup_keep_first
from dockhour.operators.holidays import merge_holidays
from dockhour.schemas import BIKES, DOCKS, HOUR, ROW_ID, WEATHER


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``dayofweek`` (Monday is 0), ``month``, ``date`` and ``is_weekend``."""
    require_columns(df, [HOUR])
    return df.withColumns(calendar_fields(col(HOUR)))


def add_cyclical_features(df: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of hour and weekday, so that 23:00 is adjacent to midnight."""
    day_angle = col("hour") * math.tau / 24
    week_angle = col("dayofweek") * math.tau / 7
    return df.withColumns(
        {
            "sin_hour": sin(day_angle),
            "cos_hour": cos(day_angle),
            "sin_dow": sin(week_angle),
            "cos_dow": cos(week_angle),
        }
    )


def add_occupancy(df: DataFrame) -> DataFrame:
    """Add ``capacity_mean`` (bikes plus docks) and, where that is positive, ``occ_ratio``."""
    capacity = col(BIKES) + col(DOCKS)
    return df.withColumns(
        {
            "capacity_mean": capacity,
            "occ_ratio": when(capacity > 0, col(BIKES) / capacity),
        }
    )


def _join_dimension(fact: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    require_columns(fact, [join_key])
    dimension_columns = [name for name in dimension.columns if name != join_key]
    base_df = fact.drop(*dimension_columns)
    return base_df.join(dimension, join_key, "left").select(
        *base_df.columns, *dimension_columns
    )


def join_weather(fact: DataFrame, weather: DataFrame, order: str = ROW_ID) -> DataFrame:
    """Left-join the weather measures, using the first weather row per hour by ``order``."""
    require_columns(weather, [HOUR, order, *WEATHER], "the weather table")
    hourly_weather = dedup_keep_first(drop_null_rows(weather, [HOUR]), [HOUR], order)
    return _join_dimension(fact, hourly_weather.select(HOUR, *WEATHER), HOUR)


def join_holiday_flag(
    fact: DataFrame, holidays: DataFrame, lang: str = "es"
) -> DataFrame:
    """Add ``is_holiday`` by ``date``, filtering ``holidays`` on ``lang`` if that column exists."""
    if "lang" in holidays.columns:
        holidays = holidays.filter(col("lang") == lang)
    holiday_dates = holidays.select("date").distinct().withColumn("is_holiday", lit(1))
    return _join_dimension(fact, holiday_dates, "date").fillna(0, ["is_holiday"])


def join_holiday_scopes(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add holiday scopes, names and non-null flags by joining on ``date``.

    ``is_holiday_new`` flags every date in ``holidays``, regardless of scope. ``holiday_any`` and
    ``holiday_scope_final`` are derived from the flags of the three known scopes.
    """
    holiday_dimension = merge_holidays(holidays).select(
        "date",
        col("is_holiday").alias("is_holiday_new"),
        *[flag.alias(name) for name, flag in scope_flags(col("scope")).items()],
        col("scope").alias("holiday_scope"),
        col("name").alias("holiday_name"),
    )
    joined_df = _join_dimension(fact, holiday_dimension, "date").fillna(
        0, ["is_holiday_new", *SCOPE_FLAGS]
    )
    return joined_df.withColumns(
        {"holiday_any": holiday_any(), "holiday_scope_final": holiday_scope_final()}
    )
