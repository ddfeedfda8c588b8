"""Build the gold table: hourly availability with calendar, weather, holiday and lag features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from dockhour.functions.clock import VALID_PERIOD, Period
from dockhour.operators.cleaning import drop_null_rows, filter_time_range
from dockhour.operators.dedup import (
    dedup_any_value,
    dedup_keep_first,
    dedup_weighted,
    effective_weight,
)
from dockhour.operators.enrich import (
    add_calendar_features,
    join_holiday_flag,
    join_weather,
)
from dockhour.operators.series import add_history, add_history_skew_aware
from dockhour.schemas import (
    HISTORY,
    KEY,
    MEANS,
    MEASURES,
    OBS_COUNT,
    ROW_ID,
    SOURCE_MONTH,
    STATION,
)

LAG_SCOPES = {"series": (STATION,), "part": (STATION, SOURCE_MONTH)}


def clean_panel(hourly_df: DataFrame, period: Period = VALID_PERIOD) -> DataFrame:
    """Return the key and measures of the first row per station and hour in ``period``."""
    valid_df = drop_null_rows(filter_time_range(hourly_df, period))
    return dedup_keep_first(valid_df).select(*KEY, *MEASURES)


def add_context(
    lagged_df: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add calendar fields, ``is_holiday`` and weather, placed before the history columns.

    Enrichment runs after the lags are computed to keep rows narrow in the shuffle by station.
    """
    gold = join_weather(
        join_holiday_flag(add_calendar_features(lagged_df), holidays), weather
    )
    return gold.select(
        *[name for name in gold.columns if name not in HISTORY], *HISTORY
    )


def build_gold(
    silver: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    lag_scope: str = "series",
) -> DataFrame:
    """Enrich every silver row with a non-null key, including duplicates.

    ``lag_scope`` partitions lags by station (``series``) or by station and source month (``part``).
    """
    lagged_df = add_history_skew_aware(drop_null_rows(silver), LAG_SCOPES[lag_scope])
    return add_context(lagged_df, weather, holidays)


def finalize_gold(gold: DataFrame, period: Period = VALID_PERIOD) -> DataFrame:
    """Filter to ``period`` and deduplicate by key, taking each column's first non-null value."""
    return dedup_any_value(drop_null_rows(filter_time_range(gold, period)))


def dedup_and_relag(gold: DataFrame, order: str | None = ROW_ID) -> DataFrame:
    """Merge duplicates weighted by observation count, then recompute the lags they had shifted."""
    return add_history(dedup_weighted(drop_null_rows(gold), order=order))


def merge_delivery(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df``, recording ``origin`` and ``is_delivered``.

    Both inputs must have unique keys. Matched keys are marked ``merged``: their means are weighted
    by observation count, or keep the existing value if neither side has a value with a positive
    weight. Unmatched rows keep their values, and new keys are marked ``inserted``.
    """
    target_df = existing_df.select(
        *KEY, *MEASURES, "origin", lit(True).alias("is_stored")
    )
    source_df = incoming_df.select(*KEY, *MEASURES, lit("inserted"), lit(False))
    is_matched = count("*") > 1

    def merge_mean(column: str) -> Column:
        weight = effective_weight(column, col(OBS_COUNT))
        weighted_avg = F.sum(col(column) * weight) / F.sum(weight)
        return coalesce(
            when(is_matched, weighted_avg), max_by(column, "is_stored")
        ).alias(column)

    # Unique keys bound the rows per station, so this merge and downstream lags can share a shuffle.
    per_key = target_df.union(source_df).repartition(STATION).groupBy(*KEY)
    return per_key.agg(
        *map(merge_mean, MEANS),
        F.sum(OBS_COUNT).alias(OBS_COUNT),
        when(is_matched, "merged").otherwise(F.max("origin")).alias("origin"),
        (~F.min("is_stored")).alias("is_delivered"),
    )
