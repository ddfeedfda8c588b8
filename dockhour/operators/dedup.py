"""Deduplication strategies, which differ only in how they resolve conflicting duplicates.

Every strategy is an aggregation with a fixed-size buffer. Duplicates are therefore combined
map-side, and even a hot key contributes only one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    coalesce,
    col,
    lit,
    min_by,
    try_divide,
    when,
)

from dockhour.errors import require_columns
from dockhour.functions.numbers import total
from dockhour.schemas import (
    CALENDAR,
    KEY,
    MEANS,
    OBS_COUNT,
    ROW_ID,
    SOURCE_MONTH,
    WEATHER,
)


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    require_columns(df, keys)
    return [name for name in df.columns if name not in keys]


def _first_non_null(column: str, order: str | None) -> Column:
    if order is None:
        return any_value(column, True).alias(column)
    return min_by(column, when(col(column).isNotNull(), col(order))).alias(column)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str] = KEY, order: str = ROW_ID
) -> DataFrame:
    """Keep the first row per key, including its nulls. ``order`` must be unique and non-null."""
    require_columns(df, [order])
    agg_exprs = [min_by(name, order).alias(name) for name in _value_columns(df, keys)]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def dedup_within_parts(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    part: str = SOURCE_MONTH,
    order: str = ROW_ID,
) -> DataFrame:
    """Keep the first row per key in each ``part`` partition. Cross-partition duplicates remain."""
    return dedup_keep_first(df, [part, *keys], order)


def dedup_avg_max(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    max_columns: Sequence[str] = (OBS_COUNT, *CALENDAR, "is_holiday"),
) -> DataFrame:
    """Deduplicate by key, taking the maximum of ``max_columns`` and the mean of other columns."""
    agg_exprs = [
        (F.max(name) if name in max_columns else avg(name)).alias(name)
        for name in _value_columns(df, keys)
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def dedup_any_value(
    df: DataFrame, keys: Sequence[str] = KEY, order: str | None = ROW_ID
) -> DataFrame:
    """Keep each column's first non-null value per key. Values may come from different rows."""
    agg_exprs = [
        _first_non_null(name, order)
        for name in _value_columns(df, keys)
        if name != order
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def effective_weight(column: str, weight: Column) -> Column:
    """Return ``weight`` if it is positive and ``column`` is non-null, otherwise null."""
    return when(col(column).isNotNull() & (weight > 0), weight.cast("double"))


def weighted_terms(weight: Column) -> dict[str, Column]:
    """Build the four per-row terms that are summed to compute each measure's ``weighted_mean``."""
    terms = {}
    for name in MEANS:
        terms[f"{name}_weighted_sum"] = col(name) * effective_weight(name, weight)
        terms[f"{name}_weight"] = effective_weight(name, weight)
        terms[f"{name}_sum"] = col(name)
        terms[f"{name}_count"] = col(name).isNotNull().cast("long")
    return terms


def weighted_mean(column: str) -> Column:
    """Compute the weighted mean from summed ``weighted_terms``.

    Falls back to the unweighted mean if no value has a positive weight.
    """
    return coalesce(
        try_divide(f"{column}_weighted_sum", f"{column}_weight"),
        try_divide(f"{column}_sum", f"{column}_count"),
    )


def dedup_weighted(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    order: str | None = ROW_ID,
    weight: str = OBS_COUNT,
    carry: Sequence[str] = (*CALENDAR, "is_holiday", *WEATHER),
) -> DataFrame:
    """Deduplicate by key, taking weighted means of the ``MEANS`` columns and summing ``weight``.

    Weights default to 1 if ``df`` has no weight column. Any ``carry`` columns present keep
    their first non-null value, and all other columns are dropped.
    """
    require_columns(df, [*keys, *MEANS])
    row_weight = col(weight) if weight in df.columns else lit(1)
    carry_columns = [name for name in carry if name in df.columns]
    sums = [
        F.sum(term).alias(name) for name, term in weighted_terms(row_weight).items()
    ]
    aggregated_df = df.groupBy(*keys).agg(
        *sums,
        total(row_weight).alias(weight),
        *[_first_non_null(name, order) for name in carry_columns],
    )
    means = [weighted_mean(name).alias(name) for name in MEANS]
    return aggregated_df.select(*keys, *means, weight, *carry_columns)
