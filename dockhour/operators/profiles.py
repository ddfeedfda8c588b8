"""Aggregate availability by time, holiday and weather for the charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from dockhour.functions.numbers import flag
from dockhour.literals import literal_table
from dockhour.operators.enrich import add_occupancy
from dockhour.schemas import BIKES, DOCKS, STATION

# Bin edges for hourly rainfall in millimetres; the negative first edge gives dry hours their own bin.
RAIN_EDGES = (-0.001, 0, 0.1, 0.5, 1, 2, 5, 100)
RAIN_LABELS = ("0", "0-0.1", "0.1-0.5", "0.5-1", "1-2", "2-5", "5+")


def _n_rows() -> Column:
    return count("*").alias("n_rows")


def _mean_bikes() -> Column:
    return avg(BIKES).alias("mean_bikes")


def _std_bikes() -> Column:
    """Return the sample standard deviation, exactly 0 if constant so rounding cannot break ties."""
    return (stddev_samp(BIKES) * flag(F.min(BIKES) < F.max(BIKES))).alias("std_bikes")


def seasonal_profile(
    df: DataFrame, by: Sequence[str] = ("hour", "dayofweek", "month")
) -> DataFrame:
    """Return row count and mean availability per ``value`` of each ``dimension`` in ``by``."""
    subtotals = df.groupBy(*by).agg(
        _n_rows(), F.sum(BIKES).alias("sum"), count(BIKES).alias("count")
    )
    unpivoted = subtotals.unpivot(
        ["n_rows", "sum", "count"], list(by), "dimension", "value"
    )
    return unpivoted.groupBy("dimension", "value").agg(
        F.sum("n_rows").alias("n_rows"),
        try_divide(F.sum("sum"), F.sum("count")).alias("mean_bikes"),
    )


def weather_by_hour(df: DataFrame) -> DataFrame:
    """Return mean availability, temperature and precipitation per hour of day."""
    return df.groupBy("hour").agg(
        _mean_bikes(),
        avg("temperature_2m").alias("mean_temp"),
        avg("precipitation").alias("mean_precip"),
    )


def weekday_hour_pivot(df: DataFrame) -> DataFrame:
    """Pivot mean availability to one row per weekday, with columns ``h00`` to ``h23``."""
    hours = list(range(24))
    pivoted = df.groupBy("dayofweek").pivot("hour", hours).avg(BIKES)
    return pivoted.toDF("dayofweek", *[f"h{hour:02d}" for hour in hours])


def holiday_effect(df: DataFrame) -> DataFrame:
    """Compare mean availability on holidays and non-holidays per hour of day."""
    is_holiday = col("holiday_any") == 1
    hourly_stats = df.groupBy("hour").agg(
        count_if(is_holiday).alias("n_holiday"),
        count_if(~is_holiday).alias("n_other"),
        avg(when(is_holiday, col(BIKES))).alias("mean_holiday"),
        avg(when(~is_holiday, col(BIKES))).alias("mean_other"),
    )
    return hourly_stats.withColumn(
        "difference", col("mean_holiday") - col("mean_other")
    )


def availability_by_scope(df: DataFrame) -> DataFrame:
    """Return row count, mean and sample stddev of availability per ``holiday_scope_final``."""
    return df.groupBy("holiday_scope_final").agg(_n_rows(), _mean_bikes(), _std_bikes())


def binned_mean(
    df: DataFrame,
    column: str = "precipitation",
    edges: Sequence[float] = RAIN_EDGES,
    labels: Sequence[str] = RAIN_LABELS,
) -> DataFrame:
    """Return row count and mean availability per ``(lower, upper]`` bin of ``column``.

    Empty bins are kept; null and out-of-range values are excluded.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("there must be one more edge than labels")
    value = col(column)
    bin_index = coalesce(
        *[when(value <= edge, i) for i, edge in enumerate(edges[1:], 1)]
    )
    in_range_df = df.filter((value > edges[0]) & (value <= edges[-1]))
    means = in_range_df.groupBy(bin_index.alias("band_no")).agg(
        _n_rows(), _mean_bikes()
    )
    bins = literal_table(
        df.sparkSession, enumerate(labels, 1), "band_no int, band string"
    )
    return bins.join(broadcast(means), "band_no", "left").fillna(0, ["n_rows"])


def candidate_feature_conditions() -> dict[str, Column]:
    """Return conditions for candidate model features, to be screened by frequency."""
    return {
        "pct_rain_heavy": col("precipitation") >= 1,
        "pct_wind_strong": col("wind_speed_10m") >= 25,
        "pct_cold": col("temperature_2m") <= 5,
        "pct_hot": col("temperature_2m") >= 30,
        "pct_holiday": col("is_holiday") == 1,
        "pct_weekend": col("is_weekend") == 1,
    }


def condition_shares(
    df: DataFrame, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row with the fraction of rows (0 to 1) that match each condition."""
    conditions = conditions or candidate_feature_conditions()
    return df.agg(
        _n_rows(), *[avg(flag(cond)).alias(name) for name, cond in conditions.items()]
    )


def stations_by_variability(df: DataFrame, n: int = 50) -> DataFrame:
    """Return the top ``n`` stations by sample standard deviation of availability, descending."""
    stations = df.groupBy(STATION).agg(_mean_bikes(), _std_bikes(), _n_rows())
    return stations.orderBy(desc_nulls_last("std_bikes"), STATION).limit(n)


def daily_kpis(df: DataFrame) -> DataFrame:
    """Aggregate dashboard KPIs by date and the rain, wind and holiday flags."""
    return (
        add_occupancy(df)
        .groupBy("date", "is_rain", "is_windy", "holiday_any")
        .agg(
            _n_rows(),
            count_distinct(STATION).alias("n_stations"),
            _mean_bikes(),
            avg(DOCKS).alias("mean_docks"),
            avg("ebike_mean").alias("mean_ebikes"),
            avg("temperature_2m").alias("mean_temp"),
            avg("occ_ratio").alias("mean_occupancy"),
        )
    )


def station_percentiles_approx(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the exact count, min and max and approximate percentiles of ``column`` per station."""
    non_null_df = df.filter(col(STATION).isNotNull() & col(column).isNotNull())
    station_stats = non_null_df.groupBy(STATION).agg(
        count("*").alias("n_reports"),
        F.min(column).alias("min_bikes"),
        F.max(column).alias("max_bikes"),
        percentile_approx(column, list(probabilities), round(1 / rank_error)).alias(
            "estimates"
        ),
    )
    percentile_cols = {
        f"p{round(q * 100):02d}": col("estimates")[index].cast("double")
        for index, q in enumerate(probabilities)
    }
    return station_stats.withColumns(percentile_cols).drop("estimates")
