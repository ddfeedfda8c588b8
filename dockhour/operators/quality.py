"""Data quality reports, and validation checks that fail the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from dockhour.errors import DataQualityError, require_columns
from dockhour.functions import clock
from dockhour.functions.clock import VALID_PERIOD, Period
from dockhour.functions.holidays import SCOPES, SCOPE_FLAGS
from dockhour.functions.numbers import total
from dockhour.operators.cleaning import union_parts
from dockhour.operators.ordering import rank_top_n
from dockhour.schemas import BIKES, DOCKS, HOUR, KEY, SOURCE_MONTH, STATION
from dockhour.storage import checkpoint

# 2^14 registers per HyperLogLog sketch keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14
LATE_THRESHOLD_SECONDS = 3600


def duplicate_report(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Return a one-row summary of duplicate ``keys`` and the surplus rows they account for."""
    require_columns(df, keys)
    rows_per_key = col("count")
    counts = (
        df.groupBy(*keys)
        .count()
        .agg(
            total(rows_per_key).alias("rows_total"),
            count("*").alias("distinct_keys"),
            count_if(rows_per_key > 1).alias("dup_keys"),
            total(when(rows_per_key > 1, rows_per_key)).alias("rows_in_dup_groups"),
            total(rows_per_key - 1).alias("surplus_rows"),
        )
    )
    duplicate_pct = try_divide(col("rows_in_dup_groups") * 100.0, "rows_total")
    return counts.withColumn("pct_rows_in_dup_groups", zeroifnull(duplicate_pct))


def require_unique(df: DataFrame, keys: Sequence[str] = KEY) -> None:
    """Raise ``DataQualityError`` with an example duplicate if ``keys`` are not unique."""
    require_columns(df, keys)
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate:
        raise DataQualityError(f"a key comes more than once: {duplicate.asDict()}")


def require_non_null(df: DataFrame, column: str) -> None:
    """Raise ``DataQualityError`` if ``column`` contains nulls."""
    if not df.filter(col(column).isNull()).isEmpty():
        raise DataQualityError(f"{column} holds nulls")


def reconcile_row_counts(
    input_df: DataFrame, output_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows_in``, ``rows_out`` and ``rows_removed`` between stages, overall or per ``by``."""
    rows_in = input_df.select(*by, lit(False).alias("is_out"))
    rows_out = output_df.select(*by, lit(True).alias("is_out"))
    counts = (
        rows_in.union(rows_out)
        .groupBy(*by)
        .agg(
            count_if(~col("is_out")).alias("rows_in"),
            count_if("is_out").alias("rows_out"),
        )
    )
    return counts.withColumn("rows_removed", col("rows_in") - col("rows_out"))


def _select_with_source_label(
    df: DataFrame, label: Column, partition_col: str
) -> DataFrame:
    metric_cols = [name for name in df.columns if name != partition_col]
    return df.select(label.cast("string").alias("source"), *metric_cols)


def range_audit(
    df: DataFrame, period: Period = VALID_PERIOD, partition_col: str = SOURCE_MONTH
) -> DataFrame:
    """Count rows the ``period`` filter keeps or drops, by reason, per partition and in total."""
    hour = col(HOUR)
    in_period = period.contains(hour)
    conditions = {
        "rows_in": lit(True),
        "rows_kept": in_period,
        "rows_removed": hour.isNull() | ~in_period,
        "rows_too_early": hour < clock.timestamp_ntz_literal(period.first_hour),
        "rows_too_late": hour > clock.timestamp_ntz_literal(period.last_hour),
        "rows_no_time": hour.isNull(),
    }
    per_partition = df.groupBy(partition_col).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
        F.min(when(in_period, hour)).alias("first_kept"),
        F.max(when(in_period, hour)).alias("last_kept"),
    )
    overall = per_partition.agg(
        *[total(name).alias(name) for name in conditions],
        F.min("first_kept").alias("first_kept"),
        F.max("last_kept").alias("last_kept"),
    )
    return _select_with_source_label(
        per_partition, col(partition_col), partition_col
    ).union(_select_with_source_label(overall, lit("total"), partition_col))


def duplicate_audit(
    df: DataFrame, keys: Sequence[str] = KEY, partition_col: str = SOURCE_MONTH
) -> DataFrame:
    """Count rows removed by deduplication: per partition, ``within_months`` and ``global``."""
    key_counts = df.groupBy(partition_col, *keys).count()
    metrics = [total("count").alias("rows_in"), count("*").alias("rows_out")]
    global_key_counts = key_counts.groupBy(*keys).agg(F.sum("count").alias("count"))
    summaries = [
        _select_with_source_label(
            key_counts.groupBy(partition_col).agg(*metrics),
            col(partition_col),
            partition_col,
        ),
        _select_with_source_label(
            key_counts.agg(*metrics), lit("within_months"), partition_col
        ),
        _select_with_source_label(
            global_key_counts.agg(*metrics), lit("global"), partition_col
        ),
    ]
    return union_parts(summaries).withColumn(
        "rows_removed", col("rows_in") - col("rows_out")
    )


def table_summary(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row with the row count, station count, time range and ``extra_aggregates``."""
    return df.agg(
        count("*").alias("n_rows"),
        count_distinct(STATION).alias("n_stations"),
        F.min(HOUR).alias("min_time"),
        F.max(HOUR).alias("max_time"),
        *extra_aggregates,
    )


def null_counts(
    df: DataFrame, columns: Sequence[str] | None = None, n: int = 20
) -> DataFrame:
    """Return the top ``n`` columns by null count, ranked from 1 with ties broken by name."""
    columns = list(columns or df.columns)
    counts = df.agg(*[count_if(col(name).isNull()).alias(name) for name in columns])
    unpivoted = counts.unpivot([], columns, "column_name", "null_count")
    ranked = rank_top_n(unpivoted, [desc("null_count"), "column_name"], n)
    return ranked.select("column_name", "null_count", "rank")


def invalid_value_conditions() -> dict[str, Column]:
    """Return conditions that flag out-of-range availability and weather values."""
    return {
        "neg_bikes": col(BIKES) < 0,
        "neg_docks": col(DOCKS) < 0,
        "neg_precip": col("precipitation") < 0,
        "weird_temp": ~col("temperature_2m").between(-10, 45),
    }


def invalid_capacity_conditions() -> dict[str, Column]:
    """Return conditions that flag an invalid station capacity (bikes plus docks)."""
    capacity = col(BIKES) + col(DOCKS)
    return {
        "zero_capacity": capacity <= 0,
        "bikes_over_capacity": col(BIKES) > capacity,
    }


def count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row of violation counts per condition. A null result is not a violation."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.agg(count("*").alias("n_rows"), *counts)


def _holiday_counts() -> list[Column]:
    per_scope = [
        total(name).alias(f"{scope}_rows") for name, scope in zip(SCOPE_FLAGS, SCOPES)
    ]
    return [total("holiday_any").alias("holiday_any_rows"), *per_scope]


def holiday_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all rows, holiday rows and rows in each holiday scope, overall or per ``by``."""
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *_holiday_counts())


def bi_totals(bi_df: DataFrame) -> DataFrame:
    """Return control totals for the dashboard table."""
    return table_summary(
        bi_df,
        *_holiday_counts(),
        total("is_rain").alias("rain_rows"),
        total("is_windy").alias("windy_rows"),
        F.max("precipitation").alias("max_precip"),
    )


def most_frequent_scopes(df: DataFrame, n: int = 30) -> DataFrame:
    """Return the ``n`` most frequent ``holiday_scope`` values, counting null as a value."""
    counts = df.groupBy("holiday_scope").agg(count("*").alias("n_rows"))
    return rank_top_n(counts, [desc("n_rows"), asc_nulls_last("holiday_scope")], n)


def earliest_holidays(df: DataFrame, n: int = 30) -> DataFrame:
    """Return the earliest ``n`` holidays in the data, with scope, name and row count."""
    days = df.filter(col("holiday_any") == 1).groupBy(
        "date", "holiday_scope", "holiday_name"
    )
    return days.agg(count("*").alias("n_rows")).orderBy("date").limit(n)


def calendar_summary(holidays: DataFrame) -> DataFrame:
    """Return one row with a holiday calendar's row and distinct date counts, range and years."""
    years = sort_array(collect_set(year("date")))
    return holidays.agg(
        count("*").alias("n_rows"),
        count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        array_join(years.cast("array<string>"), ",").alias("years"),
    )


def readings_summary(readings: DataFrame) -> DataFrame:
    """Return counts and time range of sensor readings per site, per variable and in total."""
    series_stats = checkpoint(
        readings.groupBy("codi_estacio", "codi_variable").agg(
            count("*").alias("n"),
            F.min("data").alias("first"),
            F.max("data").alias("last"),
        )
    )

    def aggregate_level(level: str, *by: str) -> DataFrame:
        metrics = series_stats.groupBy(*by).agg(
            total("n").alias("n_readings"),
            count_distinct("codi_estacio").alias("n_sites"),
            count_distinct("codi_variable").alias("n_variables"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
        member = col(*by).cast("string") if by else lit(level)
        return metrics.select(
            lit(level).alias("level"), member.alias("member"), "*"
        ).drop(*by)

    return union_parts(
        [
            aggregate_level("site", "codi_estacio"),
            aggregate_level("variable", "codi_variable"),
            aggregate_level("total"),
        ]
    )


def delivery_profile_approx(
    reports: DataFrame, partition_col: str = SOURCE_MONTH
) -> DataFrame:
    """Count reports and estimate distinct stations and station-hours, per partition and in total.

    The total merges the per-partition HyperLogLog sketches, so the reports are scanned once.
    """
    station = col(STATION)
    epoch_seconds = col("last_reported")
    station_hour = when(
        station.isNotNull() & epoch_seconds.isNotNull(),
        xxhash64(station, clock.epoch_hour(epoch_seconds)),
    )
    sketch_inputs = {"approx_stations": station, "approx_station_hours": station_hour}
    per_partition = reports.groupBy(partition_col).agg(
        count("*").alias("n_reports"),
        *[
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    overall = per_partition.agg(
        total("n_reports").alias("n_reports"),
        *[hll_union_agg(name).alias(name) for name in sketch_inputs],
    )
    sketches = _select_with_source_label(
        per_partition, col(partition_col), partition_col
    ).union(_select_with_source_label(overall, lit("total"), partition_col))
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_inputs}
    )


def count_violations_by_arrival_day(
    reports: DataFrame, period: Period = VALID_PERIOD
) -> DataFrame:
    """Count reports and each type of violation per UTC arrival date. Supports streaming input."""
    event_time = col("last_reported")
    arrival_time = col("last_updated")
    bikes = col("bikes_available").cast("long")
    docks = col("docks_available")
    is_valid_time = coalesce(period.contains_epoch(event_time), lit(False))
    day = when(
        clock.is_epoch_seconds(arrival_time),
        clock.from_epoch_seconds(arrival_time).cast("date"),
    )
    counts = reports.groupBy(day.alias("arrival_day")).agg(
        count("*").alias("n_reports"),
        count_if(col(STATION).isNull()).alias("n_no_station"),
        count_if(~is_valid_time).alias("n_bad_time"),
        count_if((bikes < 0) | (docks < 0)).alias("n_negative"),
        count_if(bikes + docks <= 0).alias("n_zero_capacity"),
        count_if(
            when(is_valid_time, arrival_time > event_time + LATE_THRESHOLD_SECONDS)
        ).alias("n_late"),
    )
    label = coalesce(col("arrival_day").cast("string"), lit("unknown"))
    return counts.withColumn("arrival_day", label)
