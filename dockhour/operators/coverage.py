"""Station coverage metrics and threshold-based classification."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    hour,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from dockhour.functions.clock import hours_spanned
from dockhour.functions.numbers import total
from dockhour.operators.distributions import QUARTILES, describe
from dockhour.operators.ordering import rank_top_n
from dockhour.operators.quality import table_summary
from dockhour.schemas import BIKES, HOUR, STATION


@dataclass(frozen=True)
class CoverageThresholds:
    """Thresholds for classifying stations as noise, new, sparse or fully covered."""

    noise_rows: int = 1_000
    dashboard_rows: int = 10_000
    training_rows: int = 20_000
    full_ratio: float = 0.9
    new_since_year: int = 2024

    def fits_dashboards(self, n_rows: Column) -> Column:
        """Check whether a station has enough hourly rows for dashboards."""
        return n_rows >= self.dashboard_rows

    def fits_training(self, n_rows: Column, coverage_ratio: Column) -> Column:
        """Check whether a station has enough rows and coverage for model training."""
        return (n_rows >= self.training_rows) & (coverage_ratio >= self.full_ratio)


DEFAULT_COVERAGE_THRESHOLDS = CoverageThresholds()


def station_coverage(df: DataFrame) -> DataFrame:
    """Compute each station's row count, distinct hours and days, and coverage of its time range.

    Each day's hours are stored as a 24-bit mask, so exact distinct counts shuffle one row per
    station and day instead of one per hour.
    """
    hour_bit = call_function("shiftleft", lit(1), hour(HOUR))
    daily_stats = df.groupBy(STATION, col(HOUR).cast("date").alias("date")).agg(
        count("*").alias("n_rows"),
        bit_or(hour_bit).alias("hours"),
        F.min(HOUR).alias("min_time"),
        F.max(HOUR).alias("max_time"),
    )
    min_time = F.min("min_time")
    max_time = F.max("max_time")
    station_stats = daily_stats.groupBy(STATION).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(bit_count("hours")).alias("n_distinct_hours"),
        min_time.alias("min_time"),
        max_time.alias("max_time"),
        year(min_time).alias("first_year"),
        year(max_time).alias("last_year"),
        count("date").alias("n_days"),
        hours_spanned(min_time, max_time).alias("expected_hours"),
    )
    return station_stats.withColumn(
        "coverage_ratio", col("n_distinct_hours") / col("expected_hours")
    )


def with_global_coverage(coverage: DataFrame) -> DataFrame:
    """Extend ``station_coverage`` output with coverage of the time range across all stations."""
    global_hours = coverage.agg(
        hours_spanned(F.min("min_time"), F.max("max_time"))
    ).first()[0]
    expected_hours = lit(global_hours).cast("long")
    local_coverage = coverage.drop("n_days").withColumnRenamed(
        "expected_hours", "expected_hours_local"
    )
    return local_coverage.withColumns(
        {
            "expected_hours_global": expected_hours,
            "coverage_ratio_global": col("n_distinct_hours") / expected_hours,
        }
    )


def tag_coverage(
    coverage: DataFrame, thresholds: CoverageThresholds = DEFAULT_COVERAGE_THRESHOLDS
) -> DataFrame:
    """Add ``coverage_tag`` based on each station's own time range. Nulls match no condition."""
    n_rows = col("n_rows")
    has_short_history = n_rows < thresholds.training_rows
    tag = (
        when(n_rows < thresholds.noise_rows, "noise_very_sparse")
        .when(
            has_short_history & (col("first_year") >= thresholds.new_since_year),
            "new_station",
        )
        .when(
            has_short_history | (col("coverage_ratio") < thresholds.full_ratio),
            "sparse_or_gappy",
        )
        .otherwise("full_coverage")
    )
    return coverage.withColumn("coverage_tag", tag)


def tag_quality(
    coverage: DataFrame, thresholds: CoverageThresholds = DEFAULT_COVERAGE_THRESHOLDS
) -> DataFrame:
    """Add a stricter ``coverage_tag``: full coverage must also hold over the global time range."""
    has_full_coverage = (col("coverage_ratio") >= thresholds.full_ratio) & (
        col("coverage_ratio_global") >= thresholds.full_ratio
    )
    tag = (
        when(col("n_rows") < thresholds.noise_rows, "noise_very_sparse")
        .when(col("first_year") >= thresholds.new_since_year, "new_station")
        .when(has_full_coverage, "full_coverage")
        .otherwise("sparse_or_gappy")
    )
    return coverage.withColumn("coverage_tag", tag)


def hours_per_station(df: DataFrame) -> DataFrame:
    """Count the distinct hours per station as ``n_hours``."""
    return station_coverage(df).select(
        STATION, col("n_distinct_hours").alias("n_hours")
    )


def count_stations_below(
    stations: DataFrame, thresholds: Sequence[int] = (100, 1_000, 10_000, 20_000)
) -> DataFrame:
    """Count the stations with ``n_hours`` below each threshold."""
    counts = [
        struct(
            lit(threshold).alias("threshold"),
            count_if(col("n_hours") < threshold).alias("n_stations"),
        )
        for threshold in thresholds
    ]
    totals = stations.agg(
        array(*counts).alias("counts"), count("*").alias("total_stations")
    )
    return totals.select(inline("counts"), "total_stations")


def station_row_quantiles(stations: DataFrame, exact: bool = False) -> DataFrame:
    """Return the count, min, max and quartiles (approximate unless ``exact``) of ``n_hours``."""
    if exact:
        stats = describe(stations, ["n_hours"]).select(
            "n",
            col("min_value").cast("long"),
            "p25",
            "p50",
            "p75",
            col("max_value").cast("long"),
        )
    else:
        quartiles = percentile_approx(col("n_hours").cast("double"), list(QUARTILES))
        stats = stations.agg(
            count("*"),
            F.min("n_hours"),
            quartiles[0],
            quartiles[1],
            quartiles[2],
            F.max("n_hours"),
        )
    return stats.toDF("n_stations", "min_rows", "p25", "p50", "p75", "max_rows")


def rank_stations_by_hours(stations: DataFrame, n: int, ascending: bool) -> DataFrame:
    """Return the bottom or top ``n`` stations by ``n_hours``, breaking ties by lowest ID."""
    return rank_top_n(
        stations, [asc("n_hours") if ascending else desc("n_hours"), STATION], n
    )


def first_seen_cohorts(df: DataFrame) -> DataFrame:
    """Count stations by the year they first appear."""
    stations = df.groupBy(STATION).agg(year(F.min(HOUR)).alias("first_year"))
    return stations.groupBy("first_year").agg(count("*").alias("n_stations"))


def lag_null_rates(lagged_df: DataFrame) -> DataFrame:
    """Compute row count, time range, lag null rates (0 to 1) and mean ``obs_count`` per station."""
    return lagged_df.groupBy(STATION).agg(
        count("*").alias("n_rows"),
        F.min(HOUR).alias("min_time"),
        F.max(HOUR).alias("max_time"),
        avg(col("lag_1h_bikes").isNull().cast("int")).alias("pct_null_lag1"),
        avg(col("lag_24h_bikes").isNull().cast("int")).alias("pct_null_lag24"),
        avg("obs_count").alias("mean_obs_count"),
    )


def flag_reliable_stations(
    panel: DataFrame,
    coverage: DataFrame,
    thresholds: CoverageThresholds = DEFAULT_COVERAGE_THRESHOLDS,
) -> DataFrame:
    """Join station coverage metrics and BI and ML eligibility flags onto ``panel``."""
    n_rows = col("n_distinct_hours")
    coverage_ratio = col("coverage_ratio")
    station_flags = coverage.select(
        STATION,
        n_rows.alias("station_rows"),
        coverage_ratio,
        thresholds.fits_dashboards(n_rows).cast("int").alias("in_bi_view"),
        thresholds.fits_training(n_rows, coverage_ratio)
        .cast("int")
        .alias("in_ml_view"),
    )
    return panel.join(station_flags, STATION)


def stage_profile(
    source_df: DataFrame,
    panel: DataFrame,
    thresholds: CoverageThresholds = DEFAULT_COVERAGE_THRESHOLDS,
) -> DataFrame:
    """Profile counts and time range at the ``delivered``, ``clean``, ``bi`` and ``ml`` stages."""
    null_bikes = count_if(col(BIKES).isNull()).alias("null_bikes")
    station_stats = panel.groupBy(STATION).agg(
        count("*").alias("n_rows"),
        null_bikes,
        F.min(HOUR).alias("first"),
        F.max(HOUR).alias("last"),
    )
    n_rows = col("n_rows")
    coverage_ratio = n_rows / hours_spanned(col("first"), col("last"))

    def summarise_stage(name: str, is_included: Column) -> Column:
        return struct(
            lit(name).alias("stage"),
            total(when(is_included, n_rows)).alias("n_rows"),
            count_if(is_included).alias("n_stations"),
            total(when(is_included, col("null_bikes"))).alias("null_bikes"),
            F.min(when(is_included, col("first"))).alias("min_time"),
            F.max(when(is_included, col("last"))).alias("max_time"),
        )

    stages = array(
        summarise_stage("clean", lit(True)),
        summarise_stage("bi", thresholds.fits_dashboards(n_rows)),
        summarise_stage("ml", thresholds.fits_training(n_rows, coverage_ratio)),
    )
    downstream_stats = station_stats.agg(stages.alias("stages")).select(
        inline("stages")
    )
    return downstream_stats.unionByName(
        table_summary(source_df, null_bikes, lit("delivered").alias("stage"))
    )


def monthly_availability_by_tag(
    panel: DataFrame, thresholds: CoverageThresholds = DEFAULT_COVERAGE_THRESHOLDS
) -> DataFrame:
    """Compute station count, row count and mean availability per coverage tag and month."""
    month_start = trunc(col(HOUR).cast("date"), "month").alias("month_start")
    monthly_stats = panel.groupBy(STATION, month_start).agg(
        count("*").alias("month_rows"),
        F.sum(BIKES).alias("sum"),
        count(BIKES).alias("count"),
        F.min(HOUR).alias("first"),
        F.max(HOUR).alias("last"),
    )
    station_window = Window.partitionBy(STATION)
    n_rows = F.sum("month_rows").over(station_window)
    min_time = F.min("first").over(station_window)
    max_time = F.max("last").over(station_window)
    coverage = monthly_stats.withColumns(
        {
            "n_rows": n_rows,
            "first_year": year(min_time),
            "coverage_ratio": n_rows / hours_spanned(min_time, max_time),
        }
    )
    return (
        tag_coverage(coverage, thresholds)
        .groupBy("coverage_tag", "month_start")
        .agg(
            count("*").alias("n_stations"),
            F.sum("month_rows").alias("n_rows"),
            try_divide(F.sum("sum"), F.sum("count")).alias("mean_bikes"),
        )
    )
