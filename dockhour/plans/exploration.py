"""Exploratory analysis jobs for bike availability and the factors that affect it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockhour.operators import correlation, distributions, profiles
from dockhour.operators.cleaning import drop_null_rows
from dockhour.operators.enrich import (
    add_calendar_features,
    join_holiday_flag,
    join_holiday_scopes,
    join_weather,
    add_occupancy,
)
from dockhour.operators.rollup import local_hour_rollup
from dockhour.operators.series import add_history
from dockhour.operators.views import with_dashboard_flags
from dockhour.plans.inputs import Inputs
from dockhour.schemas import BIKES, STATION
from dockhour.sources.sinks import Outputs

REPORTED_PERCENTILES = {
    "p01_bikes": (BIKES, 0.01),
    "p05_bikes": (BIKES, 0.05),
    "p50_bikes": (BIKES, 0.5),
    "p95_bikes": (BIKES, 0.95),
    "p99_bikes": (BIKES, 0.99),
    "p01_temp": ("temperature_2m", 0.01),
    "p50_temp": ("temperature_2m", 0.5),
    "p99_temp": ("temperature_2m", 0.99),
    "p99_precip": ("precipitation", 0.99),
    "p99_wind": ("wind_speed_10m", 0.99),
}


def _hours_with_weather(inputs: Inputs) -> DataFrame:
    return join_weather(inputs.hours_in_period(), inputs.weather())


def _panel_with_history_and_weather(inputs: Inputs) -> DataFrame:
    return join_weather(add_history(inputs.panel()), inputs.weather())


def holiday_effect_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of holidays on availability by hour of day from raw reports.

    Reports are averaged per station and hour first to avoid overweighting frequent reporters.
    """
    inputs = Inputs(spark, data_dir)
    reports = drop_null_rows(inputs.reports_in_period(), ["bikes_available"])
    hourly = add_calendar_features(local_hour_rollup(reports))
    return profiles.holiday_effect(join_holiday_scopes(hourly, inputs.holidays()))


def occupancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise station capacity, occupancy ratio and rows per station."""
    hourly = Inputs(spark, data_dir).hours()
    occupancy = add_occupancy(hourly).select("capacity_mean", "occ_ratio")
    row_counts = distributions.value_counts(hourly, STATION).select(
        col("n_rows").alias("rows_per_station")
    )
    measures = occupancy.unionByName(row_counts, allowMissingColumns=True)
    return distributions.describe(measures, measures.columns)


def measure_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact percentiles of availability, temperature, rain and wind over station-hours."""
    percentiles = distributions.percentiles(
        _hours_with_weather(Inputs(spark, data_dir)), REPORTED_PERCENTILES
    )
    return Outputs(spark, out_dir).csv("percentiles", percentiles)


def station_bikes_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate availability percentiles per station directly from the raw reports."""
    reports = Inputs(spark, data_dir).table("status_reports")
    return profiles.station_percentiles_approx(reports, "bikes_available")


def bikes_unit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station-hours by bikes available, in integer bins from 0 to 60."""
    return distributions.unit_histogram(Inputs(spark, data_dir).hours(), BIKES)


def bikes_clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of availability, with negative values clipped to zero."""
    return distributions.clipped_histogram(
        Inputs(spark, data_dir).hours(), BIKES, bins=60, lower=0.0
    )


def box_stats_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of availability for each of the holiday, rain and wind flags."""
    inputs = Inputs(spark, data_dir)
    df = with_dashboard_flags(
        inputs.hours_in_period(), inputs.weather(), inputs.holidays()
    )
    return distributions.box_stats(df, BIKES, ["holiday_any", "is_rain", "is_windy"])


def most_variable_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the 50 stations with the most variable availability."""
    stations = profiles.stations_by_variability(
        Inputs(spark, data_dir).station_hours_in_period()
    )
    return Outputs(spark, out_dir).csv("most_variable_stations", stations)


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean availability by hour of day, day of week and month."""
    return profiles.seasonal_profile(
        add_calendar_features(Inputs(spark, data_dir).hours_in_period())
    )


def hourly_weather_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean availability, temperature and precipitation by hour of day."""
    df = add_calendar_features(_hours_with_weather(Inputs(spark, data_dir)))
    return Outputs(spark, out_dir).csv(
        "hourly_weather_profile", profiles.weather_by_hour(df), ["hour"]
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 7x24 pivot table of mean availability by day of week and hour."""
    return profiles.weekday_hour_pivot(
        add_calendar_features(Inputs(spark, data_dir).hours_in_period())
    )


def holiday_scope_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare availability on city, regional and national holidays and on non-holidays."""
    inputs = Inputs(spark, data_dir)
    df = join_holiday_scopes(
        add_calendar_features(inputs.hours_in_period()), inputs.holidays()
    )
    return profiles.availability_by_scope(df)


def bikes_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean availability per rain intensity bin."""
    return profiles.binned_mean(_hours_with_weather(Inputs(spark, data_dir)))


def condition_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of station-hours with adverse weather, on holidays and on weekends."""
    inputs = Inputs(spark, data_dir)
    df = join_holiday_flag(
        add_calendar_features(_hours_with_weather(inputs)), inputs.holidays()
    )
    return Outputs(spark, out_dir).csv("condition_rates", profiles.condition_shares(df))


def dashboard_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's daily availability KPIs by holiday, rain and wind."""
    inputs = Inputs(spark, data_dir)
    df = with_dashboard_flags(inputs.panel(), inputs.weather(), inputs.holidays())
    return profiles.daily_kpis(df)


def pearson_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation matrix of availability, weather and lag features."""
    matrix = correlation.pearson(
        _panel_with_history_and_weather(Inputs(spark, data_dir))
    )
    return Outputs(spark, out_dir).csv("pearson_matrix", matrix)


def spearman_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the Spearman correlation matrix of availability, weather and lag features."""
    matrix = correlation.spearman(
        _panel_with_history_and_weather(Inputs(spark, data_dir))
    )
    return Outputs(spark, out_dir).csv("spearman_matrix", matrix)


def top_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten columns that correlate most positively with availability."""
    return correlation.find_top_correlations(
        _panel_with_history_and_weather(Inputs(spark, data_dir))
    )
