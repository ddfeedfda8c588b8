"""Jobs that report on data coverage per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockhour.operators import coverage
from dockhour.operators.distributions import clipped_histogram, ecdf, value_counts
from dockhour.operators.series import add_history
from dockhour.plans.inputs import Inputs
from dockhour.schemas import STATION
from dockhour.sources.sinks import Outputs
from dockhour.sources.tables import scan_csv
from dockhour.storage import cached, checkpoint


def _load_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.station_coverage(Inputs(spark, data_dir).station_hours_in_period())


def _hours_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.hours_per_station(Inputs(spark, data_dir).station_hours_in_period())


def _stations_per_tag(tagged: DataFrame) -> DataFrame:
    return value_counts(tagged, "coverage_tag").withColumnRenamed(
        "n_rows", "n_stations"
    )


def station_coverage_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag each station as noise, new, gappy or full based on coverage over its lifetime.

    Tags are computed from the published CSV so that they always match what analysts see.
    """
    coverage_stats = _load_station_coverage(spark, data_dir)
    out = Outputs(spark, out_dir)
    out.csv("station_coverage", coverage_stats)
    published = scan_csv(spark, out.path("station_coverage.csv"), coverage_stats.schema)
    tagged = out.csv("station_coverage_tags", coverage.tag_coverage(published))
    out.csv("station_coverage_tags_report", _stations_per_tag(tagged))
    return tagged


def station_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rate each station's coverage over its own lifetime and over the dataset's full time range."""
    out = Outputs(spark, out_dir)
    with cached(_load_station_coverage(spark, data_dir)) as coverage_stats:
        tagged = out.table(
            "station_quality",
            coverage.tag_quality(coverage.with_global_coverage(coverage_stats)),
        )
    out.csv("station_quality", tagged)
    out.csv("station_quality_report", _stations_per_tag(tagged))
    return tagged


def coverage_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that each minimum-history threshold would exclude."""
    return coverage.count_stations_below(_hours_per_station(spark, data_dir))


def station_lag_null_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the null rates of the lag features per station."""
    null_rates = coverage.lag_null_rates(add_history(Inputs(spark, data_dir).panel()))
    return Outputs(spark, out_dir).csv("station_lag_null_rates", null_rates)


def station_row_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the hours of history per station."""
    return coverage.station_row_quantiles(_hours_per_station(spark, data_dir))


def station_row_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated quartiles of the hours of history per station."""
    return coverage.station_row_quantiles(
        _hours_per_station(spark, data_dir), exact=True
    )


def station_first_seen_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by the year of their first report."""
    return coverage.first_seen_cohorts(
        Inputs(spark, data_dir).station_hours_in_period()
    )


def station_rows_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of the hours of history per station."""
    return ecdf(_hours_per_station(spark, data_dir), "n_hours", tie_break=[STATION])


def station_rows_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin stations by their hours of history, clipped at the 99th percentile."""
    hour_counts = checkpoint(_hours_per_station(spark, data_dir))
    histogram = clipped_histogram(hour_counts, "n_hours", bins=50, upper_quantile=0.99)
    return histogram.withColumnRenamed("n_rows", "n_stations")


def best_and_worst_covered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10 and bottom 30 stations by hours of history."""
    hour_counts = _hours_per_station(spark, data_dir)
    best = coverage.rank_stations_by_hours(hour_counts, 10, ascending=False)
    worst = coverage.rank_stations_by_hours(hour_counts, 30, ascending=True)
    return best.select(lit("best").alias("side"), "*").union(
        worst.select(lit("worst"), "*")
    )


def availability_by_coverage_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of reporting stations and their availability by month and coverage tag."""
    return coverage.monthly_availability_by_tag(Inputs(spark, data_dir).panel())
