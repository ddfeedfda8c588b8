"""Exact quantiles, summary statistics, box plots and histograms.

Spark's exact ``percentile`` collects all distinct values of a column in one task. This module
first aggregates to value counts, then computes cumulative counts over range partitions, so no
task needs to hold more than its own partition to compute an exact quantile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    sqrt,
    try_divide,
    when,
)

from dockhour.functions.numbers import total
from dockhour.literals import literal_table
from dockhour.operators.cleaning import drop_null_rows
from dockhour.operators.ordering import add_row_numbers, add_cumulative_counts

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5
EDGE_TOLERANCE = 1e-9


def _distribution(df: DataFrame) -> DataFrame:
    """Compute counts ``n``, ``n_before`` and ``n_total`` per integer ``series`` and ``value``."""
    non_null_df = df.filter(col("value").isNotNull())
    counts = non_null_df.groupBy("series", "value").agg(F.count("*").alias("n"))
    return add_cumulative_counts(counts, "series", "value", ["n"])


def _column_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the distributions of ``columns`` in one pass. ``series`` is the column index."""
    values = array(*[col(name).cast("double") for name in columns])
    return _distribution(df.select(posexplode(values).alias("series", "value")))


def _quantile(q: float) -> Column:
    """Aggregate a distribution to quantile ``q``, interpolating at position ``q * (n - 1)``."""
    position = (col("n_total") - 1) * q
    lower = F.max(when(col("n_before") <= floor(position), col("value")))
    upper = F.max(when(col("n_before") <= ceil(position), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def percentiles(df: DataFrame, specs: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Return one row of exact quantiles. ``specs`` maps output names to ``(column, level)``."""
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    levels = list(dict.fromkeys(q for _, q in specs.values()))
    per_column = (
        _column_distribution(df, columns)
        .groupBy("series")
        .agg(array(*map(_quantile, levels)).alias("quantiles"))
    )

    def select_quantile(column: str, q: float) -> Column:
        matches_column = col("series") == columns.index(column)
        return F.max(when(matches_column, col("quantiles")[levels.index(q)]))

    return per_column.agg(
        *[select_quantile(*spec).alias(name) for name, spec in specs.items()]
    )


def quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> list[list[float]]:
    """Return up to ``bins - 1`` observed values per column as equal-frequency bin edges."""
    n_before = col("n_before")
    n_cumulative = col("n_before") + col("n")
    start_bin, end_bin = (
        floor(count * bins / col("n_total")) for count in (n_before, n_cumulative)
    )
    crosses_boundary = end_bin > start_bin
    edges_df = _column_distribution(df, columns).filter(
        crosses_boundary & (n_cumulative < col("n_total"))
    )
    edges = [[] for _ in columns]
    for series, value in sorted(edges_df.select("series", "value").collect()):
        edges[series].append(value)
    return edges


def equi_depth_histogram(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Return ``low``, ``high`` and count ``n`` for up to ``bins`` equi-depth bins per column.

    ``series`` is the column index. Equal values are never split across bins.
    """
    bin_index = floor(col("n_before") * bins / col("n_total")).alias("place")
    per_bin = _column_distribution(df, columns).groupBy("series", bin_index)
    agg_exprs = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("n"),
    ]
    return per_bin.agg(*agg_exprs).drop("place")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per column."""
    distribution = _column_distribution(df, columns)
    value, n = col("value"), col("n")
    means = distribution.groupBy("series").agg(
        (F.sum(value * n) / F.sum(n)).alias("mean")
    )
    sum_of_squares = F.sum(n * (value - col("mean")) ** 2)
    summary = (
        distribution.join(broadcast(means), "series")
        .groupBy("series")
        .agg(
            F.sum(n).alias("n"),
            first("mean").alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *[_quantile(q).alias(f"p{round(q * 100)}") for q in QUARTILES],
            F.max(value).alias("max_value"),
        )
    )
    measures_df = literal_table(
        df.sparkSession, enumerate(columns), "series int, measure string"
    )
    return (
        measures_df.join(broadcast(summary), "series", "left")
        .drop("series")
        .fillna(0, ["n"])
    )


def box_stats(df: DataFrame, column: str, flag_columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier count of ``column``, grouped by each 0/1 flag."""
    series_ids = array(
        *[col(name).cast("int") + 2 * index for index, name in enumerate(flag_columns)]
    )
    long_df = df.select(
        explode(series_ids).alias("series"), col(column).cast("double").alias("value")
    )
    distribution = _distribution(long_df.filter(col("series").isNotNull()))
    quartiles = distribution.groupBy("series").agg(
        F.sum("n").alias("n_rows"),
        *[
            _quantile(q).alias(name)
            for name, q in zip(["q1", "median", "q3"], QUARTILES)
        ],
    )
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1")) + EDGE_TOLERANCE
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    stats = (
        distribution.join(broadcast(quartiles), "series")
        .groupBy(quartiles.columns)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            total(when(~is_inlier, col("n"))).alias("n_outliers"),
        )
    )
    return stats.select(
        get(lit(list(flag_columns)), shiftright("series", 1)).alias("condition"),
        (col("series") % 2).alias("flag"),
        *stats.columns[1:],
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows per non-null value of ``column`` as ``n_rows``."""
    return (
        drop_null_rows(df, [column]).groupBy(column).agg(F.count("*").alias("n_rows"))
    )


def unit_histogram(
    df: DataFrame, column: str, low: int = 0, high: int = 60
) -> DataFrame:
    """Count values from ``low`` to ``high`` in unit-width bins, omitting empty bins."""
    in_range_df = df.filter(col(column).between(low, high))
    return value_counts(
        in_range_df.select(floor(column).cast("int").alias("bin")), "bin"
    )


def clipped_histogram(
    df: DataFrame,
    column: str,
    bins: int,
    lower: float | None = None,
    upper_quantile: float | None = None,
) -> DataFrame:
    """Count rows in equal-width bins over the observed range, including empty bins.

    Values are first clipped to ``lower`` and their exact ``upper_quantile``. Bins are half-open,
    ``[start, end)``, except the last, which includes the maximum.
    """
    value = col(column).cast("double")
    non_null_df = df.filter(value.isNotNull())
    if upper_quantile is not None:
        cap = percentiles(non_null_df, {"cap": (column, upper_quantile)}).first()["cap"]
        value = least(value, lit(cap))
    if lower is not None:
        value = greatest(value, lit(lower))
    low, high = non_null_df.agg(F.min(value), F.max(value)).first()
    edge_schema = "bin int, bin_start double, bin_end double"
    if low is None:
        return literal_table(df.sparkSession, [], f"{edge_schema}, n_rows long")
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = [low + index * width for index in range(bins)] + [high]
    bin_index = least(floor((value - low + EDGE_TOLERANCE) / width), lit(bins - 1))
    counts = value_counts(non_null_df.select(bin_index.cast("int").alias("bin")), "bin")
    all_bins = literal_table(
        df.sparkSession, zip(range(bins), edges, edges[1:]), edge_schema
    )
    return all_bins.join(broadcast(counts), "bin", "left").fillna(0, ["n_rows"])


def ecdf(df: DataFrame, column: str, tie_break: Sequence[str]) -> DataFrame:
    """Add each row's ``position`` and empirical CDF by ``column``. Tied rows get separate steps."""
    numbered_df, n_rows = add_row_numbers(df, [column, *tie_break])
    return numbered_df.withColumn("ecdf", try_divide("position", lit(n_rows)))
