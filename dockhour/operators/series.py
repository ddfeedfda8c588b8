"""Lag features, rolling means and forecast targets for each station's time series.

Offsets are in rows, not hours: gaps are never filled, so after a gap the previous row is the
last observed hour.

Most functions here expect a panel: one row per station and hour of the valid period. This caps
each series at 8,784 rows a year regardless of report volume, and all windows share one sort. Use
``add_history_skew_aware`` for tables with duplicate keys or an unbounded date range, where one
series could account for a large fraction of all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from dockhour.functions.numbers import floor_div
from dockhour.literals import literal_table
from dockhour.operators.ordering import add_row_numbers
from dockhour.schemas import BIKES, EVENT_MONTH, HOUR, ROW_ID, STATION, TARGET

HISTORY_LAGS = (1, 24)
ROLLING_ROWS = 3
HISTORY_LOOKBACK_ROWS = max(*HISTORY_LAGS, ROLLING_ROWS - 1)
MAX_SERIES_ROWS = 100_000
MAX_LISTED_SERIES = 10_000


def _station_window() -> WindowSpec:
    return Window.partitionBy(STATION).orderBy(HOUR)


def _lag_columns(offsets: Sequence[int], window: WindowSpec) -> dict[str, Column]:
    return {
        f"lag_{offset}h_bikes": lag(BIKES, offset).over(window) for offset in offsets
    }


def _rolling_mean_columns(rows: int, window: WindowSpec) -> dict[str, Column]:
    return {f"roll{rows}h_bikes_mean": avg(BIKES).over(window.rowsBetween(1 - rows, 0))}


def _history_columns(window: WindowSpec) -> dict[str, Column]:
    return _lag_columns(HISTORY_LAGS, window) | _rolling_mean_columns(
        ROLLING_ROWS, window
    )


def add_lags(panel: DataFrame, offsets: Sequence[int] = (1, 2, 24)) -> DataFrame:
    """Add the station's availability lagged by ``offsets`` rows; null at the start of a series."""
    return panel.withColumns(_lag_columns(offsets, _station_window()))


def add_rolling_mean(panel: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Add mean availability over the last ``rows`` rows (current included), ignoring nulls."""
    return panel.withColumns(_rolling_mean_columns(rows, _station_window()))


def add_history(panel: DataFrame) -> DataFrame:
    """Add the gold table's history columns: lags 1 and 24 and the three-row rolling mean."""
    return panel.withColumns(_history_columns(_station_window()))


def add_outcome(panel: DataFrame, horizon: int = 1) -> DataFrame:
    """Add the availability ``horizon`` rows ahead; null at the end of a series."""
    return panel.withColumn(TARGET, lead(BIKES, horizon).over(_station_window()))


def add_target(panel: DataFrame, horizon: int = 1) -> DataFrame:
    """Add the forecast target and drop rows where it is null."""
    return add_outcome(panel, horizon).filter(col(TARGET).isNotNull())


def get_last_rows_per_station(
    panel: DataFrame, rows: int = HISTORY_LOOKBACK_ROWS
) -> DataFrame:
    """Return each station's latest ``rows`` rows, by default the lookback that later rows need."""
    newest_first = Window.partitionBy(STATION).orderBy(desc(HOUR))
    ranked = panel.withColumn("_age", row_number().over(newest_first))
    return ranked.filter(col("_age") <= rows).drop("_age")


def has_change_in_lookback(
    is_changed: Column, rows: int = HISTORY_LOOKBACK_ROWS
) -> Column:
    """Return whether the current row or any of the preceding ``rows`` rows has changed."""
    running_window = _station_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_lookback = _station_window().rowsBetween(
        Window.unboundedPreceding, -rows - 1
    )
    return count_if(is_changed).over(running_window) > count_if(is_changed).over(
        before_lookback
    )


def find_affected_months(
    existing_df: DataFrame, changes_df: DataFrame, rows: int = HISTORY_LOOKBACK_ROWS
) -> DataFrame:
    """Return the changed station-months and those within ``rows`` existing rows on either side.

    Distance is measured using row counts per station and month, regardless of gaps in time.
    """
    tagged_dfs = [
        df.select(STATION, EVENT_MONTH, lit(is_changed).alias("is_marked"))
        for df, is_changed in ((existing_df, False), (changes_df, True))
    ]
    months = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .groupBy(STATION, EVENT_MONTH)
        .agg(
            count_if(~col("is_marked")).alias("n"),
            F.max("is_marked").alias("is_marked"),
        )
    )
    window = Window.partitionBy(STATION)
    asc_window = window.orderBy(EVENT_MONTH)
    desc_window = window.orderBy(desc(EVENT_MONTH))
    start = col("end") - col("n")
    end = col("end")
    row_distance = least(
        start - F.max(when(col("is_marked"), end)).over(asc_window),
        F.min(when(col("is_marked"), start)).over(desc_window) - end,
    )
    distances = months.withColumn("end", F.sum("n").over(asc_window)).withColumn(
        "gap", row_distance
    )
    return distances.filter(col("gap") < rows).select(STATION, EVENT_MONTH)


def add_history_skew_aware(
    df: DataFrame,
    series: Sequence[str] = (STATION,),
    order: Sequence[str] = (HOUR, ROW_ID),
    max_rows: int = MAX_SERIES_ROWS,
    unbounded: Column | None = None,
) -> DataFrame:
    """Add the ``add_history`` columns, handling skew. ``series`` columns must not be null.

    A series longer than ``max_rows`` is split across tasks in blocks of that size. If there are
    too many skewed keys to collect, every series is split. The result is the same either way.
    If only some rows can cause skew, pass an ``unbounded`` condition to count just those rows.
    """
    if max_rows < HISTORY_LOOKBACK_ROWS:
        raise ValueError(f"max_rows must be at least {HISTORY_LOOKBACK_ROWS}")
    series = list(series)
    history_cols = _history_columns(Window.partitionBy(*series).orderBy(*order))
    row_counts = (
        (df if unbounded is None else df.filter(unbounded)).groupBy(*series).count()
    )
    skewed_keys = row_counts.filter(col("count") > max_rows).select(*series)
    collected_keys = skewed_keys.take(MAX_LISTED_SERIES + 1)
    if not collected_keys:
        return df.withColumns(history_cols)
    if len(collected_keys) > MAX_LISTED_SERIES:
        return _history_in_blocks(df, series, order, max_rows)
    broadcast_keys = broadcast(
        literal_table(df.sparkSession, collected_keys, skewed_keys.schema.toDDL())
    )
    non_skewed_df = df.join(broadcast_keys, series, "left_anti").withColumns(
        history_cols
    )
    skewed_df = _history_in_blocks(
        df.join(broadcast_keys, series, "left_semi"), series, order, max_rows
    )
    return non_skewed_df.unionByName(skewed_df).select(*df.columns, *history_cols)


def _history_in_blocks(
    df: DataFrame, series: Sequence[str], order: Sequence[str], block_size: int
) -> DataFrame:
    """Compute history columns in blocks that overlap by the lookback, then drop the overlap."""
    numbered, _ = add_row_numbers(df, [*series, *order])
    primary_block = floor_div(col("position"), block_size)
    overlap_block = floor_div(col("position") + HISTORY_LOOKBACK_ROWS, block_size)
    blocks = numbered.withColumn(
        "_block", explode(sequence(primary_block, overlap_block))
    )
    window = Window.partitionBy(*series, "_block").orderBy("position")
    primary_rows = blocks.withColumns(_history_columns(window)).filter(
        col("_block") == primary_block
    )
    return primary_rows.drop("_block", "position")
