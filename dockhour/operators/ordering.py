"""Row numbers, cumulative sums and top-N rankings over a global ordering.

An unpartitioned window would sort the table in a single task. Instead, the data is range
partitioned, each partition is aggregated separately, and only the subtotals are collected.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from dockhour.literals import literal_table
from dockhour.schemas import HOUR, STATION
from dockhour.storage import checkpoint

PANEL_ORDERS = {"time": (HOUR, STATION), "station": (STATION, HOUR)}


def sort_panel(df: DataFrame, sort_by: str = "time") -> DataFrame:
    """Sort hourly rows by ``time`` and then station, or by ``station`` and then time."""
    return df.orderBy(*PANEL_ORDERS[sort_by])


def rank_top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a 1-based ``rank`` as the first column."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank"), "*")


def add_row_numbers(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a consecutive, 1-based ``position`` by ``order``; also return the row count."""
    # Range boundaries are sampled, so checkpoint to keep the IDs stable across both reads below.
    partitioned = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets, n_rows = [], 0
    for partition_id, first_id, size in sorted(partition_stats):
        offsets.append((partition_id, n_rows + 1 - first_id))
        n_rows += size
    offsets_df = literal_table(df.sparkSession, offsets, "_range int, _shift long")
    numbered = partitioned.join(broadcast(offsets_df), "_range")
    return (
        numbered.select(*df.columns, (col("_id") + col("_shift")).alias("position")),
        n_rows,
    )


def add_cumulative_counts(
    counts: DataFrame, series: str, order: str, weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before`` (exclusive cumulative sum) and ``<weight>_total`` per series.

    ``counts`` must have one row per ``series`` and ``order`` value. ``series`` is a
    low-cardinality integer ID assigned by the caller, such as the index of a profiled column.
    """
    partitioned = checkpoint(
        counts.repartitionByRange(series, order).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(series, "_range").sum(*weights).collect()
    offsets = []
    totals = defaultdict(lambda: [0] * len(weights))
    for series_id, partition_id, *sums in sorted(subtotals):
        offsets.append((series_id, partition_id, totals[series_id]))
        totals[series_id] = [
            acc + subtotal for acc, subtotal in zip(totals[series_id], sums)
        ]
    offsets_df = literal_table(
        counts.sparkSession,
        [
            (series_id, partition_id, offset, totals[series_id])
            for series_id, partition_id, offset in offsets
        ],
        f"{series} int, _range int, _start array<long>, _total array<long>",
    )
    running_window = (
        Window.partitionBy(series, "_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = []
    for index, name in enumerate(weights):
        before = col("_start")[index] + F.sum(name).over(running_window) - col(name)
        new_cols += [
            before.alias(f"{name}_before"),
            col("_total")[index].alias(f"{name}_total"),
        ]
    return partitioned.join(broadcast(offsets_df), [series, "_range"]).select(
        *counts.columns, *new_cols
    )
