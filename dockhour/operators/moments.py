"""Single-pass Pearson correlation for many column pairs of a wide DataFrame.

Each task aggregates its rows into partial moments per pair, and only those are shuffled. The
moments are centred and merged as in Chan, Golub and LeVeque (1979), so the result is numerically
stable even when the means are large.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Moments(NamedTuple):
    """Count, means, centred sums of squares and products, and min/max of a paired sample."""

    n: float
    mean_x: float
    mean_y: float
    xx: float
    yy: float
    xy: float
    min_x: float
    max_x: float
    min_y: float
    max_y: float


def compute_moments(x: np.ndarray, y: np.ndarray) -> Moments:
    """Compute the moments of a non-empty paired sample."""
    mean_x, mean_y = x.mean(), y.mean()
    dx, dy = x - mean_x, y - mean_y
    product_sums = (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum()
    return Moments(
        float(len(x)), mean_x, mean_y, *product_sums, x.min(), x.max(), y.min(), y.max()
    )


def pooled(a: Moments, b: Moments) -> Moments:
    """Merge the moments of two samples."""
    dx = b.mean_x - a.mean_x
    dy = b.mean_y - a.mean_y
    weight_b = b.n / (a.n + b.n)
    return Moments(
        n=a.n + b.n,
        mean_x=a.mean_x + weight_b * dx,
        mean_y=a.mean_y + weight_b * dy,
        xx=a.xx + b.xx + a.n * weight_b * dx * dx,
        yy=a.yy + b.yy + a.n * weight_b * dy * dy,
        xy=a.xy + b.xy + a.n * weight_b * dx * dy,
        min_x=min(a.min_x, b.min_x),
        max_x=max(a.max_x, b.max_x),
        min_y=min(a.min_y, b.min_y),
        max_y=max(a.max_y, b.max_y),
    )


def pearson_correlation(moments: Moments) -> float | None:
    """Return the Pearson correlation, or ``None`` if either variable is constant or non-finite."""
    # Compare min and max, because rounding error can give a constant column a tiny variance.
    has_variance = moments.min_x < moments.max_x and moments.min_y < moments.max_y
    denominator = math.sqrt(moments.xx * moments.yy)
    return (
        max(-1.0, min(1.0, moments.xy / denominator))
        if has_variance and 0 < denominator < math.inf
        else None
    )


def correlate_pairs(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for each given pair of column indexes.

    The ``pair`` column is the index into ``pairs``. Each pair uses the rows where neither value
    is null or NaN, and is omitted if there are none.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            valid_masks = [~np.isnan(column) for column in values]
            for pair_id, (a, b) in enumerate(pairs):
                if (pair_mask := valid_masks[a] & valid_masks[b]).any():
                    moments = compute_moments(
                        values[a][pair_mask], values[b][pair_mask]
                    )
                    totals[pair_id] = (
                        pooled(totals[pair_id], moments)
                        if pair_id in totals
                        else moments
                    )
        if totals:
            yield pa.record_batch(
                {"pair": list(totals), "moments": [*map(list, totals.values())]}
            )

    def finalize_correlation(partials: pa.Table) -> pa.Table:
        moments = reduce(pooled, map(Moments._make, partials["moments"].to_pylist()))
        return pa.table(
            {
                "pair": partials["pair"][:1],
                "n_pairs": [int(moments.n)],
                "correlation": pa.array([pearson_correlation(moments)], pa.float64()),
            }
        )

    double_columns = [
        col(name).cast("double").alias(f"value{a}") for a, name in enumerate(columns)
    ]
    partials_df = df.select(double_columns).mapInArrow(
        compute_partial_moments, "pair long, moments array<double>"
    )
    per_pair = partials_df.groupBy("pair")
    return per_pair.applyInArrow(
        finalize_correlation, "pair long, n_pairs long, correlation double"
    )
