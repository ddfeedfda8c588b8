"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

A group's estimate is the mean and covariance of the half of its points whose covariance has the
smallest determinant. It is initialized at the medians, refined by concentration steps (Rousseeuw
and Van Driessen, 1999) and then reweighted. Each step is one aggregation over all points, with
partial aggregation before the shuffle, so there is no limit on the size or number of groups.

Each point is a row with a non-null ``group`` and a feature array ``x``.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log1p,
    octet_length,
)

from dockhour.llm.joins import lookup_join
from dockhour.storage import checkpoint

SUPPORT_FRACTION = 0.5
REWEIGHTING_LEVEL = 0.975
MAX_ITERATIONS = 20
MIN_LOG_DET_GAIN = 0.01
BINS_PER_LOG_UNIT = 32


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    powers = (shape + k for k in range(int(value) + 100))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(level: float, dof: int) -> float:
    """Return the squared distance enclosing a fraction ``level`` of normally distributed points."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < level else (low, middle)
        )
    return high


def fit_mcd(
    points: DataFrame, floors: Sequence[float], support: float = SUPPORT_FRACTION
) -> DataFrame:
    """Fit a robust ``center`` and flattened inverse covariance (``precision``) per ``group``.

    The squares of the positive ``floors`` are added to the diagonal as regularization, so the
    covariance is invertible even if a group has a single point or a constant feature.
    """
    estimates = checkpoint(_initialize_estimates(points, floors))
    for _ in range(MAX_ITERATIONS):
        distances = with_mahalanobis_distance(points, estimates, len(floors))
        moments = _compute_support_moments(distances, len(floors), support)
        estimates = checkpoint(_estimate_from_moments(moments, floors, support))
        gain = estimates.agg(F.max(col("log_det_before") - col("log_det"))).first()[0]
        if gain is None or gain < MIN_LOG_DET_GAIN:
            break
    cutoff = chi_square_quantile(REWEIGHTING_LEVEL, len(floors))
    inliers = with_mahalanobis_distance(points, estimates, len(floors)).filter(
        col("distance2") <= cutoff
    )
    means = [
        expr(f"avg({term}) AS {name}")
        for name, term in _moment_terms(len(floors)).items()
    ]
    moments = inliers.groupBy("group").agg(*means)
    return checkpoint(_estimate_from_moments(moments, floors, REWEIGHTING_LEVEL))


def with_mahalanobis_distance(
    points: DataFrame, estimates: DataFrame, dim: int, spread_by: str = "x"
) -> DataFrame:
    """Join each point to its group's estimate and add squared Mahalanobis ``distance2``."""
    terms = [
        f"{1 if i == j else 2} * precision[{i * dim + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dim), 2)
    ]
    row_bytes = 8 * (dim + 2) ** 2 + octet_length(col("group").cast("string"))
    joined = lookup_join(points, estimates, "group", row_bytes, spread_by)
    return joined.withColumn("distance2", F.abs(expr(" + ".join(terms))))


def _moment_terms(dim: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dim), 2)
    first_order = {f"m_{i}": f"x[{i}]" for i in range(dim)}
    return first_order | {f"m_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}


def _initialize_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Initialize from medians and IQRs. Rounding keeps the exact percentile buffers small."""
    axes = range(len(floors))
    quartiles = points.groupBy("group").agg(
        *[
            expr(f"percentile(round(x[{i}], 2), array(0.25, 0.5, 0.75)) AS q_{i}")
            for i in axes
        ]
    )
    covariance_exprs = [
        f"pow((q_{i}[2] - q_{i}[0]) / 1.349, 2) + {floors[i] ** 2}D" if i == j else "0D"
        for i, j in product(axes, axes)
    ]
    initial = quartiles.selectExpr(
        "group",
        f"array({', '.join(f'q_{i}[1]' for i in axes)}) AS center",
        f"array({', '.join(covariance_exprs)}) AS covariance",
    )
    # The initial covariance is not computed from a subset, so any first step counts as a gain.
    return _invert_covariance(initial, len(floors)).withColumn("log_det", lit(math.inf))


def _compute_support_moments(
    distances: DataFrame, dim: int, support: float
) -> DataFrame:
    """Compute moments over the nearest ``support`` fraction of each group without sorting points.

    Points are aggregated into narrow distance bins. Bins are included from nearest to farthest
    until the support size is reached, and the last bin's points share the remaining weight.
    """
    terms = _moment_terms(dim)
    distance_bin = floor(log1p("distance2") * BINS_PER_LOG_UNIT).alias("shell")
    bins = distances.groupBy("group", distance_bin).agg(
        count("*").alias("n"),
        F.max("log_det").alias("log_det"),
        *[expr(f"sum({term}) AS {name}") for name, term in terms.items()],
    )
    group_window = Window.partitionBy("group")
    n_support = floor(F.sum("n").over(group_window) * support) + 1
    n_preceding = F.sum("n").over(group_window.orderBy("shell")) - col("n")
    weighted = bins.withColumn(
        "share", least((n_support - n_preceding) / col("n"), lit(1.0))
    )
    means = [expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms]
    support_bins = weighted.filter("share > 0").groupBy("group")
    return support_bins.agg(F.max("log_det").alias("log_det_before"), *means)


def _estimate_from_moments(
    moments: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Build an estimate from moments, with a consistency correction for trimmed normal tails."""
    dim, axes = len(floors), range(len(floors))
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dim), dim + 2
    )
    covariance_exprs = [
        f"{consistency_factor}D * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j})"
        f" + {floors[i] ** 2 if i == j else 0}D"
        for i, j in product(axes, axes)
    ]
    estimates = moments.selectExpr(
        "*",
        f"array({', '.join(f'm_{i}' for i in axes)}) AS center",
        f"array({', '.join(covariance_exprs)}) AS covariance",
    )
    return _invert_covariance(estimates.drop(*_moment_terms(dim)), dim)


def _invert_covariance(estimates: DataFrame, dim: int) -> DataFrame:
    """Replace ``covariance`` with ``precision`` and ``log_det`` using Gauss-Jordan elimination."""
    row = f"(at div {dim})"
    column = f"(at % {dim})"
    pivot = f"so_far.cells[k * {dim + 1}]"
    elimination_sql = f"""
        aggregate(
            sequence(0, {dim - 1}),
            named_struct('cells', covariance, 'log_det', 0D),
            (so_far, k) -> named_struct(
                'cells', transform(so_far.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / cell
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - so_far.cells[{row} * {dim} + k]
                              * so_far.cells[k * {dim} + {column}] / {pivot}
                END),
                'log_det', so_far.log_det + ln({pivot})))
    """
    solved = estimates.withColumn("solved", expr(elimination_sql))
    result = solved.withColumns(
        {"precision": solved.solved.cells, "log_det": solved.solved.log_det}
    )
    return result.drop("covariance", "solved")
