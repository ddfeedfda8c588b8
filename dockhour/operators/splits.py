"""Train/test split strategies. Each adds a ``split`` column."""

import math
import operator
from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from dockhour.errors import require_columns
from dockhour.functions.clock import timestamp_ntz_literal
from dockhour.operators.distributions import value_counts
from dockhour.operators.ordering import add_row_numbers, add_cumulative_counts
from dockhour.operators.sampling import SEED, ExactSampler, HashOrder
from dockhour.schemas import HOUR, KEY, STATION

TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.8
TEST_FROM = datetime(2025, 1, 1)

# The cutoff is the first hour whose cumulative row fraction reaches (ridge) or exceeds (boosting)
# the train ratio.
CUT_RULES = {"ridge": operator.ge, "boosting": operator.gt}


def _to_fraction(train_ratio: float) -> Fraction:
    """Convert to an exact fraction so floating-point error cannot shift the split by a row."""
    if not 0 < train_ratio < 1:
        raise ValueError("the training share must lie between 0 and 1")
    return Fraction(str(train_ratio))


def _split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def time_split_label(cutoff: datetime | None) -> Column:
    """Return ``train`` for hours before ``cutoff`` and ``test`` otherwise."""
    return _split_label(col(HOUR) < timestamp_ntz_literal(cutoff))


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets according to the ``split`` column."""
    return df.filter(col("split") == TRAIN), df.filter(col("split") == TEST)


def split_at_time(df: DataFrame, cutoff: datetime | None = TEST_FROM) -> DataFrame:
    """Assign hours before ``cutoff`` to the training set and the rest to the test set."""
    require_columns(df, [HOUR])
    return df.withColumn("split", time_split_label(cutoff))


def _cumulative_hourly_counts(df: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_rows_before`` and ``n_rows_total`` for each hour."""
    hourly_counts = value_counts(df, HOUR).withColumn("series", lit(0))
    return add_cumulative_counts(hourly_counts, "series", HOUR, ["n_rows"])


def quantile_cuts(
    df: DataFrame, train_ratio: float = TRAIN_SHARE
) -> dict[str, datetime | None]:
    """Return the exact cutoff for each of the ``CUT_RULES``; ``None`` if there are no hours."""
    fraction = _to_fraction(train_ratio)
    scaled_cumulative = (col("n_rows_before") + col("n_rows")) * fraction.denominator
    threshold = col("n_rows_total") * fraction.numerator
    cutoffs = [
        F.min(when(compare(scaled_cumulative, threshold), col(HOUR))).alias(name)
        for name, compare in CUT_RULES.items()
    ]
    return _cumulative_hourly_counts(df).agg(*cutoffs).first().asDict()


def split_at_quantile(
    df: DataFrame, rule: str, train_ratio: float = TRAIN_SHARE
) -> DataFrame:
    """Split chronologically at about ``train_ratio`` of the rows, always on an hour boundary."""
    return split_at_time(df, quantile_cuts(df, train_ratio)[rule])


def number_and_split(df: DataFrame, train_ratio: float = TRAIN_SHARE) -> DataFrame:
    """Add each row's ``position`` by hour and station, and split at exactly ``train_ratio``."""
    numbered, n_rows = add_row_numbers(df, [HOUR, STATION])
    n_train = math.floor(_to_fraction(train_ratio) * n_rows)
    return numbered.withColumn("split", _split_label(col("position") <= n_train))


def split_at_position(df: DataFrame, train_ratio: float = TRAIN_SHARE) -> DataFrame:
    """Split like ``number_and_split``, but sort only the stations in the boundary hour."""
    require_columns(df, KEY)
    fraction = _to_fraction(train_ratio)
    n_train = expr(f"n_rows_total * {fraction.numerator} div {fraction.denominator}")
    hourly_counts = _cumulative_hourly_counts(df).withColumn(
        "n_left", n_train - col("n_rows_before")
    )
    boundary = hourly_counts.filter(col("n_left").between(1, col("n_rows"))).first()
    if boundary is None:
        return df.withColumn("split", lit(TEST))
    hour = col(HOUR)
    last_hour = timestamp_ntz_literal(boundary[HOUR])
    stations, _ = add_row_numbers(
        df.filter(hour == last_hour).select(STATION), [STATION]
    )
    last_station = stations.filter(col("position") == boundary.n_left).first()[STATION]
    is_train = (hour < last_hour) | (
        (hour == last_hour) & (col(STATION) <= last_station)
    )
    return df.withColumn("split", _split_label(is_train))


def split_at_random(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    train_ratio: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Uniformly sample exactly ``train_ratio`` of rows for training. ``keys`` must be unique."""
    sampler = ExactSampler(df, HashOrder.seeded(keys, seed))
    n_train = round(_to_fraction(train_ratio) * sampler.available())
    return df.withColumn("split", _split_label(sampler.first(n_train)))
