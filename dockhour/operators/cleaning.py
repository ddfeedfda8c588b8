"""Conform DataFrames to a schema and filter out invalid or out-of-range rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from dockhour.errors import require_columns
from dockhour.functions.clock import (
    VALID_PERIOD,
    Period,
    month_key,
    timestamp_ntz_literal,
)
from dockhour.functions.numbers import nan_to_null
from dockhour.functions.parsing import whole_number
from dockhour.schemas import EVENT_MONTH, HOUR, KEY


def _coerce_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    column = col(name)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        column = whole_number(column)
    if source_type != target_type:
        column = column.try_cast(target_type)
    return nan_to_null(column) if isinstance(target_type, DoubleType) else column


def coerce_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named columns; NaN and values that cannot be cast become null."""
    require_columns(df, types)
    source_schema = df.schema
    return df.withColumns(
        {
            name: _coerce_column(name, source_schema[name].dataType, dtype)
            for name, dtype in types.items()
        }
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str, dtype: DataType) -> Column:
        return (
            _coerce_column(name, source_types[name], dtype)
            if name in source_types
            else lit(None).cast(dtype)
        )

    return df.select(
        [
            conform_column(field.name, field.dataType).alias(field.name)
            for field in schema
        ]
    )


def union_parts(
    dfs: Iterable[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Conform each to ``schema`` first, if given."""
    if schema is not None:
        dfs = [conform_schema(df, schema) for df in dfs]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str] = KEY) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    require_columns(df, columns)
    return df.filter(reduce(and_, [col(name).isNotNull() for name in columns]))


def filter_time_range(df: DataFrame, period: Period = VALID_PERIOD) -> DataFrame:
    """Keep rows within ``period``. The default removes epoch-zero, future and null timestamps."""
    require_columns(df, [HOUR])
    return df.filter(period.contains(col(HOUR)))


def filter_since(df: DataFrame, start_hour: datetime | None) -> DataFrame:
    """Keep rows at or after ``start_hour``, with no upper bound. Return no rows if it is ``None``."""
    if EVENT_MONTH in df.columns:
        df = df.filter(col(EVENT_MONTH) >= month_key(timestamp_ntz_literal(start_hour)))
    return df.filter(col(HOUR) >= timestamp_ntz_literal(start_hour))


def filter_trailing_days(df: DataFrame, days: int = 90) -> DataFrame:
    """Keep rows at most ``days`` wall-clock days before the table's latest hour.

    If the table is partitioned by month, partition pruning skips earlier months.
    """
    require_columns(df, [HOUR])
    candidates_df = df
    if EVENT_MONTH in df.columns:
        candidates_df = df.filter(
            col(EVENT_MONTH) == df.agg(F.max(EVENT_MONTH)).first()[0]
        )
    latest_hour = candidates_df.agg(F.max(HOUR)).first()[0]
    return filter_since(df, latest_hour and latest_hour - timedelta(days=days))
