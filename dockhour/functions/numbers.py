"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nanvl, when


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive number in exact integer arithmetic, rounding towards minus infinity."""
    return call_function("div", value, lit(divisor)) - flag(value % divisor < 0)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than every number."""
    return nanvl(value, lit(None))
