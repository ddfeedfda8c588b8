"""Filter and search catalogues of sites and variables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dockhour.errors import MissingColumnError
from dockhour.functions.parsing import contains_ignore_case


def filter_codes(df: DataFrame, column: str, codes: Iterable) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``codes``."""
    return df.filter(col(column).isin(*codes))


def search_values(
    df: DataFrame, column_like: str, search_text: str, n: int = 50
) -> DataFrame:
    """Return the first ``n`` distinct values containing ``search_text``, in sorted order.

    Searches the first column whose name contains ``column_like``. Both substring matches are
    case-insensitive but accent-sensitive.
    """
    column = next(
        (name for name in df.columns if column_like.lower() in name.lower()), None
    )
    if column is None:
        raise MissingColumnError(f"no column name contains {column_like!r}")
    value = col(column).cast("string")
    matches_df = (
        df.filter(contains_ignore_case(value, search_text))
        .select(value.alias("value"))
        .distinct()
    )
    return (
        matches_df.orderBy("value")
        .limit(n)
        .select(lit(column).alias("column_name"), "value")
    )
