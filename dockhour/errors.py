"""Custom exceptions and input validation for jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingInputError(FileNotFoundError):
    """A required table, directory or saved model does not exist."""


class MissingColumnError(ValueError):
    """An input is missing a required column."""


class DataQualityError(RuntimeError):
    """A table violates a constraint that downstream consumers rely on."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise ``MissingColumnError`` listing any ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(
            f"{input_name} lacks the column(s) {', '.join(missing)}"
        )
