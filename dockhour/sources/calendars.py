"""Parse event start dates and summaries from iCalendar files (RFC 5545)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_element_at,
)

from dockhour.errors import MissingInputError
from dockhour.functions.parsing import calendar_date, contains_ignore_case
from dockhour.sources.landing import decoded

# Captures the lines between BEGIN and END. A second BEGIN marks a truncated event, which is skipped.
_EVENT_PATTERN = (
    r"(?md)^BEGIN:VEVENT((?:\n(?!(?:BEGIN|END):VEVENT$).*+)*+)\nEND:VEVENT$"
)


def _unfold_lines(text: Column) -> Column:
    """Strip the BOM, collapse consecutive line breaks to one LF, and join continuation lines."""
    normalized = regexp_replace(ltrim(text, lit("\ufeff")), r"[\r\n]+", "\n")
    return regexp_replace(normalized, r"\n[ \t]", "")


def _last_property_value(event: Column, name: str) -> Column:
    """Return the trimmed text after the first colon of the last line starting with ``name``."""
    values = regexp_extract_all(event, lit(rf"\n{name}[^:\n]*:?([^\n]*)"), 1)
    return regexp_replace(try_element_at(values, lit(-1)), r"(?U)^\s+|\s+\z", "")


def _unescape_text(text: Column) -> Column:
    def unescape(segment: Column) -> Column:
        return regexp_replace(regexp_replace(segment, r"\\([,;])", "$1"), r"\\n", "\n")

    # Split on escaped backslashes first so they do not escape the next character.
    return array_join(transform(split(text, r"\\\\"), unescape), "\\")


def parse_calendar_events(
    files: DataFrame, name_contains: str = "ics", unescape: bool = False
) -> DataFrame:
    """Return ``date``, ``name`` and ``source_file`` for each complete event with a valid date.

    Reads only files whose name contains ``name_contains`` (case-insensitive), and raises
    ``MissingInputError`` if none match. Events without a summary get an empty name.
    """
    calendars = files.filter(contains_ignore_case(col("file_name"), name_contains))
    if calendars.isEmpty():
        raise MissingInputError(f"no calendar file has {name_contains!r} in its name")
    text = _unfold_lines(decoded(col("ics_bytes")))
    events = calendars.select(
        "file_name",
        explode(regexp_extract_all(text, lit(_EVENT_PATTERN), 1)).alias("event"),
    )
    summary = coalesce(_last_property_value(col("event"), "SUMMARY"), lit(""))
    return events.select(
        calendar_date(_last_property_value(col("event"), "DTSTART")).alias("date"),
        (_unescape_text(summary) if unescape else summary).alias("name"),
        col("file_name").alias("source_file"),
    ).filter(col("date").isNotNull())
