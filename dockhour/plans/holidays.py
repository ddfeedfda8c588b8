"""Jobs that build and validate holiday tables."""

from pyspark.sql import DataFrame, SparkSession

from dockhour.operators import holidays
from dockhour.operators.quality import calendar_summary, require_unique
from dockhour.plans.inputs import Inputs
from dockhour.sources.calendars import parse_calendar_events
from dockhour.sources.sinks import Outputs


def _calendar_years(inputs: Inputs) -> DataFrame:
    return holidays.years_to_cover(inputs.hours(), inputs.period)


def holiday_ics_by_language(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the holidays from the iCalendar files by date, name and language."""
    out = Outputs(spark, out_dir)
    events = parse_calendar_events(
        Inputs(spark, data_dir).table("calendar_files"), ".ics", unescape=True
    )
    published = out.table("holidays_by_language", holidays.holidays_by_language(events))
    out.csv("holidays_by_language", published, order=["date", "lang", "name"])
    return published


def holiday_ics_by_scope(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the iCalendar files into one regional holiday list, without unescaping names."""
    events = parse_calendar_events(
        Inputs(spark, data_dir).table("calendar_files"), "ics"
    )
    ics_holidays = holidays.holidays_by_scope(events)
    return Outputs(spark, out_dir).csv(
        "regional_holidays", ics_holidays, order=["date", "name"]
    )


def holiday_calendar_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rule-based public holiday calendar for every year in the telemetry."""
    calendar = holidays.holiday_calendar(_calendar_years(Inputs(spark, data_dir)))
    published = Outputs(spark, out_dir).csv(
        "holiday_calendar", calendar, order=["date"]
    )
    require_unique(published, ["date"])
    return published


def movable_feast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates of Easter and Easter-based holidays for every year in the telemetry."""
    return holidays.add_movable_holidays(_calendar_years(Inputs(spark, data_dir)))


def holiday_calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the range, years and duplicate dates of the manually maintained holiday list."""
    return calendar_summary(Inputs(spark, data_dir).holidays())
