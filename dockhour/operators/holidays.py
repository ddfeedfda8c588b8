"""Build holiday lists and aggregate them into a calendar.

A holiday list has ``date`` and ``name`` and a ``scope`` or ``lang``, with any number of rows per
date. A calendar has exactly one row per date, so joining it never causes fan-out.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    date_add,
    inline,
    lit,
    make_date,
    size,
    sort_array,
    struct,
    when,
)

from dockhour.functions.clock import VALID_PERIOD, Period
from dockhour.functions.holidays import easter_sunday
from dockhour.functions.parsing import contains_ignore_case
from dockhour.literals import literal_table
from dockhour.schemas import HOUR

FIRST_GREGORIAN_YEAR = 1583

# Language codes recognised in calendar file names, in order of precedence.
LANGUAGES = ("ca", "es", "en", "fr")

# Offsets of the movable holidays from Easter Sunday, in days.
GOOD_FRIDAY = -2
EASTER_MONDAY = 1
WHIT_MONDAY = 50


class FixedHoliday(NamedTuple):
    """A holiday on the same date every year."""

    scope: str
    month: int
    day: int
    name: str

    def date(self, year: Column, easter: Column) -> Column:
        """Return the holiday's date in ``year``."""
        return make_date(year, lit(self.month), lit(self.day))


class MovableHoliday(NamedTuple):
    """A holiday at a fixed offset from Easter Sunday."""

    scope: str
    days_from_easter: int
    name: str

    def date(self, year: Column, easter: Column) -> Column:
        """Return the holiday's date in the year of ``easter``."""
        return date_add(easter, self.days_from_easter)


# The national, regional and city public holidays, with their official names.
PUBLIC_HOLIDAYS = (
    FixedHoliday("spain", 1, 1, "Año Nuevo"),
    FixedHoliday("spain", 1, 6, "Reyes"),
    FixedHoliday("spain", 5, 1, "Fiesta del Trabajo"),
    FixedHoliday("spain", 8, 15, "Asunción"),
    FixedHoliday("spain", 10, 12, "Fiesta Nacional de España"),
    FixedHoliday("spain", 11, 1, "Todos los Santos"),
    FixedHoliday("spain", 12, 6, "Día de la Constitución"),
    FixedHoliday("spain", 12, 8, "Inmaculada Concepción"),
    FixedHoliday("spain", 12, 25, "Navidad"),
    FixedHoliday("catalunya", 6, 24, "Sant Joan"),
    FixedHoliday("catalunya", 9, 11, "Diada Nacional de Catalunya"),
    FixedHoliday("catalunya", 12, 26, "Sant Esteve"),
    MovableHoliday("catalunya", GOOD_FRIDAY, "Viernes Santo"),
    MovableHoliday("catalunya", EASTER_MONDAY, "Lunes de Pascua"),
    MovableHoliday("city", WHIT_MONDAY, "Lunes de Pascua Granada (Segona Pasqua)"),
    FixedHoliday("city", 9, 24, "La Mercè"),
)


def years_to_cover(hourly_df: DataFrame, period: Period = VALID_PERIOD) -> DataFrame:
    """Return each ``year`` in ``period``, plus any other Gregorian years in ``hourly_df``."""
    period_years = literal_table(hourly_df.sparkSession, zip(period.years), "year int")
    observed_years = hourly_df.select(F.year(HOUR).alias("year")).filter(
        col("year") >= FIRST_GREGORIAN_YEAR
    )
    return observed_years.union(period_years).distinct()


def add_movable_holidays(df: DataFrame, year_column: str = "year") -> DataFrame:
    """Add the dates of Easter Sunday, Good Friday, Easter Monday and Whit Monday for each year."""
    return df.withColumn("easter", easter_sunday(col(year_column))).withColumns(
        {
            "good_friday": date_add("easter", GOOD_FRIDAY),
            "easter_monday": date_add("easter", EASTER_MONDAY),
            "whit_monday": date_add("easter", WHIT_MONDAY),
        }
    )


def holidays_by_rule(
    years: DataFrame, rules: Sequence[FixedHoliday | MovableHoliday] = PUBLIC_HOLIDAYS
) -> DataFrame:
    """Generate the holidays for each Gregorian ``year``. Weekend holidays are not shifted."""
    holidays = [
        struct(
            rule.date(col("year"), col("easter")).alias("date"),
            lit(rule.scope).alias("scope"),
            lit(rule.name).alias("name"),
        )
        for rule in rules
    ]
    return add_movable_holidays(years).select(inline(array(*holidays)))


def merge_holidays(holidays: DataFrame) -> DataFrame:
    """Aggregate to one row per date, with distinct scopes and names sorted and joined by ``|``."""

    def concat_distinct(column: str) -> Column:
        values = sort_array(collect_set(column))
        return when(size(values) > 0, array_join(values, "|")).alias(column)

    valid_df = holidays.filter(col("date").isNotNull())
    return valid_df.groupBy("date").agg(
        lit(1).alias("is_holiday"), concat_distinct("scope"), concat_distinct("name")
    )


def holiday_calendar(
    years: DataFrame, rules: Sequence[FixedHoliday | MovableHoliday] = PUBLIC_HOLIDAYS
) -> DataFrame:
    """Build the rule-based holiday calendar for every ``year`` in ``years``."""
    return merge_holidays(holidays_by_rule(years, rules))


def tag_language(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Add ``lang``: the first code in ``LANGUAGES`` that follows an underscore in the file name."""
    matches = [
        when(contains_ignore_case(col(file_column), f"_{code}"), code)
        for code in LANGUAGES
    ]
    return df.withColumn("lang", coalesce(*matches, lit("unknown")))


def holidays_by_language(events: DataFrame) -> DataFrame:
    """Deduplicate by date, name and language, keeping the ``source_file`` that sorts first."""
    per_language = tag_language(events).groupBy("date", "name", "lang")
    return per_language.agg(F.min("source_file").alias("source_file"))


def holidays_by_scope(events: DataFrame, scope: str = "catalunya") -> DataFrame:
    """Deduplicate by date and name, and assign ``scope``. Translations remain separate rows."""
    return events.select("date", "name").distinct().withColumn("scope", lit(scope))


def add_unlisted_holidays(holidays: DataFrame, events: DataFrame) -> DataFrame:
    """Append events on new dates as regional holidays. Existing dates keep their scopes."""
    unmatched_events = events.join(holidays.select("date"), "date", "left_anti")
    return holidays.unionByName(holidays_by_scope(unmatched_events))
