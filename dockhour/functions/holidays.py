"""Holiday scopes and the date of Easter."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    lit,
    make_date,
    next_day,
    when,
)

from dockhour.functions.numbers import flag, floor_div
from dockhour.functions.parsing import contains_ignore_case

# Narrowest first: a date in several scopes is reported under the first that applies.
SCOPES = ("city", "catalunya", "spain")
NO_SCOPE = "none"
SCOPE_FLAGS = tuple(f"is_holiday_{scope}" for scope in SCOPES)


def scope_flags(scope_text: Column) -> dict[str, Column]:
    """Flag each scope that appears in the text, ignoring case. No scope implies another."""
    return {
        name: flag(contains_ignore_case(scope_text, scope))
        for name, scope in zip(SCOPE_FLAGS, SCOPES)
    }


def holiday_any() -> Column:
    """Return 1 if any of the scope flag columns is set, otherwise 0."""
    return flag(lit(1).isin(*map(col, SCOPE_FLAGS)))


def holiday_scope_final() -> Column:
    """Return the narrowest scope whose flag column is set, otherwise ``none``."""
    matches = [when(col(name) == 1, scope) for name, scope in zip(SCOPE_FLAGS, SCOPES)]
    return coalesce(*matches, lit(NO_SCOPE))


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the first Sunday after the paschal full moon.

    The full moon is computed with Lichtenberg's 1997 form of Gauss's algorithm.
    """
    century = floor_div(year, 100)
    metonic_year = year % 19
    moon_shift = 15 + floor_div(3 * century + 3, 4) - floor_div(8 * century + 13, 25)
    moon_age = (19 * metonic_year + moon_shift) % 30
    days_after_equinox = moon_age - flag(moon_age + flag(metonic_year >= 11) >= 29)
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_after_equinox.cast("int")), "Sunday")
