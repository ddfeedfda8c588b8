"""Timestamp arithmetic that is independent of the session time zone.

Hours are ``timestamp_ntz`` values that hold wall-clock time. Spark's ``date_trunc`` and
``timestamp_diff`` would convert them through the session time zone, so they are not used here.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_utc_timestamp,
    lit,
    month,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    weekday,
    year,
)

from dockhour.functions.numbers import flag, floor_div

LOCAL_ZONE = "Europe/Madrid"
SECONDS_PER_HOUR = 3600
MAX_EPOCH_SECONDS = 2**31 - 1


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """An inclusive range of wall-clock hours."""

    first_hour: datetime
    last_hour: datetime

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> "Period":
        """Create a period covering ``first_year`` through ``last_year``, inclusive."""
        return cls(datetime(first_year, 1, 1, 0), datetime(last_year, 12, 31, 23))

    @property
    def years(self) -> range:
        """The calendar years that the period overlaps."""
        return range(self.first_hour.year, self.last_hour.year + 1)

    def contains(self, hour: Column) -> Column:
        """Check whether a wall-clock hour is within the period."""
        return hour.between(
            timestamp_ntz_literal(self.first_hour),
            timestamp_ntz_literal(self.last_hour),
        )

    def contains_epoch(self, seconds: Column, zone: str = LOCAL_ZONE) -> Column:
        """Check whether epoch seconds are within the period, allowing predicate pushdown."""
        start = self.first_hour.replace(tzinfo=ZoneInfo(zone))
        end = (self.last_hour + timedelta(hours=1)).replace(tzinfo=ZoneInfo(zone))
        return (seconds >= int(start.timestamp())) & (seconds < int(end.timestamp()))


VALID_PERIOD = Period.of_years(2019, 2025)


def is_epoch_seconds(value: Column) -> Column:
    """Check that a station timestamp is in epoch seconds, rejecting milliseconds and negatives."""
    return value.between(0, MAX_EPOCH_SECONDS)


def epoch_hour(seconds: Column) -> Column:
    """Convert epoch seconds to whole hours since the epoch, for use as a cheap grouping key."""
    return floor_div(seconds, SECONDS_PER_HOUR)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return timestamp_add("SECOND", seconds, timestamp_ntz_literal(datetime(1970, 1, 1)))


def to_local_seconds(utc_seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Shift epoch seconds by the UTC offset of ``zone`` at that instant."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(utc_seconds), zone))


def floor_hour(time: Column) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return timestamp_add("HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz"))


def hours_spanned(start: Column, end: Column) -> Column:
    """Count the wall-clock hours from ``start`` to ``end``, inclusive."""
    return epoch_hour((end - start).cast("long")) + 1


def month_key(time: Column) -> Column:
    """Return the month of a date or timestamp as a yyyymm integer."""
    return year(time) * 100 + month(time)


def calendar_fields(time: Column) -> dict[str, Column]:
    """Extract the hour, day of week (Monday is 0), month, date and weekend flag of a timestamp."""
    date = time.cast("date")
    return {
        "hour": F.hour(time),
        "dayofweek": weekday(date),
        "month": month(date),
        "date": date,
        "is_weekend": flag(weekday(date) >= 5),
    }
