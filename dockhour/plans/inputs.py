"""Readers for input tables and the standard derived views that jobs share."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockhour.functions.clock import VALID_PERIOD, Period
from dockhour.operators.cleaning import drop_null_rows, filter_time_range
from dockhour.operators.gold import clean_panel
from dockhour.operators.rollup import filter_valid_reports
from dockhour.operators.views import build_ml_features
from dockhour.sources.tables import fingerprint, read_documents, read_table, table_path

YEARS_SETTING = "spark.dockhour.validYears"


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def period(self) -> Period:
        """The valid time range: the years in ``YEARS_SETTING``, defaulting to 2019-2025."""
        setting = self.spark.conf.get(YEARS_SETTING, None)
        if not setting:
            return VALID_PERIOD
        years = re.fullmatch(r"(\d{4})-(\d{4})", setting)
        if not years or years[1] > years[2]:
            raise ValueError(
                f"{YEARS_SETTING} must look like 2019-2025, not {setting!r}"
            )
        return Period.of_years(int(years[1]), int(years[2]))

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.folder, name)

    def documents(self, name: str) -> DataFrame:
        """Read a table of raw files or API responses for parallel parsing."""
        return read_documents(self.spark, self.folder, name)

    def fingerprint(self, names: Sequence[str]) -> str:
        """Return a fingerprint of the named tables' current files and the valid period."""
        file_fingerprint = fingerprint(
            self.spark, [table_path(self.folder, name) for name in names]
        )
        return f"{file_fingerprint} {self.period}"

    def weather(self) -> DataFrame:
        """Read the raw city-wide hourly weather."""
        return self.table("weather_hours")

    def holidays(self) -> DataFrame:
        """Read the manually maintained holidays as ``date``, ``scope``, ``name`` and ``lang``."""
        return self.table("holiday_days").toDF("date", "scope", "name", "lang")

    def reports_in_period(self) -> DataFrame:
        """Return raw reports in the valid period with a non-null station."""
        return filter_valid_reports(self.table("status_reports"), self.period)

    def hours(self) -> DataFrame:
        """Read all hourly rows, unfiltered."""
        return self.table("station_hours")

    def hours_in_period(self) -> DataFrame:
        """Return hourly rows in the valid period, keeping duplicate keys and null stations."""
        return filter_time_range(self.hours(), self.period)

    def station_hours_in_period(self) -> DataFrame:
        """Return hourly rows in the valid period with non-null stations, keeping duplicate keys."""
        return drop_null_rows(self.hours_in_period())

    def panel(self) -> DataFrame:
        """Deduplicate station-hours in the valid period, keeping the first row ingested."""
        return clean_panel(self.hours(), self.period)

    def features(self) -> DataFrame:
        """Build the training feature table from the panel."""
        return build_ml_features(self.panel(), self.weather(), self.holidays())
