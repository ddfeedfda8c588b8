"""Test jobs that read a persisted upstream layer, from ingestion to dashboard metrics."""

from dataclasses import replace
from datetime import date

import pytest

from dockhour.errors import MissingInputError
from dockhour.plans import views
from dockhour.schemas import EVENT_MONTH
from tests.building import hour_at, hourly_row, report_row, write_tables

# Station 1 has a row for every day of 2024; station 2 has three rows, 50 days apart.
HOURLY_ROWS = [hourly_row(day, 1, hour_at(24 * day), day % 9) for day in range(366)]
HOURLY_ROWS += [
    hourly_row(1_000 + day, 2, hour_at(24 * day), 4) for day in range(0, 120, 50)
]
REPORT_ROWS = [
    report_row(1, "2024-12-10T23:10", 30, month=202412),
    report_row(2, "2024-02-05T10:00", 1, month=202412),
    report_row(1, "2024-12-10T23:20", 20, month=202501),
    report_row(1, "2024-10-31T22:00", None, month=202501),
    report_row(3, "2024-12-01T10:00", 5, month=202501),
    report_row(3, "2024-12-01T11:00", 6, month=202501),
]
CONTEXT_TABLES = {
    "weather_hours": [(1, hour_at(24 * 359), 5.0, 80.0, 1.5, 22.0, 1000.0)],
    "holiday_days": [(date(2024, 12, 25), "spain", "Navidad", "es")],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("in")
    return write_tables(
        input_dir,
        station_hours=HOURLY_ROWS,
        status_reports=REPORT_ROWS,
        **CONTEXT_TABLES,
    )


def stored(spark, layer_dir):
    return spark.read.parquet(str(layer_dir)).drop(EVENT_MONTH)


@pytest.mark.parametrize(
    ("job", "layers"),
    [
        (views.bi_view_build, ["gold_dir"]),
    ],
)
def test_missing_layer_error_includes_path(spark, data_dir, tmp_path, job, layers):
    with pytest.raises(MissingInputError, match="absent"):
        job(spark, data_dir, **dict.fromkeys(layers, tmp_path / "absent"))
