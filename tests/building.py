"""Helpers for building small test inputs and reading back outputs."""

import csv
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from dockhour.schemas import INPUT_TABLES


def hour_at(offset: int, start: datetime = datetime(2024, 1, 1)) -> datetime:
    """Return the wall-clock time ``offset`` hours after ``start``."""
    return start + timedelta(hours=offset)


def epoch_seconds(utc: str) -> int:
    """Convert an ISO timestamp in UTC to epoch seconds."""
    return int(datetime.fromisoformat(f"{utc}+00:00").timestamp())


def hourly_row(row_id, station, time_hour, bikes, obs_count=12, month=202401) -> tuple:
    """Build a ``station_hours`` row with fixed values for the remaining measures."""
    return (row_id, month, station, time_hour, bikes, 10.0, 3.0, 2.0, obs_count)


def report_row(station, utc, bikes, month=202401, delay=30) -> tuple:
    """Build a ``status_reports`` row reported at the given ISO timestamp in UTC."""
    return (
        station,
        epoch_seconds(utc),
        bikes,
        10,
        3,
        2,
        "IN_SERVICE",
        epoch_seconds(utc) + delay,
        month,
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    schema = to_arrow_schema(INPUT_TABLES[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables to ``directory`` and return it for use as a job's ``data_dir``."""
    for name, rows in tables.items():
        write_rows(directory / f"{name}.parquet", name, rows)
    return str(directory)


def nulls_first(row: Sequence) -> list[tuple]:
    """Return a sort key that puts nulls first, matching Spark's ascending order."""
    return [(value is not None, value) for value in row]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    columns = columns or df.columns
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=nulls_first)


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    """Read the records of a CSV output directory in file order, without Spark."""
    records = []
    for part_file in sorted(directory.glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_parquet_records(directory: Path) -> list[dict]:
    """Read the records of a Parquet output directory in file order, without Spark."""
    paths = sorted(directory.glob("part-*.parquet"))
    return [
        record for path in paths for record in pq.ParquetFile(path).read().to_pylist()
    ]


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet part files recursively. Every write generates new file names."""
    return set(directory.rglob("part-*.parquet"))
