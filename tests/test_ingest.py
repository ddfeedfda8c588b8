"""Tests for ingestion: reading landing directories, reprocessing, and auxiliary reports."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from dateutil.easter import easter

from dockhour.errors import MissingColumnError, MissingInputError
from dockhour.operators.catalogue import search_values
from dockhour.operators.dedup import dedup_keep_first
from dockhour.plans import holidays, ingest
from dockhour.plans.inputs import Inputs
from dockhour.sources import sensors, tables
from dockhour.sources.status_csv import parse_status_lines
from dockhour.streaming.jobs import load_landed_files
from tests import odd_tables
from tests.building import (
    read_csv_records,
    list_parquet_files,
    epoch_seconds,
    read_parquet_records,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_same_table


def build_status_csv(*bike_counts):
    lines = [f"1,{epoch_seconds('2024-01-01T10:00')},{count}" for count in bike_counts]
    return "\n".join(["station_id,last_reported,bikes_available", *lines])


def write_landing_files(directory, files):
    for name, content in files:
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def test_manifest_accounts_for_every_line(spark, odd_dir, tmp_path):
    ingest.status_csv_manifest(spark, odd_dir, tmp_path)
    entries = {
        name: fields
        for name, *fields in map(
            dict.values, read_csv_records(tmp_path / "status_manifest.csv")
        )
    }
    assert entries["2024_10_status_1.csv"] == ["ok", "12", "6", "6"]
    assert entries["2024_11_list.csv"] == ["skipped_schema", "2", "0", "0"]
    assert entries["2024_11_header_only.csv"] == ["ok", "0", "0", "0"]
    assert len(entries) == len(odd_tables.STATUS_FILES)


def test_reprocessing_file_replaces_only_its_rows(spark, tmp_path):
    def ingest_files(files):
        data_dir = write_tables(tmp_path / "in", status_files=files.items())
        return collect_sorted_rows(
            ingest.status_csv_to_hourly(spark, data_dir, tmp_path),
            "file_name",
            "bikes_available_mean",
        )

    ingest_files(
        {
            "2024_01_a.csv": build_status_csv(1),
            "2024_01_b.csv": build_status_csv(2),
            "2024_02_c.csv": build_status_csv(3),
            "2024_03_d.csv": build_status_csv(4),
        }
    )
    original_march_files = list_parquet_files(
        tmp_path / "silver_hourly" / "source_month=202403"
    )
    stored_rows = ingest_files(
        {"2024_01_a.csv": build_status_csv(6, 8), "2024_02_c.csv": ""}
    )
    assert stored_rows == [
        ("2024_01_a.csv", 7),
        ("2024_01_b.csv", 2),
        ("2024_03_d.csv", 4),
    ]
    assert (
        list_parquet_files(tmp_path / "silver_hourly" / "source_month=202403")
        == original_march_files
    )
    manifest_df = spark.read.parquet(str(tmp_path / "silver_manifest"))
    assert [
        n_rows for _, n_rows in collect_sorted_rows(manifest_df, "file_name", "n_rows")
    ] == [2, 1, 0, 1]


def test_split_file_read_matches_whole_file_read(spark, configure, tmp_path):
    files = [
        *odd_tables.STATUS_FILES,
        ("2024_01_large.csv", build_status_csv(*range(3_000))),
    ]
    expected = ingest.status_csv_to_hourly(
        spark, write_tables(tmp_path, status_files=files)
    ).toArrow()
    configure({"spark.sql.files.maxPartitionBytes": "8192"})
    assert_same_table(
        ingest.status_folder_to_hourly(
            spark, write_landing_files(tmp_path / "exports", files)
        ),
        expected,
    )


def test_block_size_does_not_affect_parsed_lines(spark, odd_dir):
    files_df = Inputs(spark, odd_dir).table("status_files")
    assert_same_table(
        parse_status_lines(files_df, block_lines=2), parse_status_lines(files_df)
    )


def test_landing_directories_give_same_results_as_input_tables(
    spark, odd_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    tables_dir = str(tmp_path / "packed")
    write_landing_files(landing_dir / "feed_snapshots", odd_tables.FEED_SNAPSHOTS[:2])
    assert collect_sorted_rows(
        load_landed_files(spark, str(landing_dir), tables_dir)
    ) == [("feed_snapshots", 2)]
    write_landing_files(landing_dir / "feed_snapshots", odd_tables.FEED_SNAPSHOTS[2:])
    write_landing_files(landing_dir / "calendar_files", odd_tables.CALENDAR_FILES)
    write_landing_files(
        landing_dir / "weather_responses",
        [
            (f"{location}/{response_id}.json", text)
            for response_id, location, text in odd_tables.WEATHER_RESPONSES
        ],
    )
    sensor_files = [
        (f"{site}/{year}_{response_id}.json", text or "")
        for response_id, site, year, text in odd_tables.SENSOR_RESPONSES
    ]
    write_landing_files(landing_dir / "sensor_responses", sensor_files)
    assert load_landed_files(spark, str(landing_dir), tables_dir).count() == 4
    for job in (
        ingest.snapshot_status_ingest,
        ingest.snapshot_fetch_log,
        holidays.holiday_ics_by_language,
        ingest.weather_area_hourly,
        ingest.sensor_summary,
    ):
        assert_same_table(job(spark, tables_dir), job(spark, odd_dir))


def test_header_requires_exact_column_names(spark, tmp_path):
    files = [("2024_01.csv", "station_id,last_reported.0\n1,1704103200")]
    manifest_df = ingest.status_csv_manifest(
        spark, write_tables(tmp_path, status_files=files)
    )
    assert collect_sorted_rows(manifest_df, "status") == [("skipped_schema",)]


def test_rejects_json_with_trailing_content(spark, tmp_path):
    document = '{"data": {"stations": [{"station_id": 1}]}}'
    suffixes = [
        " \n",
        ',"x":1',
        ',"closed":true}',
        "}}",
        f',"document":{document}',
        ',"x":null}}',
    ]
    files = [
        (f"station_status_primary_20240101T0{n}0000Z.json", document + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    status_df = ingest.snapshot_status_ingest(
        spark, write_tables(tmp_path, feed_snapshots=files)
    )
    assert collect_sorted_rows(status_df, "file_name") == [files[0][:1]]


def test_malformed_snapshots_are_reported(spark, odd_dir, tmp_path):
    ingest.snapshot_status_ingest(spark, odd_dir, tmp_path)
    reported_files = {
        row["file_name"]
        for row in read_csv_records(tmp_path / "unreadable_status_snapshots.csv")
    }
    assert reported_files == {
        f"station_status_primary_2024010{day}T000000Z.json" for day in (3, 4, 5, 6, 9)
    }


def test_weather_is_partitioned_by_year_and_errors_are_reported(
    spark, odd_dir, tmp_path
):
    ingest.weather_json_to_hourly(spark, odd_dir, tmp_path)
    assert len(read_parquet_records(tmp_path / "weather_hourly" / "year=2024")) == 4
    assert {
        row["response_id"] for row in read_csv_records(tmp_path / "weather_errors.csv")
    } == {
        "3",
        "4",
        "5",
    }


@pytest.mark.usefixtures("many_tasks")
def test_sensor_readings_are_written_in_sorted_order(spark, small_dir, tmp_path):
    ingest.sensor_json_to_readings(spark, small_dir, tmp_path)
    stored_keys = [
        tuple(row.values())[:3]
        for row in read_parquet_records(tmp_path / "sensor_readings")
    ]
    assert stored_keys and stored_keys == sorted(stored_keys)


def test_unmapped_sensor_variables_are_labeled_unknown(spark, odd_dir):
    raw_df = sensors.flatten_sensor_responses(
        Inputs(spark, odd_dir).table("sensor_responses")
    )
    assert (36, "UNKNOWN") in collect_sorted_rows(
        sensors.clean_sensor_readings(raw_df), "codi_variable", "nom_variable"
    )


def test_search_returns_first_matches_and_raises_on_missing_column(spark, odd_dir):
    sites_df = Inputs(spark, odd_dir).table("sensor_sites")
    assert collect_sorted_rows(search_values(sites_df, "MUNICIP", "Quelmir", n=1)) == [
        ("nom_municipi", "QUELMIRA ")
    ]
    with pytest.raises(MissingColumnError, match="province"):
        search_values(sites_df, "province", "x")


def test_calendar_names_are_unfolded_decoded_and_unescaped(spark, odd_dir, tmp_path):
    holidays.holiday_ics_by_language(spark, odd_dir, tmp_path)
    stored_rows = read_csv_records(tmp_path / "holidays_by_language.csv")
    latin_1_events = [
        row for row in stored_rows if row["source_file"] == "FEASTS_ES.ICS"
    ]
    assert [(row["date"], row["name"]) for row in latin_1_events] == [
        ("2024-01-02", "Last"),
        ("2024-01-06", "Día: de Reyes"),
        ("2024-03-01", ""),
        ("2024-06-01", 'a, "b"; c\nd\\n\\x'),
    ]


def test_long_calendar_event_is_not_truncated(spark, tmp_path):
    filler = "X-NOTE:filler\n" * 50_000
    event = f"BEGIN:VEVENT\n{filler}DTSTART:20240101\nSUMMARY:Long\nEND:VEVENT"
    data_dir = write_tables(tmp_path, calendar_files=[("long.ics", event.encode())])
    assert collect_sorted_rows(holidays.holiday_ics_by_scope(spark, data_dir)) == [
        (date(2024, 1, 1), "Long", "catalunya")
    ]


@pytest.mark.parametrize(
    "job", [holidays.holiday_ics_by_language, holidays.holiday_ics_by_scope]
)
def test_raises_without_calendar_files(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="no calendar file"):
        job(spark, write_tables(tmp_path, calendar_files=[("notes.txt", b"")]))


def test_rule_based_calendar(spark, odd_dir):
    calendar = {
        day: fields
        for day, *fields in collect_sorted_rows(
            holidays.holiday_calendar_build(spark, odd_dir)
        )
    }
    years = [1970, *range(2018, 2027), 2036]
    assert [day.year for day in calendar] == sorted(years * 16)
    for year in years:
        assert calendar[date(year, 9, 24)] == [1, "city", "La Mercè"]
        assert calendar[easter(year) - timedelta(2)] == [
            1,
            "catalunya",
            "Viernes Santo",
        ]
    expected_feasts = [
        (year, *[easter(year) + timedelta(days) for days in (0, -2, 1, 50)])
        for year in years
    ]
    assert (
        collect_sorted_rows(holidays.movable_feast_dates(spark, odd_dir))
        == expected_feasts
    )


def test_dedup_uses_read_order_for_files_without_row_ids(spark, tmp_path):
    pq.write_table(pa.table({"key": [1, 2], "value": [30, 40]}), tmp_path / "b.parquet")
    pq.write_table(pa.table({"key": [1, 1], "value": [90, 20]}), tmp_path / "a.parquet")
    df = tables.with_reading_order(tables.scan_parquet(spark, f"{tmp_path}/*.parquet"))
    assert collect_sorted_rows(
        dedup_keep_first(df, ["key"], "reading_order"), "key", "value"
    ) == [
        (1, 90),
        (2, 40),
    ]


def test_csv_values_not_matching_schema_become_null(spark, tmp_path):
    csv_dir = write_landing_files(tmp_path, [("counts.csv", "id\n12.0\nmany\n")])
    assert collect_sorted_rows(
        tables.scan_csv(spark, csv_dir, spark.range(0).schema)
    ) == [(None,), (12,)]
    assert collect_sorted_rows(tables.scan_csv(spark, csv_dir)) == [
        ("12.0",),
        ("many",),
    ]
