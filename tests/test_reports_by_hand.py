"""Test reports on small datasets against hand-calculated expected values."""

from datetime import date

from dockhour.plans import exploration, ingest, monitoring, quality, refresh
from tests.building import (
    epoch_seconds,
    hour_at,
    hourly_row,
    read_parquet_records,
    collect_sorted_rows,
    write_tables,
)

NEW_YEAR_HOLIDAY = (date(2024, 1, 1), "spain", "Año Nuevo", "es")


def weather(hour_offset, rain, wind):
    return (hour_offset, hour_at(hour_offset), 10.0, 50.0, rain, wind, 1000.0)


def test_box_plot_whiskers_exclude_outliers(spark, tmp_path):
    rows = [
        hourly_row(n, 1, hour_at(n), bikes)
        for n, bikes in enumerate([1, 2, 3, 4, 100, None])
    ]
    data_dir = write_tables(
        tmp_path, station_hours=rows, weather_hours=[], holiday_days=[NEW_YEAR_HOLIDAY]
    )
    box_stats_df = exploration.box_stats_by_condition(spark, data_dir).filter(
        "flag = 1"
    )
    assert [row[1:] for row in collect_sorted_rows(box_stats_df)] == [
        (1, 5, 2, 3, 4, 1, 4, 1)
    ]


def test_daily_kpis_are_grouped_by_rain_and_wind(spark, tmp_path):
    readings = [(1, 0, 10), (2, 0, 30), (2, 0, 99), (1, 1, None)]
    data_dir = write_tables(
        tmp_path,
        station_hours=[
            hourly_row(n, s, hour_at(h), bikes)
            for n, (s, h, bikes) in enumerate(readings)
        ],
        weather_hours=[weather(0, 0.1, 19.9)],
        holiday_days=[NEW_YEAR_HOLIDAY],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            exploration.dashboard_daily_kpis(spark, data_dir)
        )
    ] == [
        (0, 0, 1, 1, 1, None, 10, 2, None, None),
        (1, 0, 1, 2, 2, 20, 10, 2, 10, 0.625),
    ]


def test_table_profile_summarizes_each_layer(spark, tmp_path):
    rows = [hourly_row(n, 1, hour_at(n), n or None) for n in range(10_000)]
    extra_keys = [
        (1, hour_at(0)),
        (2, hour_at(5)),
        (None, hour_at(5)),
        (3, hour_at(99_999)),
    ]
    rows += [hourly_row(20_000 + n, *key, 1) for n, key in enumerate(extra_keys)]
    assert collect_sorted_rows(
        quality.table_profile(spark, write_tables(tmp_path, station_hours=rows))
    ) == [
        ("bi", 10_000, 1, 1, hour_at(0), hour_at(9_999)),
        ("clean", 10_001, 2, 1, hour_at(0), hour_at(9_999)),
        ("delivered", 10_004, 3, 1, hour_at(0), hour_at(99_999)),
        ("ml", 0, 0, 0, None, None),
    ]


def test_forecast_is_joined_to_next_recorded_hour(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        station_hours=[
            hourly_row(1, 1, hour_at(0), 2),
            hourly_row(2, 1, hour_at(5), 9),
        ],
        forecast_log=[
            (n + 1, "ridge", 1, hour_at(n), 7.5, hour_at(n)) for n in range(2)
        ],
        weather_hours=[weather(0, 0.5, 20.0), weather(1, 5.0, 0.0)],
        holiday_days=[NEW_YEAR_HOLIDAY],
    )
    columns = [
        "y_bikes_tplus1",
        "abs_error",
        "holiday_any",
        "is_rain",
        "is_heavy_rain",
        "is_windy",
    ]
    enriched_df = monitoring.forecasts_enrich_for_bi(spark, data_dir)
    assert collect_sorted_rows(enriched_df, "forecast_id", *columns) == [
        (1, 9, 1.5, 1, 1, 0, 1),
        (2, None, None, 0, 0, 0, 0),
    ]


def test_station_directory_takes_all_attributes_from_latest_snapshot(spark, tmp_path):
    def make_snapshot(day, station_json):
        name = f"station_information_primary_202401{day}T000000Z.json"
        return name, f'{{"data": {{"stations": [{station_json}]}}}}'

    files = [
        make_snapshot("02", '{"station_id": "7", "name": "New"}'),
        make_snapshot("01", '{"station_id": 7, "name": "Old", "capacity": 20}'),
    ]
    data_dir = write_tables(tmp_path, feed_snapshots=files)
    directory_df = ingest.snapshot_station_directory(spark, data_dir)
    assert collect_sorted_rows(directory_df) == [
        ("7", "New", None, None, None, "primary", hour_at(0), hour_at(24), 2)
    ]


def test_fetch_log_distinguishes_truncated_metadata_from_successful_fetch(
    spark, tmp_path
):
    payloads = [
        '{"errors": {}}',
        '{"errors": {"primary": "timed out"}}',
        '{"errors": {"prim',
    ]
    files = [
        (f"_meta_mirror_20240101T0{n}0000Z.json", payload)
        for n, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, feed_snapshots=files)
    assert collect_sorted_rows(ingest.snapshot_fetch_log(spark, data_dir)) == [
        (hour_at(0), "mirror", "ok", None, None),
        (hour_at(1), "mirror", "after_failure", "primary", "timed out"),
        (hour_at(2), "mirror", "unreadable", None, None),
    ]


def test_calendar_event_does_not_flag_national_holiday_as_regional(spark, tmp_path):
    events = "".join(
        f"BEGIN:VEVENT\nDTSTART:{day}\nEND:VEVENT\n" for day in (20241225, 20241227)
    )
    reported_at = epoch_seconds("2024-12-25T12:00")
    data_dir = write_tables(
        tmp_path / "in",
        status_files=[
            (
                "2024_12.csv",
                f"station_id,last_reported\n1,{reported_at}\n2,{reported_at + 172_800}",
            )
        ],
        calendar_files=[("days_es.ics", events.encode())],
        city_weather_responses=[],
    )
    refresh.full_refresh_from_landed_files(spark, data_dir, tmp_path)
    bi_records = read_parquet_records(tmp_path / "bi_view" / "event_month=202412")
    scopes = {
        r["date"].day: (r["is_holiday_spain"], r["is_holiday_catalunya"])
        for r in bi_records
    }
    assert scopes == {25: (1, 0), 27: (0, 1)}


def test_forecasts_with_actuals_are_sampled_per_model(spark, tmp_path):
    hourly_rows = [hourly_row(n, 1, hour_at(n), n) for n in range(60)]
    forecasts = [
        (n, "ridge" if n % 10 else "Ridge", 1, hour_at(n % 70), 1.0, hour_at(0))
        for n in range(140)
    ]
    samples = [
        collect_sorted_rows(
            monitoring.forecast_scatter_sample(
                spark,
                write_tables(
                    tmp_path / name, station_hours=hourly_rows, forecast_log=rows
                ),
                30,
            )
        )
        for name, rows in {"in_order": forecasts, "reversed": forecasts[::-1]}.items()
    ]
    assert samples[0] == samples[1]
    assert sorted(row[1] for row in samples[0]) == ["Ridge"] * 12 + ["ridge"] * 30
    assert all(row[4] == row[0] % 70 + 1 for row in samples[0])
