"""Hand-computed test cases for rollups, cleaning, deduplication, windows and enrichment."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from dockhour.errors import DataQualityError, MissingColumnError
from dockhour.literals import literal_table
from dockhour.operators import (
    cleaning,
    coverage,
    dedup,
    enrich,
    quality,
    rollup,
    series,
)
from dockhour.operators.gold import build_gold
from dockhour.plans.inputs import Inputs
from dockhour.schemas import BIKES, HOUR, INPUT_TABLES, OBS_COUNT, TARGET
from tests.building import hour_at, hourly_row, report_row, collect_sorted_rows
from tests.comparison import assert_same_table


def table(spark, name, rows):
    return literal_table(spark, rows, INPUT_TABLES[name].toDDL())


def make_duplicate_hours(spark, *measures):
    rows = [
        hourly_row(row_id, 1, hour_at(0), *values)
        for row_id, values in enumerate(measures)
    ]
    return table(spark, "station_hours", reversed(rows))


def test_rollup_buckets_hours_in_utc(spark):
    times = [
        "1970-01-01T00:00",
        "2024-03-31T00:30",
        "2024-03-31T01:30",
        "2024-10-27T00:30",
        "2024-10-27T01:30",
    ]
    reports_df = table(
        spark, "status_reports", [report_row(1, time, 4) for time in times]
    )
    unique_hours = [
        datetime(1970, 1, 1, 1),
        datetime(2024, 3, 31, 1),
        datetime(2024, 3, 31, 3),
    ]
    ambiguous_hour = datetime(2024, 10, 27, 2)
    assert collect_sorted_rows(rollup.hourly_rollup(reports_df), HOUR) == list(
        zip([*unique_hours, ambiguous_hour, ambiguous_hour])
    )
    assert collect_sorted_rows(rollup.local_hour_rollup(reports_df), HOUR, OBS_COUNT)[
        3:
    ] == [(ambiguous_hour, 2)]


@pytest.mark.parametrize(
    ("policy", "measures", "expected"),
    [
        (dedup.dedup_keep_first, [(10, 1), (20, 3)], (10, 1)),
        (dedup.dedup_avg_max, [(10, 1), (20, 3)], (15, 3)),
        (dedup.dedup_weighted, [(10, 1), (20, 3)], (17.5, 4)),
        (dedup.dedup_weighted, [(10, 0), (20, None)], (15, 0)),
        (dedup.dedup_weighted, [(None, 9), (20, 1)], (20, 10)),
        (dedup.dedup_keep_first, [(None, 1), (8, 2)], (None, 1)),
        (dedup.dedup_any_value, [(None, 1), (8, 2)], (8, 1)),
    ],
)
def test_dedup_policies_resolve_conflicting_duplicates(
    spark, policy, measures, expected
):
    assert collect_sorted_rows(
        policy(make_duplicate_hours(spark, *measures)), BIKES, OBS_COUNT
    ) == [expected]


def test_weighted_dedup_defaults_to_row_count_and_preserves_extra_columns(spark):
    duplicates_df = make_duplicate_hours(spark, (10, 1), (20, 3)).withColumn(
        "precipitation", when(col("row_id") == 1, 0.5)
    )
    deduped_df = dedup.dedup_weighted(duplicates_df.drop(OBS_COUNT))
    assert collect_sorted_rows(deduped_df, BIKES, OBS_COUNT, "precipitation") == [
        (15, 2, 0.5)
    ]


@pytest.mark.parametrize(
    "step",
    [dedup.dedup_keep_first, dedup.dedup_within_parts, cleaning.filter_time_range],
)
def test_cleaning_is_idempotent(spark, odd_dir, step):
    cleaned_df = step(Inputs(spark, odd_dir).hours())
    assert_same_table(step(cleaned_df), cleaned_df)


def test_missing_key_column_raises_with_column_name(spark):
    with pytest.raises(MissingColumnError, match="time_hour"):
        dedup.dedup_avg_max(make_duplicate_hours(spark, (1, 1)).drop(HOUR))


def test_quality_checks_raise_on_duplicate_keys_and_nulls(spark):
    invalid_df = make_duplicate_hours(spark, (None, 1), (2, 1))
    with pytest.raises(DataQualityError, match="'station_id': 1"):
        quality.require_unique(invalid_df)
    with pytest.raises(DataQualityError, match=BIKES):
        quality.require_non_null(invalid_df, BIKES)


def test_coerce_types_sets_invalid_values_to_null(spark):
    raw_df = literal_table(
        spark,
        [("3.0", "1.5", "2024-01-01 05:00"), ("3.5", "NaN", "noon")],
        "n string, x string, t string",
    )
    typed_df = cleaning.coerce_types(
        raw_df, {"n": LongType(), "x": DoubleType(), "t": TimestampNTZType()}
    )
    assert collect_sorted_rows(typed_df) == [(None, None, None), (3, 1.5, hour_at(5))]


def test_trailing_days_lower_bound_is_inclusive(spark):
    hours_df = literal_table(
        spark, [(hour_at(offset),) for offset in (0, 1, 49)], "time_hour timestamp_ntz"
    )
    assert collect_sorted_rows(cleaning.filter_trailing_days(hours_df, 2)) == [
        (hour_at(1),),
        (hour_at(49),),
    ]


def test_windows_are_row_based_across_time_gaps(spark):
    rows = [
        hourly_row(offset, 1, hour_at(offset), bikes)
        for offset, bikes in [(0, 2), (1, 4), (5, 9)]
    ]
    hours_df = table(spark, "station_hours", rows)
    lagged_df = series.add_rolling_mean(series.add_lags(hours_df))
    assert collect_sorted_rows(
        lagged_df, "lag_1h_bikes", "lag_2h_bikes", "roll3h_bikes_mean"
    ) == [
        (None, None, 2),
        (2, None, 3),
        (4, 2, 5),
    ]
    assert collect_sorted_rows(series.add_target(hours_df), BIKES, TARGET) == [
        (2, 4),
        (4, 9),
    ]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("max_rows", "max_listed"), [(24, 10), (25, 1), (170, 10)])
def test_skew_aware_history_matches_python_reference(
    spark, monkeypatch, max_rows, max_listed
):
    monkeypatch.setattr(series, "MAX_LISTED_SERIES", max_listed)
    rng = random.Random(max_rows)
    keys = [(1, hour_at(7))] * 300 + [
        (rng.choice([1, 2, 2, 3]), hour_at(rng.randrange(40))) for _ in range(400)
    ]
    keys.append((4, hour_at(0)))
    rows = [
        hourly_row(row_id, *key, rng.choice([None, *range(9)]))
        for row_id, key in enumerate(keys)
    ]
    expected = []
    for station in (1, 2, 3, 4):
        sorted_rows = sorted(
            (row for row in rows if row[2] == station), key=lambda row: (row[3], row[0])
        )
        history = [None] * 24
        for row in sorted_rows:
            window = [value for value in (*history[-2:], row[4]) if value is not None]
            expected.append(
                (
                    row[0],
                    history[-1],
                    history[-24],
                    sum(window) / len(window) if window else None,
                )
            )
            history.append(row[4])
    lagged_df = series.add_history_skew_aware(
        table(spark, "station_hours", rows), max_rows=max_rows
    )
    assert collect_sorted_rows(
        lagged_df, "row_id", "lag_1h_bikes", "lag_24h_bikes", "roll3h_bikes_mean"
    ) == sorted(expected)


@pytest.mark.parametrize(("scope", "lag"), [("series", 2), ("part", None)])
def test_lags_reset_between_months_only_with_part_scope(spark, odd_dir, scope, lag):
    inputs = Inputs(spark, odd_dir)
    rows = [
        hourly_row(1, 1, hour_at(743), 2),
        hourly_row(2, 1, hour_at(744), 5, month=202402),
    ]
    gold_df = build_gold(
        table(spark, "station_hours", rows), inputs.weather(), inputs.holidays(), scope
    )
    assert collect_sorted_rows(gold_df, BIKES, "lag_1h_bikes") == [(2, None), (5, lag)]


def test_multi_scope_holiday_joins_as_one_row_with_narrowest_scope(spark):
    day = date(2024, 1, 6)
    holidays_df = literal_table(
        spark,
        [(day, "spain", "B"), (day, "City", "A")],
        "date date, scope string, name string",
    )
    dates_df = literal_table(spark, [(day,)], "date date")
    assert collect_sorted_rows(enrich.join_holiday_scopes(dates_df, holidays_df)) == [
        (day, 1, 1, 0, 1, "City|spain", "A|B", 1, "city")
    ]
    assert collect_sorted_rows(enrich.join_holiday_flag(dates_df, holidays_df)) == [
        (day, 1)
    ]


def test_cyclical_features_lie_on_the_unit_circle(spark):
    row = enrich.add_cyclical_features(
        literal_table(spark, [(6, 0)], "hour int, dayofweek int")
    ).first()
    assert row[2:] == pytest.approx((1, math.cos(math.pi / 2), 0, 1), abs=1e-12)


@pytest.mark.parametrize(
    ("station", "by_lifetime", "by_whole_span"),
    [
        ((999, 2020, 1.0, 1.0), "noise_very_sparse", "noise_very_sparse"),
        ((1_000, 2024, 1.0, 0.1), "new_station", "new_station"),
        ((20_000, 2024, 1.0, 1.0), "full_coverage", "new_station"),
        ((19_999, 2023, 0.9, 0.9), "sparse_or_gappy", "full_coverage"),
        ((25_000, 2021, 0.95, 0.42), "full_coverage", "sparse_or_gappy"),
        ((None, None, None, None), "full_coverage", "sparse_or_gappy"),
    ],
)
def test_coverage_tags(spark, station, by_lifetime, by_whole_span):
    ddl = "n_rows long, first_year int, coverage_ratio double, coverage_ratio_global double"
    metrics_df = literal_table(spark, [station], ddl)
    assert coverage.tag_coverage(metrics_df).first().coverage_tag == by_lifetime
    assert coverage.tag_quality(metrics_df).first().coverage_tag == by_whole_span
