"""Test sample sizes, uniformity and reproducibility, and train/test split boundaries."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from dockhour.literals import literal_table
from dockhour.operators import sampling, splits
from dockhour.plans import samples
from dockhour.plans.inputs import Inputs
from dockhour.plans.quality import holiday_row_totals
from tests import odd_tables
from tests.building import (
    read_csv_records,
    hour_at,
    read_parquet_records,
    collect_sorted_rows,
)


def assert_uniform(sample_df, population_df, column):
    """Assert each value's count is within about six standard deviations of the uniform-sampling mean."""
    sample_counts, population_counts = (
        Counter(collect_sorted_rows(df, column)) for df in (sample_df, population_df)
    )
    fraction = sample_counts.total() / population_counts.total()
    for value, n_rows in population_counts.items():
        assert (
            abs(sample_counts[value] - n_rows * fraction)
            <= 6 * math.sqrt(n_rows * fraction * (1 - fraction)) + 3
        )


def keys(spark, *pairs):
    rows = [(station_id, hour_at(hour_offset)) for station_id, hour_offset in pairs]
    return literal_table(spark, rows, "station_id long, time_hour timestamp_ntz")


@pytest.mark.parametrize("n", [0, 1, 7_777, 19_999, 20_000, 30_000])
def test_exact_sampler_matches_sort_and_limit(spark, n):
    df = spark.range(20_000)
    order = sampling.HashOrder.seeded(["id"])
    sample_df = df.filter(
        sampling.ExactSampler(df, order, max_boundary_rows=1).first(n)
    )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        df.orderBy(order.number).limit(n)
    )


def test_hash_ties_are_broken_by_key(spark):
    df = keys(spark, (2, 0), (1, 5), (1, 3), (3, 0))
    order = sampling.HashOrder(col("station_id") * 0, ["station_id", "time_hour"])
    sample_df = df.filter(
        sampling.ExactSampler(df, order, max_boundary_rows=1).first(2)
    )
    assert collect_sorted_rows(sample_df) == [(1, hour_at(3)), (1, hour_at(5))]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return collect_sorted_rows(sampling.sample_rows(df, 100, ["id"], seed))

    df = spark.range(3_000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(7), 1)
        != collect_sample(df, 2)
    )


@pytest.mark.parametrize(
    ("available", "drawn"), [((2, 20), (2, 8)), ((20, 4), (3, 4)), ((0, 20), (0, 10))]
)
def test_stratified_sample_fills_shortfall_with_unflagged_rows_only(
    spark, available, drawn
):
    df = spark.range(sum(available)).withColumn(
        "flag", (col("id") < available[0]).cast("int")
    )
    flag_counts = Counter(
        collect_sorted_rows(
            sampling.sample_stratified(df, "flag", 10, 3, ["id"]), "flag"
        )
    )
    assert (flag_counts[(1,)], flag_counts[(0,)]) == drawn


def test_key_hash_sample_selects_smallest_digests_per_split(spark):
    split_df = splits.split_at_time(
        keys(spark, *[(77, offset) for offset in range(60)]), hour_at(40)
    )
    all_rows = collect_sorted_rows(
        sampling.sample_by_key_hash(split_df, "split", {"train": 60, "test": 60}, {}),
        "split",
        "key_hash",
    )
    sample_df = sampling.sample_by_key_hash(
        split_df, "split", {"train": 9, "test": 4}, {"train": 2}
    )
    assert (
        collect_sorted_rows(sample_df, "split", "key_hash")
        == all_rows[:4] + all_rows[20:29]
    )
    assert (
        collect_sorted_rows(sample_df.filter("in_preview = 1"), "split", "key_hash")
        == all_rows[20:22]
    )


def test_key_hash_sample_has_requested_size_when_all_digests_are_large(spark):
    digests = {
        offset: hashlib.md5(f"77|{hour_at(offset)}".encode()).hexdigest()
        for offset in range(400)
    }
    high_hash_offsets = sorted(digests, key=digests.get)[-50:]
    split_df = splits.split_at_time(
        keys(spark, *[(77, offset) for offset in high_hash_offsets])
    )
    sample_df = sampling.sample_by_key_hash(
        split_df, "split", {"train": 3, "test": 3}, {}
    )
    assert collect_sorted_rows(sample_df, "key_hash") == [
        (digests[offset],) for offset in high_hash_offsets[:3]
    ]


@pytest.mark.parametrize(("rule", "n_train"), [("ridge", 7), ("boosting", 8)])
def test_quantile_split_train_size_depends_on_rule(spark, rule, n_train):
    df = keys(spark, *[(1, offset) for offset in range(10)])
    assert (
        splits.get_train_test(splits.split_at_quantile(df, rule))[0].count() == n_train
    )


def test_position_split_boundary_can_fall_within_an_hour(spark):
    _, test_df = splits.get_train_test(
        splits.split_at_position(
            keys(spark, (9, 0), (3, 1), (1, 1), (2, 1), (1, 2), (8, 0))
        )
    )
    assert collect_sorted_rows(test_df, "station_id", "time_hour") == [
        (1, hour_at(2)),
        (3, hour_at(1)),
    ]


def test_single_row_is_assigned_to_test_split(spark):
    assert collect_sorted_rows(
        splits.split_at_position(keys(spark, (1, 0))), "split"
    ) == [("test",)]


def test_uniform_samples(spark, medium_dir, tmp_path):
    hourly_df = Inputs(spark, medium_dir).hours()
    samples_df = samples.sample_uniform(spark, medium_dir, tmp_path)
    n_rows = hourly_df.count()
    assert collect_sorted_rows(samples_df.groupBy("sample_size").count()) == [
        (size, min(size, n_rows)) for size in (5_000, 200_000, 1_000_000)
    ]
    smallest_sample_df = samples_df.filter("sample_size = 5000").drop("sample_size")
    assert smallest_sample_df.exceptAll(hourly_df).isEmpty()
    assert_uniform(smallest_sample_df, hourly_df, "source_month")
    assert_uniform(smallest_sample_df, hourly_df, "station_id")
    assert len(read_csv_records(tmp_path / "spreadsheet_sample.csv")) == min(
        n_rows, 200_000
    )


def test_stratified_samples(spark, medium_dir, tmp_path):
    samples_df = samples.sample_stratified_holidays(spark, medium_dir, tmp_path)
    totals = holiday_row_totals(spark, medium_dir).first()
    report = {
        int(row["sample_size"]): (int(row["n_rows"]), int(row["holiday_any_rows"]))
        for row in read_csv_records(tmp_path / "stratified_samples_report.csv")
    }
    assert report == {
        1_000_000: totals[:2],
        5_000: (5_000, min(1_500, totals.holiday_any_rows)),
    }
    non_holiday_df = samples_df.filter("holiday_any = 0")
    assert_uniform(
        non_holiday_df.filter("sample_size = 5000"),
        non_holiday_df.filter("sample_size > 5000"),
        "source_month",
    )
    stored_ids = [
        row["row_id"]
        for row in read_parquet_records(tmp_path / "stratified_sample_5000")
    ]
    assert 0.4 < sum(a < b for a, b in zip(stored_ids, stored_ids[1:])) / 5_000 < 0.6


def test_scatter_points_match_source_rows_and_weather(spark, odd_dir):
    def nan_to_none(value):
        return None if value is None or math.isnan(value) else value

    first_weather_by_hour = {
        row[1]: row for row in sorted(odd_tables.weather_hours(), reverse=True)
    }
    hourly_rows_by_id = {row[0]: row for row in odd_tables.station_hours()}
    points = samples.sample_for_weather_scatter(spark, odd_dir, n_rows=200).collect()
    assert len({point.row_id for point in points}) == len(points) == 200
    for row_id, *values in points:
        time_hour, bikes = hourly_rows_by_id[row_id][3:5]
        _, _, temperature, _, rain, wind, _ = first_weather_by_hour.get(
            time_hour, [None] * 7
        )
        assert values == [
            bikes,
            nan_to_none(temperature),
            nan_to_none(rain),
            nan_to_none(wind),
        ]


def test_random_split(spark, odd_dir):
    hourly_df = Inputs(spark, odd_dir).hours()
    split_df = samples.split_random(spark, odd_dir)
    train_df, _ = splits.get_train_test(split_df)
    assert collect_sorted_rows(split_df.drop("split")) == collect_sorted_rows(
        hourly_df, "row_id", "source_month", "station_id"
    )
    assert train_df.count() == round(0.8 * hourly_df.count())
    assert_uniform(train_df, hourly_df, "station_id")


@pytest.mark.parametrize(
    "job",
    [samples.sample_uniform, samples.sample_stratified_holidays, samples.split_random],
)
def test_empty_tables_produce_empty_samples(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
