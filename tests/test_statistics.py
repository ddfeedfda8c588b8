"""Test order statistics and correlations against pandas, and approximations against exact results."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from dockhour.literals import literal_table
from dockhour.operators import correlation, distributions, ordering, profiles
from dockhour.plans.coverage import station_row_quartiles_approx
from dockhour.plans.exploration import station_bikes_percentiles_approx
from dockhour.plans.quality import status_distinct_counts_approx
from tests.building import collect_sorted_rows
from tests.comparison import run_sql

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def frame():
    """Return pandas data with nulls in continuous, mostly tied, large-offset, constant and all-null columns."""
    rng = np.random.default_rng(5)
    continuous = rng.normal(size=900)
    columns = {
        "smooth": continuous,
        "tied": np.where(rng.random(900) < 0.6, 0.0, np.round(continuous)),
        "offset": 1e6 + continuous**2,
        "constant": np.full(900, 0.1),
        "absent": np.full(900, np.nan),
    }
    return pd.DataFrame(columns).mask(rng.random((900, len(columns))) < 0.2)


@pytest.fixture
def values(spark, frame):
    rows = frame.astype(object).where(frame.notna(), None).itertuples(index=False)
    return literal_table(
        spark, rows, ", ".join(f"{name} double" for name in frame)
    ).repartition(5)


def create_numeric_df(spark, *values):
    return literal_table(spark, zip(values), "x double")


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(5000).withColumn("group", when(col("id") % 3 > 0, col("id") % 11))
    numbered_df, n_rows = ordering.add_row_numbers(df, ["group", "id"])
    assert n_rows == 5000
    assert [
        row[2] for row in collect_sorted_rows(numbered_df, "group", "id", "position")
    ] == list(range(1, 5001))


def test_percentiles_are_exact(values, frame):
    percentile_specs = {
        f"{name}_{index}": (name, q)
        for name in frame
        for index, q in enumerate([0, 0.013, 0.5, 0.99, 1])
    }
    actual = np.array(
        distributions.percentiles(values, percentile_specs).first(), dtype=float
    )
    np.testing.assert_allclose(
        actual,
        [frame[name].quantile(q) for name, q in percentile_specs.values()],
        rtol=1e-12,
    )


def test_describe_matches_pandas(values, frame):
    actual = distributions.describe(values, list(frame)).toPandas().set_index("measure")
    np.testing.assert_allclose(actual.loc[list(frame)], frame.describe().T, atol=1e-9)


@pytest.mark.parametrize(
    ("method", "operator"),
    [
        ("pearson", correlation.pearson),
        ("spearman", correlation.spearman),
        (
            "spearman",
            lambda df, columns: correlation.spearman(
                df, columns, max_broadcast_values=0
            ),
        ),
    ],
)
def test_correlations_match_pandas(values, frame, method, operator):
    matrices = (
        operator(values, list(frame))
        .toPandas()
        .set_index(["column_a", "column_b"])
        .unstack()
    )
    non_null = frame.notna().astype(int)
    for name, expected in {
        "correlation": frame.corr(method),
        "n_pairs": non_null.T @ non_null,
    }.items():
        np.testing.assert_allclose(
            matrices[name].loc[list(frame), list(frame)], expected, atol=1e-8
        )


def test_spearman_excludes_zeros_and_nulls_from_rank_shuffle(spark):
    random_values = np.random.default_rng(2).random((600, 2))
    skewed_pdf = pd.DataFrame(
        np.where(random_values < 0.33, 0, random_values), columns=["x", "y"]
    ).mask(random_values > 0.67)
    with patch.object(
        correlation, "_rare_cells", wraps=correlation._rare_cells
    ) as rare_cells_spy:
        matrix_df = correlation.spearman(
            spark.createDataFrame(pa.table(skewed_pdf)), ["x", "y"], 20
        )
    shuffled_rows = collect_sorted_rows(
        correlation._rare_cells(*rare_cells_spy.call_args.args), "value"
    )
    assert len(shuffled_rows) == (skewed_pdf > 0).sum().sum() and all(
        value for (value,) in shuffled_rows
    )
    assert collect_sorted_rows(matrix_df)[1][-1] == pytest.approx(
        skewed_pdf.corr("spearman")["x"]["y"]
    )


def test_pearson_is_null_when_column_is_constant_over_complete_pairs(spark):
    df = literal_table(
        spark, [(0.1, 1), (0.1, 2), (0.1, 4), (9, None)], "x double, y double"
    )
    assert ("x", "y", 3, None) in collect_sorted_rows(
        correlation.pearson(df, ["x", "y"])
    )


def test_pearson_is_stable_across_small_batches_with_large_offsets(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    x = np.arange(500.0)
    y = x % 97 + x // 5
    df = spark.createDataFrame(
        pa.table({"x": [*x + 1e9, np.nan], "y": [*y - 1e9, 1e15]})
    )
    _, (*_, n_pairs, actual), _, _ = collect_sorted_rows(
        correlation.pearson(df, ["x", "y"])
    )
    assert (n_pairs, actual) == (500, pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8))


def test_histogram_edges(spark):
    histogram_df = distributions.clipped_histogram(
        create_numeric_df(spark, -4, 0.3 - 1e-12, 0.29, 0.9, None), "x", 3, lower=0.0
    )
    assert collect_sorted_rows(histogram_df, "bin", "n_rows") == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]


def test_histogram_range_is_widened_for_constant_values(spark):
    histogram_df = distributions.clipped_histogram(
        create_numeric_df(spark, 7, 7), "x", 2
    )
    assert collect_sorted_rows(histogram_df) == [(0, 6.5, 7, 0), (1, 7, 7.5, 2)]


def test_rain_bins_include_upper_bound(spark):
    rain_df = create_numeric_df(spark, -0.001, 0, 0.1, 5, 100, 101, None).withColumn(
        "bikes_available_mean", col("x")
    )
    means = [
        mean
        for _, mean in collect_sorted_rows(
            profiles.binned_mean(rain_df, "x"), "band_no", "mean_bikes"
        )
    ]
    assert means == [0, 0.1, None, None, None, 5, 100]


def assert_rank_error(values, estimate, q, relative_error):
    values = np.array(values)
    assert (values < estimate).sum() <= (q + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (q - relative_error) * len(values) - 1


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_station_percentile_estimates(spark, data_dir):
    sql = """
        SELECT station_id, list(bikes_available) AS bikes FROM status_reports
        WHERE station_id IS NOT NULL AND bikes_available IS NOT NULL GROUP BY station_id
    """
    bikes_by_station = {
        row["station_id"]: row["bikes"] for row in run_sql(sql, data_dir).to_pylist()
    }
    actual = {
        row[0]: row[1:]
        for row in station_bikes_percentiles_approx(spark, data_dir).collect()
    }
    assert actual.keys() == bikes_by_station.keys()
    for station_id, bikes in bikes_by_station.items():
        assert actual[station_id][:3] == (len(bikes), min(bikes), max(bikes))
        for estimate, q in zip(
            actual[station_id][3:], [0.01, 0.05, 0.5, 0.95, 0.99], strict=True
        ):
            assert_rank_error(bikes, estimate, q, 0.002)


def test_station_quartile_estimates(spark, data_dir):
    sql = """
        SELECT count(DISTINCT time_hour) AS n FROM station_hours
        WHERE station_id IS NOT NULL AND year(time_hour) BETWEEN 2019 AND 2025 GROUP BY station_id
    """
    hour_counts = run_sql(sql, data_dir)["n"].to_pylist()
    (actual,) = station_row_quartiles_approx(spark, data_dir).collect()
    assert actual.n_stations == len(hour_counts)
    assert (actual.min_rows, actual.max_rows) == (
        min(hour_counts, default=None),
        max(hour_counts, default=None),
    )
    for estimate, q in zip(actual[2:5], distributions.QUARTILES):
        if hour_counts:
            assert_rank_error(hour_counts, estimate, q, 0.01)
        else:
            assert estimate is None


def test_distinct_count_estimates(spark, data_dir):
    sql = """
        SELECT coalesce(source_month::VARCHAR, 'total'), count(*), count(DISTINCT station_id),
               count(DISTINCT station_id || '|' || floor(last_reported / 3600))
        FROM status_reports GROUP BY ROLLUP (source_month) ORDER BY 1
    """
    exact_counts = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    for actual, expected in zip(
        collect_sorted_rows(status_distinct_counts_approx(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
