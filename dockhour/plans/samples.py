"""Jobs that sample the hourly data and create train/test splits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from dockhour.functions.clock import timestamp_ntz_literal
from dockhour.functions.holidays import SCOPE_FLAGS
from dockhour.operators import sampling, splits
from dockhour.operators.cleaning import drop_null_rows, union_parts
from dockhour.operators.enrich import (
    add_calendar_features,
    join_holiday_scopes,
    join_weather,
)
from dockhour.operators.quality import holiday_totals
from dockhour.operators.splits import TEST, TRAIN
from dockhour.plans.gold import SPREADSHEET_ROWS
from dockhour.plans.inputs import Inputs
from dockhour.schemas import BIKES, KEY, ROW_ID, SOURCE_MONTH, STATION
from dockhour.sources.sinks import Outputs
from dockhour.storage import cached

ANALYSIS_ROWS = 1_000_000
SCATTER_ROWS = 80_000
PLOT_ROWS = 5_000
HOLIDAY_QUOTAS = {ANALYSIS_ROWS: 300_000, PLOT_ROWS: 1_500}
REPEATABLE_ROWS = {TRAIN: 3_000_000, TEST: 1_000_000}
PREVIEW_ROWS = {TRAIN: 3_000, TEST: 1_000}


def _union_with_sample_size(samples: Mapping[int, DataFrame]) -> DataFrame:
    return union_parts(
        sample.select(lit(size).alias("sample_size"), "*")
        for size, sample in samples.items()
    )


def sample_uniform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Draw uniform samples of exact size for analysis, spreadsheets and plots.

    Only the largest sample is drawn from the full table; the others are subsamples of it.
    """
    hourly = Inputs(spark, data_dir).hours()
    out = Outputs(spark, out_dir)
    sample = out.table(
        "analysis_sample", sampling.sample_rows(hourly, ANALYSIS_ROWS, [ROW_ID])
    )
    subsamples = {
        n: sampling.sample_rows(sample, n, [ROW_ID])
        for n in (SPREADSHEET_ROWS, PLOT_ROWS)
    }
    out.csv("spreadsheet_sample", subsamples[SPREADSHEET_ROWS])
    return _union_with_sample_size({ANALYSIS_ROWS: sample} | subsamples)


def sample_stratified_holidays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Draw a stratified sample and a preview subsample with fixed quotas for rare holiday hours."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark, out_dir)
    hourly = inputs.hours()
    flagged = join_holiday_scopes(add_calendar_features(hourly), inputs.holidays())
    population = flagged.select(*hourly.columns, "holiday_any", *SCOPE_FLAGS)
    samples = {}
    hash_order = [xxhash64(lit("shuffle"), ROW_ID)]
    for size, quota in HOLIDAY_QUOTAS.items():
        sample = sampling.sample_stratified(
            population, "holiday_any", size, quota, [ROW_ID]
        )
        # Sorting reads its input twice, so cache the sample to avoid rescanning the full table.
        with cached(sample):
            population = samples[size] = out.table(
                f"stratified_sample_{size}", sample, order=hash_order
            )
    combined = _union_with_sample_size(samples)
    out.csv("stratified_samples_report", holiday_totals(combined, by=["sample_size"]))
    return combined.drop(*SCOPE_FLAGS)


def sample_for_weather_scatter(
    spark: SparkSession, data_dir: str, n_rows: int = SCATTER_ROWS
) -> DataFrame:
    """Sample rows for scatter plots of availability against temperature, rain and wind."""
    inputs = Inputs(spark, data_dir)
    sample = sampling.sample_rows(
        drop_null_rows(inputs.hours_in_period(), [BIKES]), n_rows, [ROW_ID]
    )
    enriched = join_weather(sample, inputs.weather())
    return enriched.select(
        ROW_ID, BIKES, "temperature_2m", "precipitation", "wind_speed_10m"
    )


def sample_train_test_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split at the 80th time percentile and sample the train and test sets by key hash."""
    split = splits.split_at_quantile(Inputs(spark, data_dir).panel(), "ridge")
    return sampling.sample_by_key_hash(split, "split", REPEATABLE_ROWS, PREVIEW_ROWS)


def split_at_time_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split station-hours at the 80th time percentile under both cutoff rules.

    All rows for a given hour are assigned to the same split.
    """
    keys = Inputs(spark, data_dir).panel().select(*KEY)
    cutoffs = splits.quantile_cuts(keys)
    cutoff_cols = {
        f"cut_{rule}": timestamp_ntz_literal(cutoff) for rule, cutoff in cutoffs.items()
    }
    return keys.withColumns(
        cutoff_cols
        | {
            f"split_{rule}": splits.time_split_label(cutoff)
            for rule, cutoff in cutoffs.items()
        }
    )


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split station-hours exactly 80/20 by row number, ordered by time and station."""
    return splits.number_and_split(Inputs(spark, data_dir).panel().select(*KEY))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split all hourly rows exactly 80/20, for use when timestamps are unreliable."""
    df = Inputs(spark, data_dir).hours().select(ROW_ID, SOURCE_MONTH, STATION)
    return splits.split_at_random(df, [ROW_ID])
