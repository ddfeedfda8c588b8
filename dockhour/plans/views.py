"""Jobs that publish the BI and ML feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockhour.forecast import preparation
from dockhour.functions.clock import timestamp_ntz_literal
from dockhour.operators import quality
from dockhour.operators.cleaning import drop_null_rows, filter_since
from dockhour.operators.coverage import flag_reliable_stations, station_coverage
from dockhour.operators.dedup import dedup_keep_first
from dockhour.operators.enrich import (
    add_calendar_features,
    join_holiday_scopes,
    join_weather,
)
from dockhour.operators.series import add_history, add_history_skew_aware, add_outcome
from dockhour.operators.splits import get_train_test, split_at_time
from dockhour.operators.views import bi_view, build_ml_features, with_dashboard_flags
from dockhour.plans.inputs import Inputs
from dockhour.plans.sizing import sized_to_hours
from dockhour.schemas import BIKES, HISTORY, HOUR, KEY, MEASURES, TARGET, WEATHER
from dockhour.sources.monthly import read_layer
from dockhour.sources.sinks import Outputs


def _dashboard_hours(inputs: Inputs) -> DataFrame:
    return dedup_keep_first(
        drop_null_rows(filter_since(inputs.hours(), inputs.period.first_hour))
    )


def _read_gold_panel(spark: SparkSession, gold_dir: str) -> DataFrame:
    gold = read_layer(spark, gold_dir, "the gold table", MEASURES)
    quality.require_unique(gold)
    return gold


@sized_to_hours
def bi_view_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Publish the 30-column BI table and its control totals.

    Reads the hourly gold table in ``gold_dir`` if given, otherwise ``station_hours``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    hours = _read_gold_panel(spark, gold_dir) if gold_dir else _dashboard_hours(inputs)
    if not set(HISTORY) <= set(hours.columns):
        after_period = col(HOUR) > timestamp_ntz_literal(inputs.period.last_hour)
        hours = add_history_skew_aware(hours, order=[HOUR], unbounded=after_period)
    bi_df = outputs.monthly(
        "bi_view", bi_view(hours, inputs.weather(), inputs.holidays())
    )
    outputs.csv("bi_view_report", quality.bi_totals(bi_df))
    return bi_df


def bi_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BI table's control totals from its inputs, for reconciling against a build."""
    inputs = Inputs(spark, data_dir)
    flagged = with_dashboard_flags(
        _dashboard_hours(inputs), inputs.weather(), inputs.holidays()
    )
    return quality.bi_totals(flagged)


@sized_to_hours
def reliable_station_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish hourly rows for stations with enough history for dashboards and for training."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    coverage = station_coverage(inputs.station_hours_in_period())
    flagged = outputs.table(
        "hours_with_reliability", flag_reliable_stations(inputs.panel(), coverage)
    )
    for name, flag in {"bi_base": "in_bi_view", "ml_base": "in_ml_view"}.items():
        outputs.table(name, flagged.filter(col(flag) == 1).select(*KEY, *MEASURES))
    return flagged


@sized_to_hours
def ml_features_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Publish the 34-column training table with the next-hour target.

    Reads the hourly gold table in ``gold_dir`` if given, otherwise ``station_hours``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    panel = (
        _read_gold_panel(spark, gold_dir).select(*KEY, *MEASURES)
        if gold_dir
        else inputs.panel()
    )
    features = outputs.monthly(
        "ml_features", build_ml_features(panel, inputs.weather(), inputs.holidays())
    )
    quality.require_non_null(features, TARGET)
    quality.require_unique(features)
    outputs.csv("ml_features_report", quality.table_summary(features))
    return features


def model_matrix_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare complete examples with one-hot holiday scopes and a fixed-date split."""
    inputs = Inputs(spark, data_dir)
    examples = preparation.complete_examples(add_outcome(add_history(inputs.panel())))
    enriched = join_holiday_scopes(add_calendar_features(examples), inputs.holidays())
    matrix = enriched.select(*KEY, BIKES, *HISTORY, TARGET, "holiday_scope_final")
    return split_at_time(preparation.one_hot(matrix, prefix="scope"))


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardize measures and weather using training-set statistics."""
    inputs = Inputs(spark, data_dir)
    columns = [*MEASURES, *WEATHER]
    split_df = split_at_time(join_weather(inputs.panel(), inputs.weather()))
    train_df, _ = get_train_test(split_df)
    medians, scaling = preparation.fit_medians_and_scaling(train_df, columns)
    scaled = preparation.standardize(
        preparation.impute_median(split_df, medians), scaling
    )
    return scaled.select(
        *KEY, "split", *[col(name).alias(f"z_{name}") for name in columns]
    )
