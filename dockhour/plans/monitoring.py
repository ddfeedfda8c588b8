"""Jobs that evaluate logged forecasts and naive baselines against actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from dockhour.forecast import evaluation, monitoring
from dockhour.forecast.preparation import complete_examples
from dockhour.forecast.scoring import SCORING_DAYS
from dockhour.functions.weather import weather_flags_ml
from dockhour.operators.cleaning import filter_trailing_days
from dockhour.operators.sampling import sample_per_group
from dockhour.operators.series import add_history, add_outcome
from dockhour.operators.splits import get_train_test, split_at_time
from dockhour.operators.views import with_conditions
from dockhour.plans.inputs import Inputs
from dockhour.schemas import HOUR, KEY, PREDICTION, STATION, TARGET
from dockhour.sources.sinks import Outputs
from dockhour.storage import checkpoint

SCATTER_ROWS = 5_000
MONITORED_SEGMENTS = ("holiday_any", "is_heavy_rain", "is_windy", "is_weekend", "hour")


def forecasts_enrich_for_bi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all logged forecasts enriched with actuals, holidays and weather for the dashboard."""
    inputs = Inputs(spark, data_dir)
    forecasts = inputs.table("forecast_log")
    actuals = monitoring.compute_outcomes(forecasts, inputs.panel())
    enriched = monitoring.enrich_predictions(
        forecasts, actuals, inputs.weather(), inputs.holidays()
    )
    return Outputs(spark, out_dir).table("forecasts_for_bi", enriched)


def forecast_segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by segment: holiday, heavy rain, wind, weekend and hour."""
    inputs = Inputs(spark, data_dir)
    forecasts = inputs.table("forecast_log")
    evaluable = monitoring.get_evaluable_forecasts(
        forecasts, monitoring.compute_outcomes(forecasts, inputs.panel())
    )
    enriched = with_conditions(
        evaluable, inputs.weather(), inputs.holidays()
    ).withColumns(weather_flags_ml())
    return evaluation.segment_errors(enriched, MONITORED_SEGMENTS, by=["model_name"])


def forecast_errors_by_station_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE and RMSE per station and hour of day over the last 90 days.

    Rescored hours are deduplicated, keeping the latest forecast.
    """
    inputs = Inputs(spark, data_dir)
    recent = filter_trailing_days(inputs.table("forecast_log"), SCORING_DAYS)
    actuals = monitoring.compute_outcomes(recent, inputs.panel())
    evaluable = monitoring.get_evaluable_forecasts(
        monitoring.get_latest_forecasts(recent), actuals
    )
    return evaluation.regression_metrics(
        evaluable, ["model_name", STATION, hour(HOUR).alias("hour")]
    )


def forecast_scatter_sample(
    spark: SparkSession, data_dir: str, n_rows: int = SCATTER_ROWS
) -> DataFrame:
    """Sample ``n_rows`` forecast/actual pairs per model (5,000 by default) for a scatter plot."""
    inputs = Inputs(spark, data_dir)
    forecasts = inputs.table("forecast_log")
    evaluable = monitoring.get_evaluable_forecasts(
        forecasts, monitoring.compute_outcomes(forecasts, inputs.panel())
    )
    pairs = checkpoint(
        evaluable.select("forecast_id", "model_name", *KEY, TARGET, PREDICTION)
    )
    return sample_per_group(pairs, "model_name", n_rows, keys=["forecast_id"])


def naive_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive next-hour baselines that every model must beat, from 2025 onwards."""
    examples = complete_examples(
        add_outcome(add_history(Inputs(spark, data_dir).panel()))
    )
    _, test = get_train_test(split_at_time(examples))
    return evaluation.naive_baselines(test)
