"""Compare forecasts from deployed models with actual outcomes.

Forecasts are joined on station and hour to a table that is unique on that key. If repeated scoring
of one hour skews the join, adaptive query execution splits its forecasts across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from dockhour.forecast.evaluation import absolute_error
from dockhour.functions.holidays import SCOPE_FLAGS, holiday_any
from dockhour.functions.weather import weather_flags_bi
from dockhour.operators.cleaning import drop_null_rows, filter_since
from dockhour.operators.series import add_outcome
from dockhour.operators.views import with_conditions
from dockhour.schemas import HOUR, KEY, PREDICTION, TARGET

_WEATHER_COLUMNS = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per model, station and hour, even if its prediction is null."""
    record = struct("scored_at", "forecast_id", PREDICTION)
    return forecasts.groupBy("model_name", *KEY).agg(
        F.max(record)[PREDICTION].alias(PREDICTION)
    )


def compute_outcomes(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute the outcome of each panel row, starting at the earliest forecast hour.

    Outcomes are forward-looking, so earlier history is never read.
    """
    earliest_hour = forecasts.agg(F.min(HOUR)).first()[0]
    return add_outcome(filter_since(panel, earliest_hour)).select(*KEY, TARGET)


def get_evaluable_forecasts(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the forecasts that have both a prediction and an outcome."""
    return drop_null_rows(forecasts.join(outcomes, list(KEY)), [PREDICTION, TARGET])


def enrich_predictions(
    forecasts: DataFrame, outcomes: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add the outcome, absolute error, calendar fields and weather to every forecast.

    Forecasts with no matching outcome row get nulls, and 0 in the summary flags.
    """
    joined = forecasts.join(
        outcomes.withColumn("recorded", lit(True)), list(KEY), "left"
    )
    day_fields = ("date", "is_weekend", *SCOPE_FLAGS)
    enriched = with_conditions(joined, weather, holidays).withColumns(
        {
            name: when(col("recorded"), col(name))
            for name in (*day_fields, *_WEATHER_COLUMNS)
        }
    )
    return enriched.select(
        *forecasts.columns,
        TARGET,
        absolute_error().alias("abs_error"),
        *day_fields,
        holiday_any().alias("holiday_any"),
        *_WEATHER_COLUMNS,
    ).withColumns(weather_flags_bi())
