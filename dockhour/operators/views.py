"""Build the BI and ML feature tables used by dashboards and models."""

from pyspark.sql import DataFrame

from dockhour.functions.holidays import SCOPE_FLAGS
from dockhour.functions.weather import WEATHER_FLAGS, weather_flags_bi, weather_flags_ml
from dockhour.operators import enrich
from dockhour.operators.series import (
    HISTORY_LOOKBACK_ROWS,
    add_history,
    add_lags,
    add_target,
    get_last_rows_per_station,
)
from dockhour.schemas import CALENDAR, HISTORY, KEY, MEASURES, TARGET, WEATHER

BI_COLUMNS = (
    *KEY,
    "date",
    *MEASURES,
    *[name for name in CALENDAR if name != "date"],
    *WEATHER,
    *HISTORY,
    *SCOPE_FLAGS,
    "holiday_scope",
    "holiday_name",
    "holiday_scope_final",
    "holiday_any",
    *WEATHER_FLAGS,
)

GOLD_COLUMNS = (*KEY, *MEASURES, *CALENDAR, "is_holiday", *WEATHER, *HISTORY)
GOLD_PLUS_COLUMNS = (
    *GOLD_COLUMNS,
    "is_holiday_new",
    *SCOPE_FLAGS,
    "holiday_scope",
    "holiday_name",
)

ML_COLUMNS = (
    *KEY,
    *MEASURES,
    *CALENDAR,
    *WEATHER,
    *HISTORY,
    *SCOPE_FLAGS,
    "holiday_scope_final",
    "holiday_any",
    "sin_hour",
    "cos_hour",
    "sin_dow",
    "cos_dow",
    *WEATHER_FLAGS,
    "lag_2h_bikes",
    TARGET,
)


def with_conditions(
    hourly: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Enrich hourly rows with calendar features, weather and holiday scopes."""
    with_weather = enrich.join_weather(enrich.add_calendar_features(hourly), weather)
    return enrich.join_holiday_scopes(with_weather, holidays)


def with_dashboard_flags(
    hourly: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Apply ``with_conditions`` and add the rain and wind flags that dashboards segment by."""
    return with_conditions(hourly, weather, holidays).withColumns(weather_flags_bi())


def bi_view(lagged: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build the 30-column dashboard table from deduplicated hourly rows with history columns."""
    return with_dashboard_flags(lagged, weather, holidays).select(*BI_COLUMNS)


def build_ml_features(
    panel: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the 34-column training table from one row per station and hour.

    Rows with a null target are dropped after the window functions, so they still serve as history.
    """
    labeled = add_target(add_lags(add_history(panel), [2]))
    return _with_model_inputs(labeled, weather, holidays).select(*ML_COLUMNS)


def build_latest_features(
    panel: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build inference features for each station's latest row, which has no target yet."""
    latest = get_last_rows_per_station(
        add_lags(
            add_history(get_last_rows_per_station(panel, HISTORY_LOOKBACK_ROWS + 1)),
            [2],
        ),
        1,
    )
    return _with_model_inputs(latest, weather, holidays)


def _with_model_inputs(
    lagged: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    features = enrich.add_cyclical_features(with_conditions(lagged, weather, holidays))
    return features.withColumns(weather_flags_ml())
