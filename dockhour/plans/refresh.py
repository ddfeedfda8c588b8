"""Resumable pipeline jobs that build multiple layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from dockhour import storage
from dockhour.forecast.models import FULL_BOOSTING, Boosting
from dockhour.forecast.scoring import score_recent, scores_for_dashboard
from dockhour.functions.clock import Period
from dockhour.operators import holidays, quality
from dockhour.operators.gold import add_context, dedup_and_relag
from dockhour.operators.rollup import hourly_rollup, filter_valid_reports
from dockhour.operators.views import bi_view, build_ml_features
from dockhour.plans.inputs import Inputs
from dockhour.plans.layers import Layers
from dockhour.plans.training import boosted_model_once
from dockhour.schemas import (
    EVENT_MONTH,
    HOUR,
    KEY,
    MEASURES,
    ROW_ID,
    SOURCE_MONTH,
    STATION,
)
from dockhour.sources import status_csv
from dockhour.sources.calendars import parse_calendar_events
from dockhour.sources.monthly import add_event_month
from dockhour.sources.sinks import Outputs
from dockhour.sources.tables import table_path
from dockhour.sources.weather import (
    aggregate_area_weather,
    parse_weather,
    weather_errors,
    explode_weather,
)

REPORT_INPUTS = ("status_reports", "weather_hours", "holiday_days")
CITY_WEATHER = "city_weather_responses"
AREA_WEATHER = "weather_responses"


def _reports_to_gold(
    layers: Layers,
    reports: DataFrame,
    weather: DataFrame,
    holiday_list: DataFrame,
    period: Period,
) -> DataFrame:
    """Write the silver and gold tables, plus audit reports of dropped and merged rows."""
    hourly = hourly_rollup(filter_valid_reports(reports, period), by=[SOURCE_MONTH])
    silver = layers.table("silver", hourly, part=SOURCE_MONTH)
    enriched = add_context(dedup_and_relag(silver, order=None), weather, holiday_list)
    gold = layers.table(
        "gold", add_event_month(enriched), EVENT_MONTH, check=quality.require_unique
    )

    has_valid_time = coalesce(period.contains_epoch(col("last_reported")), lit(False))
    drop_conditions = {
        "removed_for_bad_time": ~has_valid_time,
        "removed_for_no_station": has_valid_time & col(STATION).isNull(),
    }
    layers.csv("removed_reports", quality.count_violations(reports, drop_conditions))
    layers.csv("merged_keys", quality.duplicate_report(silver))
    return gold


def status_to_gold_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process raw status reports through silver into the 21-column gold table.

    Rerunning with the same ``out_dir`` resumes from the completed layers.
    """
    inputs = Inputs(spark, data_dir)
    layers = Layers(Outputs(spark, out_dir), inputs.fingerprint(REPORT_INPUTS))
    reports = inputs.table("status_reports")
    gold = _reports_to_gold(
        layers, reports, inputs.weather(), inputs.holidays(), inputs.period
    )
    return gold.drop(EVENT_MONTH)


def _ingest_landed_reports(layers: Layers, inputs: Inputs) -> DataFrame:
    reports = status_csv.bronze_reports(
        status_csv.parse_status_lines(inputs.table("status_files"))
    )
    month = status_csv.file_month(col("file_name"))
    return layers.table("bronze_status", reports.withColumn(SOURCE_MONTH, month))


def _ingest_landed_weather(
    layers: Layers, responses: DataFrame, grid_cell: str | None
) -> DataFrame:
    with storage.cached(parse_weather(responses)) as parsed:
        bronze = layers.table("bronze_weather", explode_weather(parsed))
        layers.csv("weather_errors", weather_errors(parsed))
    hourly = layers.table("silver_weather", aggregate_area_weather(bronze, grid_cell))
    # Hours are unique here, so the hour can serve as the row ID that normally tracks read order.
    return hourly.withColumn(ROW_ID, col(HOUR))


def _ingest_landed_holidays(layers: Layers, inputs: Inputs) -> DataFrame:
    events = parse_calendar_events(
        inputs.table("calendar_files"), ".ics", unescape=True
    )
    return layers.table("bronze_holidays", holidays.holidays_by_language(events))


def full_refresh_from_landed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid_cell: str | None = None,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Rebuild every layer from landed files and return the scored forecasts for the last 90 days.

    The layers are bronze, silver, gold, the dashboard and training tables, the boosted model
    and its scores. Weather comes from ``grid_cell`` if given, otherwise from the city data if
    present, otherwise from the mean of all grid cells. Calendar file dates that match no holiday
    rule are treated as regional holidays. Rerunning with the same ``out_dir`` resumes from the
    completed layers.
    """
    inputs = Inputs(spark, data_dir)
    has_city_weather = storage.exists(spark, table_path(data_dir, CITY_WEATHER))
    weather_table = (
        CITY_WEATHER if has_city_weather and grid_cell is None else AREA_WEATHER
    )
    fingerprint = inputs.fingerprint(["status_files", weather_table, "calendar_files"])
    layers = Layers(Outputs(spark, out_dir), f"{fingerprint} {grid_cell} {boosting}")

    ics_holidays = _ingest_landed_holidays(layers, inputs)
    weather = _ingest_landed_weather(layers, inputs.documents(weather_table), grid_cell)
    gold = _reports_to_gold(
        layers,
        _ingest_landed_reports(layers, inputs),
        weather,
        ics_holidays,
        inputs.period,
    )

    rule_holidays = holidays.holidays_by_rule(
        holidays.years_to_cover(gold, inputs.period)
    )
    all_holidays = layers.table(
        "silver_holidays", holidays.add_unlisted_holidays(rule_holidays, ics_holidays)
    )
    layers.table(
        "bi_view", add_event_month(bi_view(gold, weather, all_holidays)), EVENT_MONTH
    )
    examples = build_ml_features(gold.select(*KEY, *MEASURES), weather, all_holidays)
    features = layers.table("ml_features", add_event_month(examples), EVENT_MONTH)
    scores = layers.table(
        "scored_forecasts",
        score_recent(features, boosted_model_once(layers, features, boosting)),
    )
    return layers.table("forecasts_for_dashboard", scores_for_dashboard(scores, gold))
