"""Column names shared across the library, and the declared schema of every input table."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STATION = "station_id"
HOUR = "time_hour"
KEY = (STATION, HOUR)
ROW_ID = "row_id"
SOURCE_MONTH = "source_month"
EVENT_MONTH = "event_month"

COUNTS = ("bikes_available", "docks_available", "mechanical", "ebike")
MEANS = tuple(f"{count}_mean" for count in COUNTS)
BIKES = "bikes_available_mean"
DOCKS = "docks_available_mean"
OBS_COUNT = "obs_count"
MEASURES = (*MEANS, OBS_COUNT)

CALENDAR = ("hour", "dayofweek", "month", "date", "is_weekend")
WEATHER = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "pressure_msl",
)
HISTORY = ("lag_1h_bikes", "lag_24h_bikes", "roll3h_bikes_mean")
TARGET = "y_bikes_tplus1"
PREDICTION = "y_pred"


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def text_struct(*names: str) -> StructType:
    """Build an all-string schema for raw values that are cast individually after reading."""
    return struct(**dict.fromkeys(names, StringType()))


_WEATHER_RESPONSE = struct(
    response_id=LongType(), grid_cell=StringType(), json_text=StringType()
)

INPUT_TABLES = {
    "status_reports": struct(
        station_id=LongType(),
        last_reported=LongType(),
        **dict.fromkeys(COUNTS, IntegerType()),
        service_state=StringType(),
        last_updated=LongType(),
        source_month=IntegerType(),
    ),
    "station_hours": struct(
        row_id=LongType(),
        source_month=IntegerType(),
        station_id=LongType(),
        time_hour=TimestampNTZType(),
        **dict.fromkeys(MEANS, DoubleType()),
        obs_count=LongType(),
    ),
    "forecast_log": struct(
        forecast_id=LongType(),
        model_name=StringType(),
        station_id=LongType(),
        time_hour=TimestampNTZType(),
        y_pred=DoubleType(),
        scored_at=TimestampNTZType(),
    ),
    "weather_hours": struct(
        row_id=LongType(),
        time_hour=TimestampNTZType(),
        **dict.fromkeys(WEATHER, DoubleType()),
    ),
    "holiday_days": struct(
        holiday_date=DateType(),
        holiday_scope=StringType(),
        holiday_name=StringType(),
        lang=StringType(),
    ),
    "sensor_sites": struct(
        codi_estacio=StringType(),
        nom_estacio=StringType(),
        nom_municipi=StringType(),
        nom_comarca=StringType(),
        altitud=IntegerType(),
    ),
    "status_files": text_struct("file_name", "csv_text"),
    "feed_snapshots": text_struct("file_name", "json_text"),
    "fetch_notes": text_struct("file_name", "json_text"),
    "calendar_files": struct(file_name=StringType(), ics_bytes=BinaryType()),
    "weather_responses": _WEATHER_RESPONSE,
    "city_weather_responses": _WEATHER_RESPONSE,
    "sensor_responses": struct(
        response_id=LongType(),
        codi_estacio=StringType(),
        request_year=IntegerType(),
        json_text=StringType(),
    ),
}
