"""Rain and wind flags. Dashboards and models use the same names with different thresholds."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from dockhour.functions.numbers import flag

WEATHER_FLAGS = ("is_rain", "is_heavy_rain", "is_windy")


def weather_flags_bi() -> dict[str, Column]:
    """Return dashboard flags: rain > 0 mm, rain >= 1 mm and wind >= 20 km/h. Nulls yield 0."""
    rain = col("precipitation")
    wind = col("wind_speed_10m")
    return dict(zip(WEATHER_FLAGS, [flag(rain > 0), flag(rain >= 1), flag(wind >= 20)]))


def weather_flags_ml() -> dict[str, Column]:
    """Return model flags: rain >= 0.1 mm, rain >= 2 mm and wind >= 25 km/h. Nulls yield 0."""
    rain = col("precipitation")
    wind = col("wind_speed_10m")
    return dict(
        zip(WEATHER_FLAGS, [flag(rain >= 0.1), flag(rain >= 2), flag(wind >= 25)])
    )
