SELECT keyed_hours.*, hour, dayofweek, month, date, is_weekend, is_holiday,
       temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, pressure_msl,
       lag(bikes_available_mean, 1) OVER w AS lag_1h_bikes,
       lag(bikes_available_mean, 24) OVER w AS lag_24h_bikes,
       avg(bikes_available_mean) OVER (w ROWS 2 PRECEDING) AS roll3h_bikes_mean
FROM keyed_hours JOIN conditions USING (time_hour)
WINDOW w AS (PARTITION BY station_id, source_month ORDER BY time_hour, row_id)
