SELECT station_id, time_hour, date, COLUMNS('_mean$'), obs_count, hour, dayofweek, month, is_weekend,
       temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, pressure_msl,
       lag(bikes_available_mean, 1) OVER w AS lag_1h_bikes,
       lag(bikes_available_mean, 24) OVER w AS lag_24h_bikes,
       avg(bikes_available_mean) OVER (w ROWS 2 PRECEDING) AS roll3h_bikes_mean,
       is_holiday_city, is_holiday_catalunya, is_holiday_spain, holiday_scope, holiday_name,
       holiday_scope_final, holiday_any, is_rain, is_heavy_rain, is_windy
FROM first_rows JOIN conditions USING (time_hour)
WHERE year(time_hour) >= 2019
WINDOW w AS (PARTITION BY station_id ORDER BY time_hour)
