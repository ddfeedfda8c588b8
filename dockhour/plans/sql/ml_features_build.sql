SELECT station_id, time_hour, bikes_available_mean, docks_available_mean, mechanical_mean,
       ebike_mean, obs_count, hour, dayofweek, month, date, is_weekend,
       temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, pressure_msl,
       lag_1h_bikes, lag_24h_bikes, roll3h_bikes_mean,
       is_holiday_city, is_holiday_catalunya, is_holiday_spain, holiday_scope_final, holiday_any,
       sin(2 * pi() * hour / 24) AS sin_hour, cos(2 * pi() * hour / 24) AS cos_hour,
       sin(2 * pi() * dayofweek / 7) AS sin_dow, cos(2 * pi() * dayofweek / 7) AS cos_dow,
       (precipitation >= 0.1 IS TRUE)::INT AS is_rain,
       (precipitation >= 2 IS TRUE)::INT AS is_heavy_rain,
       (wind_speed_10m >= 25 IS TRUE)::INT AS is_windy,
       lag_2h_bikes, y_bikes_tplus1
FROM series JOIN conditions USING (time_hour)
WHERE y_bikes_tplus1 IS NOT NULL
