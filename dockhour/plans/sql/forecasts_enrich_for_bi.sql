SELECT forecasts.*, y_bikes_tplus1, abs(y_bikes_tplus1 - y_pred) AS abs_error, date, is_weekend,
       is_holiday_city, is_holiday_catalunya, is_holiday_spain,
       coalesce(holiday_any, 0) AS holiday_any,
       temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
       coalesce(COLUMNS('^is_(rain|heavy_rain|windy)$'), 0)
FROM (SELECT * REPLACE (if(isnan(y_pred), NULL, y_pred) AS y_pred) FROM forecast_log) AS forecasts
LEFT JOIN (FROM series JOIN conditions USING (time_hour)) USING (station_id, time_hour)
