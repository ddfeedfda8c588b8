SELECT count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       min(time_hour) AS min_time, max(time_hour) AS max_time,
       count(*) FILTER (holiday_any = 1) AS holiday_any_rows,
       count(*) FILTER (is_holiday_city = 1) AS city_rows,
       count(*) FILTER (is_holiday_catalunya = 1) AS catalunya_rows,
       count(*) FILTER (is_holiday_spain = 1) AS spain_rows,
       count(*) FILTER (is_rain = 1) AS rain_rows, count(*) FILTER (is_windy = 1) AS windy_rows,
       max(precipitation) AS max_precip
FROM first_rows JOIN conditions USING (time_hour)
WHERE year(time_hour) >= 2019
