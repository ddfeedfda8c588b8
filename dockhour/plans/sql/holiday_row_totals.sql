SELECT count(*) AS n_rows, count(*) FILTER (holiday_any = 1) AS holiday_any_rows,
       count(*) FILTER (is_holiday_city = 1) AS city_rows,
       count(*) FILTER (is_holiday_catalunya = 1) AS catalunya_rows,
       count(*) FILTER (is_holiday_spain = 1) AS spain_rows
FROM hours LEFT JOIN conditions USING (time_hour)
