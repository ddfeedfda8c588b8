SELECT name AS dimension, value, count(*) AS n_rows, avg(bikes_available_mean) AS mean_bikes
FROM (UNPIVOT (FROM period_hours JOIN conditions USING (time_hour)) ON hour, dayofweek, month)
GROUP BY ALL
