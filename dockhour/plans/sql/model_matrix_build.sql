SELECT station_id, time_hour, bikes_available_mean, lag_1h_bikes, lag_24h_bikes, roll3h_bikes_mean,
       y_bikes_tplus1,
       (holiday_scope_final = 'city')::INT AS scope_city,
       (holiday_scope_final = 'catalunya')::INT AS scope_catalunya,
       (holiday_scope_final = 'spain')::INT AS scope_spain,
       (holiday_scope_final = 'none')::INT AS scope_none,
       CASE WHEN year(time_hour) < 2025 THEN 'train' ELSE 'test' END AS split
FROM series JOIN conditions USING (time_hour)
WHERE lag_1h_bikes + lag_24h_bikes + roll3h_bikes_mean + y_bikes_tplus1 IS NOT NULL
