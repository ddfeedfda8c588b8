SELECT * EXCLUDE (n_merged),
       lag(bikes_available_mean, 1) OVER w AS lag_1h_bikes,
       lag(bikes_available_mean, 24) OVER w AS lag_24h_bikes,
       avg(bikes_available_mean) OVER (w ROWS 2 PRECEDING) AS roll3h_bikes_mean
FROM weighted_hours
WINDOW w AS (PARTITION BY station_id ORDER BY time_hour)
