SELECT station_id, count(*) AS n_rows, min(time_hour) AS min_time, max(time_hour) AS max_time,
       (n_rows - count(lag_1h_bikes)) / n_rows AS pct_null_lag1,
       (n_rows - count(lag_24h_bikes)) / n_rows AS pct_null_lag24,
       avg(obs_count) AS mean_obs_count
FROM series
GROUP BY station_id
