SELECT station_id, time_hour, avg(COLUMNS('_mean$')), max(obs_count) AS obs_count
FROM first_rows_per_month
GROUP BY station_id, time_hour
