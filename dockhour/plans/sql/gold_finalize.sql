SELECT station_id, time_hour, any_value(COLUMNS('_mean$|obs_count') ORDER BY row_id)
FROM valid_hours
GROUP BY station_id, time_hour
