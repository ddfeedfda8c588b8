SELECT file_name, station_id, make_timestamp(last_reported // 3600 * 3600000000) AS utc_hour,
       timezone('Europe/Madrid', timezone('UTC', utc_hour)) AS time_hour,
       avg(bikes_available) AS bikes_available_mean, avg(docks_available) AS docks_available_mean,
       avg(mechanical) AS mechanical_mean, avg(ebike) AS ebike_mean, count(*) AS obs_count
FROM accepted_lines
GROUP BY file_name, station_id, utc_hour
