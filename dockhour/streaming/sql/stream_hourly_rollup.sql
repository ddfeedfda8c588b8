SELECT station_id, utc_hour, time_hour,
       avg(bikes_available) AS bikes_available_mean, avg(docks_available) AS docks_available_mean,
       avg(mechanical) AS mechanical_mean, avg(ebike) AS ebike_mean, count(*) AS obs_count
FROM valid_reports
GROUP BY ALL
