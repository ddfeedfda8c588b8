SELECT station_id, avg(bikes_available_mean) AS mean_bikes,
       stddev_samp(bikes_available_mean) AS std_bikes, count(*) AS n_rows
FROM valid_hours
GROUP BY station_id
ORDER BY std_bikes DESC NULLS LAST, station_id
LIMIT 50
