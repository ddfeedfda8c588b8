SELECT threshold,
       (SELECT count(*) FROM stations WHERE n_distinct_hours < threshold) AS n_stations,
       (SELECT count(*) FROM stations) AS total_stations
FROM (SELECT unnest([100, 1000, 10000, 20000]) AS threshold)
