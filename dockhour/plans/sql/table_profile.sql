WITH staged AS (
    SELECT 'delivered' AS stage, station_id, time_hour, bikes_available_mean FROM hours
    UNION ALL
    SELECT unnest(['clean', CASE WHEN n_distinct_hours >= 10000 THEN 'bi' END,
                   CASE WHEN n_distinct_hours >= 20000 AND coverage_ratio >= 0.9 THEN 'ml' END]),
           station_id, time_hour, bikes_available_mean
    FROM panel JOIN stations USING (station_id)
)
SELECT stage, count(staged.stage) AS n_rows, count(DISTINCT station_id) AS n_stations,
       n_rows - count(bikes_available_mean) AS null_bikes,
       min(time_hour) AS min_time, max(time_hour) AS max_time
FROM (SELECT unnest(['delivered', 'clean', 'bi', 'ml']) AS stage) LEFT JOIN staged USING (stage)
GROUP BY stage
