WITH sides AS (
    SELECT *, 'stored' AS side FROM panel
    UNION ALL
    SELECT station_id, time_hour, avg(bikes_available), avg(docks_available), avg(mechanical),
           avg(ebike), count(*), 'inserted'
    FROM valid_reports
    GROUP BY station_id, time_hour
),
merged AS (
    SELECT station_id, time_hour,
           coalesce(sum(COLUMNS('_mean$') * obs_count) FILTER (obs_count > 0)
                        / sum(CASE WHEN COLUMNS('_mean$') IS NOT NULL AND obs_count > 0
                                   THEN obs_count END),
                    max(COLUMNS('_mean$')) FILTER (side = 'stored')),
           sum(obs_count)::BIGINT AS obs_count,
           CASE WHEN count(*) = 2 THEN 'merged' ELSE max(side) END AS origin
    FROM sides
    GROUP BY station_id, time_hour
)
SELECT * EXCLUDE (origin),
       lag(bikes_available_mean, 1) OVER w AS lag_1h_bikes,
       lag(bikes_available_mean, 24) OVER w AS lag_24h_bikes,
       avg(bikes_available_mean) OVER (w ROWS 2 PRECEDING) AS roll3h_bikes_mean,
       origin
FROM merged
WINDOW w AS (PARTITION BY station_id ORDER BY time_hour)
