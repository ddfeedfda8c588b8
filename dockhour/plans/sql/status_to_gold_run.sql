WITH silver AS (
    SELECT station_id, time_hour, count(*) AS n,
           avg(COLUMNS('^(.*_available|mechanical|ebike)$')) AS "\1_mean"
    FROM valid_reports
    GROUP BY source_month, station_id, utc_hour, time_hour
),
merged AS (
    SELECT station_id, time_hour,
           sum(COLUMNS('_mean$') * n) / sum(CASE WHEN COLUMNS('_mean$') IS NOT NULL THEN n END),
           sum(n)::BIGINT AS obs_count
    FROM silver
    GROUP BY station_id, time_hour
)
SELECT merged.*, hour, dayofweek, month, date, is_weekend, is_holiday,
       temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, pressure_msl,
       lag(bikes_available_mean, 1) OVER w AS lag_1h_bikes,
       lag(bikes_available_mean, 24) OVER w AS lag_24h_bikes,
       avg(bikes_available_mean) OVER (w ROWS 2 PRECEDING) AS roll3h_bikes_mean
FROM merged JOIN conditions USING (time_hour)
WINDOW w AS (PARTITION BY station_id ORDER BY time_hour)
