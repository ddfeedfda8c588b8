WITH measured AS (
    SELECT station_id, time_hour, year(time_hour) < 2025 AS trains,
           COLUMNS('(.*_(mean|count|2m|10m|msl)|precipitation)')::DOUBLE AS "z_\1"
    FROM panel LEFT JOIN weather USING (time_hour)
),
filled AS (
    SELECT station_id, time_hour, trains,
           coalesce(COLUMNS('^z_'), median(COLUMNS('^z_')) FILTER (trains) OVER (), 0)
    FROM measured
)
SELECT station_id, time_hour, CASE WHEN trains THEN 'train' ELSE 'test' END AS split,
       (COLUMNS('^z_') - avg(COLUMNS('^z_')) FILTER (trains) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS('^z_')) FILTER (trains) OVER (), 0), 1)
FROM filled
