WITH hashed AS (
    SELECT *,
           CASE WHEN time_hour < (SELECT cut_ridge FROM time_cuts) THEN 'train' ELSE 'test' END AS split,
           md5(station_id || '|' || strftime(time_hour, '%Y-%m-%d %H:%M:%S')) AS key_hash
    FROM panel
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY key_hash, station_id, time_hour) AS place
    FROM hashed
)
SELECT * EXCLUDE (place), (place <= if(split = 'train', 3000, 1000))::INT AS in_preview
FROM placed
WHERE place <= if(split = 'train', 3000000, 1000000)
